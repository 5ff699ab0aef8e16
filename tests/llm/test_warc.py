import base64
import gzip
import hashlib
import io
import random

import pytest

from tempolake.llm import queries
from tempolake.llm.warc import read_warc, resolve_revisits, write_warc
from tempolake.llm.warc_format import encode_record, read_records
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_prose, records, read_sample_records, table

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def resource(block: bytes, **headers) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, block)


def read_statuses_and_payloads(data: bytes):
    return [
        (record.status, record.payload) for record in read_records(io.BytesIO(data))
    ]


def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_page_id(
    spark, tmp_path
):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é😀"
    large_html = generate_prose(400_000, 1)
    pages = [
        (1, "http://a/x\r\nEvil: 1", warc_like_html),
        (9, None, warc_like_html),
        (None, "", warc_like_html),
        (2, "http://b", None),
    ]
    pages += [
        (3, "http://c", ""),
        (4, "http://d", large_html),
        (5, "http://e", "twice"),
        (5, "http://e", "twice"),
    ]
    output_dir = str(tmp_path / "with blank")
    assert write_warc(table(spark, pages, PAGES_SCHEMA), output_dir) == len(pages)

    warc_df = read_warc(spark, output_dir)
    revisit_targets = {1: 9, None: 9, 2: 3}
    assert_same_rows(
        resolve_revisits(warc_df).select(
            "page_id", "payload_bytes", "payload_digest", "refers_to", "status"
        ),
        [
            (
                page_id,
                len((html or "").encode()),
                digest(html),
                revisit_targets.get(page_id),
                "ok",
            )
            for page_id, _, html in pages
        ],
    )
    rows_by_page_id = {row["page_id"]: row for row in records(warc_df)}
    assert {
        page_id
        for page_id, row in rows_by_page_id.items()
        if row["record_type"] == "revisit"
    } == set(revisit_targets)
    assert [rows_by_page_id[page_id]["payload"] for page_id in (9, 4, 1)] == [
        warc_like_html.encode(),
        large_html.encode(),
        b"",
    ]
    assert (rows_by_page_id[1]["url"], rows_by_page_id[9]["url"]) == (
        "http://a/x%0D%0AEvil:%201",
        "about:blank",
    )
    for row in rows_by_page_id.values():
        data = (tmp_path / "with blank" / row["path"].rpartition("/")[2]).read_bytes()
        assert row["record_id"].encode() in gzip.decompress(
            data[row["offset"] : row["offset"] + row["length"]]
        )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, pages, PAGES_SCHEMA), output_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_warc(table(spark, pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=4)
    assert_same_rows(
        read_warc(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .select("page_id"),
        [(3,)],
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert records(resolve_revisits(read_warc(spark, str(tmp_path)))) == []


# The following tests use intentionally corrupted records.
@pytest.mark.parametrize(
    ("old", "new", "status"),
    [
        (b"payload", b"Payload", "bad_block_digest"),
        (b"Length: 7", b"Length: 6", "bad_length"),
        (b"Length: 7", b"Length: 999999999999", "bad_length"),
        (b"Length: 7", b"Length: -7", "bad_header"),
        (b"WARC/1.1", b"HTTP/1.1", "bad_header"),
    ],
)
def test_reader_reports_corrupt_record_and_continues(old, new, status):
    corrupt_record = gzip.compress(
        gzip.decompress(resource(b"payload")).replace(old, new)
    )
    actual = read_statuses_and_payloads(
        resource(b"one") + corrupt_record + resource(b"two")
    )
    assert (actual[0], actual[1][0], actual[2:]) == (
        ("ok", b"one"),
        status,
        [("ok", b"two")],
    )


def test_verifies_base32_and_hex_payload_digests():
    declared_digests = [
        f"sha1:{digest('abc')}",
        f"SHA-256:{hashlib.sha256(b'abc').hexdigest()}",
        f"sha1:{digest('abd')}",
    ]
    data = b"".join(
        resource(b"abc", **{"WARC-Payload-Digest": value}) for value in declared_digests
    )
    assert [status for status, _ in read_statuses_and_payloads(data)] == [
        "ok",
        "ok",
        "bad_payload_digest",
    ]


def test_corrupt_gzip_member_does_not_affect_other_records():
    large_record = resource(random.Random(1).randbytes(300_000))
    corrupt_record = (
        large_record[:5000] + bytes([large_record[5000] ^ 1]) + large_record[5001:]
    )
    data = (
        resource(b"one")
        + corrupt_record
        + resource(b"two")
        + b"junk"
        + resource(b"three")
        + large_record[:-100]
    )
    bad_gzip = ("bad_gzip", None)
    assert read_statuses_and_payloads(data) == [
        ("ok", b"one"),
        bad_gzip,
        ("ok", b"two"),
        bad_gzip,
        ("ok", b"three"),
        bad_gzip,
    ]


def test_records_are_read_lazily():
    source = io.BytesIO(
        b"".join(resource(random.Random(seed).randbytes(50_000)) for seed in range(40))
    )
    assert next(read_records(source)).status == "ok"
    assert source.tell() < 100_000


def test_warc_round_trip_query_returns_every_page(spark, samples):
    pages = read_sample_records(samples, "pages")
    assert_same_rows(
        queries.warc_round_trip(spark, str(samples / "sf0.01")),
        [
            (
                p["page_id"],
                len(p["html"].encode()),
                digest(p["html"]),
                "response",
                None,
                "ok",
            )
            for p in pages
        ],
    )
