import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tempolake.llm import queries
from tempolake.llm.packing import Packing, assemble_sequences, pack_documents
from tempolake.llm.tokens import Encoder, WordEncoder
from tests.llm.corpus import generate_prose, records, read_sample_records, table


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def get_sequence_lengths(pieces) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return sorted(lengths.values())


def make_docs_with_lengths(spark, lengths):
    docs = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    return table(spark, docs, parts=1).sortWithinPartitions("doc_id")


@pytest.mark.parametrize("kind", [Encoder, WordEncoder])
def test_token_ids_match_reference_tokenizer(tokenizer_file, ids_of, kind):
    rng = random.Random(1)
    fragments = [
        *"aZß'sΣİ1.,! \t\n\v\f\r\x00\x1c\x85\xa0\u0301\u030c\u2003😀J",
        "<|endoftext|>",
        "'ll",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)),
    ]
    encoder = kind(Path(tokenizer_file).read_text(encoding="utf-8"))
    for shard in (texts[:2], texts[:2000], [*texts[1000:], generate_prose(5000, 1)]):
        assert list(encoder.encode(pa.array(shard))) == [
            ids_of(text)[:-4] for text in shard
        ]


def test_packs_each_token_of_edge_case_documents_once_across_merges(
    spark, tokenizer_file, ids_of
):
    docs = [(doc_id, generate_prose(doc_id % 40, doc_id)) for doc_id in range(200)]
    docs += [
        (-1, None),
        (None, "no id"),
        (-2, generate_prose(30_000, "long")),
        (-3, ""),
        (-3, ""),
    ]
    config = Packing(sequence_tokens=100, open_windows=4, max_padding=2, merge_fan_in=2)
    pieces = records(
        pack_documents(table(spark, docs, parts=7), tokenizer_file, 2, True, config)
    )

    ids_by_doc = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids_by_doc[piece["doc_id"]] += piece["ids"]
    assert ids_by_doc == {doc_id: ids_of(text) for doc_id, text in docs} | {
        -3: ids_of("") * 2
    }
    lengths = get_sequence_lengths(pieces)
    assert lengths[1] >= 98 and lengths[-1] == 100


def test_selects_best_fit_window_and_evicts_fullest(spark, tokenizer_file):
    config = Packing(sequence_tokens=10, open_windows=2, max_padding=10)
    pieces_df = pack_documents(
        make_docs_with_lengths(spark, [6, 7, 2, 5, 4, 3]),
        tokenizer_file,
        2,
        packing=config,
    )
    sequences = sorted(
        records(assemble_sequences(pieces_df, 7, config)),
        key=lambda row: row["sequence_id"],
    )
    assert [row["doc_ids"] for row in sequences] == [[1, 2], [0, 4], [3, 5]]
    token_sequences = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    assert [(len(token_ids), token_ids[-1]) for token_ids in token_sequences] == [
        (10, 7),
        (10, 2),
        (8, 2),
    ]


def test_documents_just_over_half_sequence_length_need_little_padding(
    spark, tokenizer_file
):
    config = Packing(sequence_tokens=100, open_windows=8, max_padding=1)
    pieces = records(
        pack_documents(
            make_docs_with_lengths(spark, [51] * 200), tokenizer_file, 2, packing=config
        )
    )
    assert len(get_sequence_lengths(pieces)) <= 103


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert records(pack_documents(table(spark, []), tokenizer_file, 2)) == []


def test_query_accounts_for_every_token(spark, samples, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_sample_records(samples, "documents")
    }
    pieces = records(queries.packed_pieces(spark, str(samples / "sf0.01")))
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_bytes = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_bytes) // 4,
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_bytes[4 * piece["start"] :][: 4 * piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert lengths[-1] == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
