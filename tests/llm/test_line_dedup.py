from itertools import combinations, pairwise
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from tempolake.llm import queries
from tempolake.llm.line_dedup import (
    OverlapConfig,
    deduplicate_blocks,
    remove_repeated_blocks,
)
from tempolake.llm.patience import align
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    records,
    read_sample_records,
    table,
)


def line(name, chars=50):
    return f"line {name} ".ljust(chars, "x")


def text(*names):
    return "\n".join(map(line, names))


def get_deduplicated_texts(spark, texts, **options):
    result_df = remove_repeated_blocks(
        table(spark, enumerate(texts)), OverlapConfig(**options)
    )
    return [
        row["text"] for row in sorted(records(result_df), key=lambda row: row["doc_id"])
    ]


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignment_is_monotonic_with_no_common_values_in_gaps(left, right):
    alignment = align(left, right)
    assert all(left[i] == right[j] for i, j in alignment)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *alignment, (len(left), len(right))]
    ):
        assert i < next_i and j < next_j
        assert not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])
    assert align(left, left) == [(i, i) for i in range(len(left))]


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert align("}}}u", "u}}}") == [(3, 0)]


def test_removes_duplicate_blocks_from_later_document_only(spark):
    first = text("a", "b", "c", "d")
    second = text("p", "q")
    later = f"{text('own')}\n  {line('b')}\r\n\n{text('c', 'mine', 'q')}\n\nEnd."
    result_df = remove_repeated_blocks(
        table(spark, [(30, later), (10, f"{first}\nEnd."), (20, second)])
    )
    assert_same_rows(
        result_df.selectExpr(
            "doc_id",
            "text",
            "n_removed_lines",
            "removed_blocks.first_line",
            "removed_blocks.source_id",
        ),
        [
            (10, f"{first}\nEnd.", 0, [], []),
            (20, second, 0, [], []),
            (30, f"{text('own', 'mine')}\n\nEnd.", 4, [1, 5], [10, 20]),
        ],
    )


def test_deduplicates_frequent_and_rare_lines_consistently(spark):
    frequent = [text("header", f"own {i}") for i in range(5_000)]
    rare = [text("quote", f"other {i}") for i in range(50)]
    actual = get_deduplicated_texts(spark, frequent + rare)
    assert actual[5_000:] == [rare[0], *(text(f"other {i}") for i in range(1, 50))]
    assert actual[:5_000] == [frequent[0], *(text(f"own {i}") for i in range(1, 5_000))]


def test_removes_frequent_blocks_of_at_least_40_chars(spark):
    short_lines = [line("a", 20), line("b", 20), line("c", 19)]
    long_enough = [line("d", 40), f"{short_lines[0]}\n{short_lines[1]}"]
    too_short = [line("e", 39), f"{short_lines[0]}\n{short_lines[2]}"]
    actual = get_deduplicated_texts(
        spark, short_lines + (long_enough + too_short) * 150
    )
    assert actual == short_lines + long_enough + too_short + ["", "", *too_short] * 149


def test_removes_entire_frequent_block_when_lines_first_appear_separately(spark):
    single_line_docs = [line("a"), line("b"), "End."]
    block = f"{line('a')}\n\n{line('b')}\nEnd."
    assert get_deduplicated_texts(spark, single_line_docs + [block] * 150) == [
        *single_line_docs,
        "\nEnd.",
        *[""] * 149,
    ]


def test_block_removal_matches_brute_force(spark):
    rng = Random(7)
    lines = [
        line(i, chars)
        for i, chars in enumerate([8, 9, 10, 12, 15, 19, 20, 21, 30, 39, 40, 99, 100])
    ]
    docs = [rng.choices(lines, k=rng.randint(1, 20)) for _ in range(400)]
    expected, seen = [], set()
    for doc in docs:
        blocks = {
            range(start, end): tuple(doc[start:end])
            for start, end in combinations(range(len(doc) + 1), 2)
        }
        removed_indices = {
            i for span, block in blocks.items() if block in seen for i in span
        }
        expected.append(
            "\n".join(
                doc_line for i, doc_line in enumerate(doc) if i not in removed_indices
            )
        )
        seen.update(block for block in blocks.values() if sum(map(len, block)) >= 40)
    assert get_deduplicated_texts(spark, ["\n".join(doc) for doc in docs]) == expected


def test_removes_block_of_frequent_lines_regardless_of_document_frequency(spark):
    short_lines = [line(i, 30) for i in range(5)]
    partial_docs = [
        f"{short_line}\n{line(f'beside {short_line}')}" for short_line in short_lines
    ]
    block_docs = ["\n".join([line(f"own {i}"), *short_lines]) for i in range(150)]
    actual = get_deduplicated_texts(spark, partial_docs + block_docs, fan_out=8)
    assert actual == [
        *partial_docs,
        block_docs[0],
        *(text(f"own {i}") for i in range(1, 150)),
    ]


def test_removes_reordered_and_repeated_blocks(spark):
    block = "\n".join(line(f"verse {i}", 15) for i in range(3))
    reordered = (
        f"{text('a', 'b', 'c', 'd', 'own')}\n{block}\n{text('mine')}\n{block}\nThe end."
    )
    docs = [f"The end.\n{block}\n{text('a', 'b', 'c', 'd')}", reordered]
    assert get_deduplicated_texts(spark, docs) == [
        docs[0],
        f"{text('own', 'mine')}\nThe end.",
    ]


def test_removes_all_duplicate_lines_from_long_reversed_document(spark):
    original = text(*range(30_000))
    assert get_deduplicated_texts(
        spark, [original, text("own", *reversed(range(30_000)))]
    ) == [original, text("own")]


def test_keeps_randomly_ordered_lines_only_in_their_first_document(spark):
    rng = Random(5)
    docs = [rng.choices(range(400), k=rng.randint(1, 40)) for _ in range(60)]
    expected = [
        [name for name in doc if not any(name in earlier for earlier in docs[:i])]
        for i, doc in enumerate(docs)
    ]
    assert get_deduplicated_texts(spark, [text(*doc) for doc in docs]) == [
        text(*doc) for doc in expected
    ]


def test_edge_case_rows(spark):
    long_text = text(*range(60_000))
    docs = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "\n\n"),
        (5, text("a")),
        (5, text("a")),
        (None, text("a", "b")),
    ]
    docs += [
        (6, long_text),
        (7, f"{long_text}\nmore"),
        (8, text(77)),
        (9, text("z", "z", "z")),
        (10, text("z", "z", "z")),
    ]
    changed_texts = {None: text("b"), 7: "more", 8: "", 10: ""}
    expected = [
        (doc_id, changed_texts.get(doc_id, original)) for doc_id, original in docs
    ]
    docs_df = table(spark, docs)
    assert_same_rows(remove_repeated_blocks(docs_df).select("doc_id", "text"), expected)
    deduplicated_df = deduplicate_blocks(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [row for row in expected if row[0] not in (8, 10)],
    )
    assert_clashing_columns_kept(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert get_deduplicated_texts(spark, []) == []


def test_query_removes_long_duplicate_lines_and_keeps_first_occurrences(spark, samples):
    result_df = queries.line_deduplicated_documents(spark, str(samples / "sf0.01"))
    output_texts, seen = {
        row["doc_id"]: row["text"] for row in records(result_df)
    }, set()
    for row in sorted(
        read_sample_records(samples, "documents"), key=lambda row: row["doc_id"]
    ):
        before, after = (
            {doc_line.strip() for doc_line in doc.split("\n")} - {""}
            for doc in (row["text"], output_texts[row["doc_id"]])
        )
        assert before - seen <= after <= before
        assert not any(len(doc_line) >= 40 for doc_line in after & seen)
        seen |= before
