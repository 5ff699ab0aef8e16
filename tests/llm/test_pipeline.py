import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from tempolake.llm.tables import SCHEMAS
from tempolake.sources.scratch import materialize
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    generate_prose,
    records,
    table,
)

SHARED = generate_prose(60, "shared")
ITEM = generate_prose(30, "item")
TEXTS = {
    **{doc_id: generate_prose(100, doc_id) for doc_id in range(40)},
    **{
        doc_id: generate_prose(100, doc_id).replace(" ", "### ")
        for doc_id in range(100, 120)
    },
    200: None,
    201: "",
    202: "Too short.",
    300: f"{generate_prose(80, 300)}\n{SHARED}",
    301: f"{SHARED}\n{generate_prose(80, 301)}",
    302: generate_prose(100, 0),
    400: f"{generate_prose(100, 1)} Indeed.",
    500: f"{generate_prose(100, 500)} {ITEM}",
    600: generate_prose(100_000, 600),
}


def write_tables(output_dir, **rows):
    for table_name in ("documents", "labels", "benchmark"):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        row_dicts = [
            dict(zip(schema.names, row, strict=True))
            for row in rows.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def documents():
    rows = [
        (doc_id, text, None, "made up", text and len(text) or 0)
        for doc_id, text in TEXTS.items()
    ]
    return [*rows, rows[5], (None, generate_prose(100, None), "en", None, None)]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, documents):
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id in TEXTS if doc_id < 115]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        benchmark=[(1, ITEM)],
    )


def test_each_stage_removes_expected_documents_from_upstream_output(
    spark, corpus_dir, documents
):
    docs_df = input_df = table(spark, documents, SCHEMAS["documents"])
    remaining_ids = {None, *TEXTS}
    removed_by_stage = []
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), stage_name)
        assert docs_df.dtypes == input_df.dtypes
        rows_by_id = {row["doc_id"]: row for row in records(docs_df)}
        removed_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert removed_by_stage == [{*range(100, 120), 200, 201, 202}, {302}, {400}, {500}]
    assert docs_df.count() == len(rows_by_id)
    assert (rows_by_id[301]["text"], rows_by_id[301]["n_chars"]) == (
        generate_prose(80, 301),
        len(generate_prose(80, 301)),
    )
    assert_clashing_columns_kept(docs_df)
    assert {
        row["doc_id"] for row in records(corpus_pipeline.run(spark, corpus_dir))
    } == remaining_ids


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert records(corpus_pipeline.run(spark, write_tables(tmp_path))) == []
