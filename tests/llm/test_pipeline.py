"""Each stage of the corpus pipeline removes only the test documents it is meant to filter out."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbsight.execution import checkpoint_to_parquet
from kerbsight.llm.__main__ import main
from kerbsight.llm.queries import QUERIES
from kerbsight.session import get_shared_dir
from kerbsight.storage import Location
from tests.comparing import run_checks_concurrently, collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, random_text

SCHEMAS = {
    "documents": {"doc_id": "int64", "text": "string"}
    | dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "toxic": "int32"},
}


def write_tables(folder, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_filters_rows_and_preserves_extra_columns(spark, tmp_path):
    # The insult is synthetic test data.
    texts = [
        f"{random_text(0, 50)}. You are an idiot.",
        "Same Text",
        "same text",
        random_text(1, 500),
        f"{random_text(1, 500)} \n",
    ]
    texts += [f"{random_text(2, 30)} {random_text(3, 30)}", random_text(4, 80), None]
    rows = [(doc_id, text, f"extra {doc_id}") for doc_id, text in enumerate(texts)]
    folder = write_tables(
        tmp_path,
        documents=[*rows, rows[6], (None, random_text(5, 9))],
        benchmark=[(1, random_text(3, 30))],
    )
    docs, remaining_ids = spark.read.parquet(f"{folder}/documents.parquet"), set(
        range(len(texts))
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_id in zip(filter_stages, [0, 1, 4, 5], strict=True):
        docs = checkpoint_to_parquet(stage(spark, docs, folder))
        remaining_ids.remove(removed_id)
        assert docs.columns == list(SCHEMAS["documents"])
        assert collect_sorted_tuples(docs, "doc_id", "text", "kept") == [
            rows[doc_id] for doc_id in sorted(remaining_ids)
        ]
    assert {
        row[0] for row in collect_sorted_tuples(pack_stage(spark, docs, folder))
    } == remaining_ids


def test_run_writes_stage_outputs_and_cleans_up_intermediate_tables(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        documents=[
            (1, "Same Text"),
            (2, "same text"),
            (3, "same  text"),
            (4, random_text(1, 9)),
        ],
    )
    shared_dir = Location(spark, get_shared_dir(spark)) / "kerbsight"
    names_before = shared_dir.names()
    pieces = corpus_pipeline.run(spark, folder, f"{folder}/corpus")
    assert shared_dir.names() == names_before
    assert Location(spark, f"{folder}/corpus").names() == sorted(
        dict(corpus_pipeline.STAGES)
    )
    assert collect_sorted_tuples(pieces, "doc_id") == [(2,), (4,)]


def test_downstream_stage_handles_null_and_duplicate_ids_standalone(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        documents=[(1, "a", "first"), (1, "a", "second"), (None, "b"), (2, "c")],
    )
    clean_df = corpus_pipeline.remove_contaminated(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "kept") == [
        (1, "second"),
        (2, None),
    ]


def test_cli_saves_query_result(spark, tmp_path):
    folder = write_tables(tmp_path, pages=[(1, None, "<p>Hello")])
    main(["page_articles", "--data", folder, "--save", f"{folder}/articles"])
    assert collect_sorted_tuples(spark.read.parquet(f"{folder}/articles")) == [
        (1, None, "Hello", 5)
    ]


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("empty"))
    return run_checks_concurrently(
        request,
        lambda name: collect_sorted_tuples(
            QUERIES.get(name, corpus_pipeline.run)(spark, folder)
        ),
    )


@pytest.mark.parametrize("name", [*QUERIES, "pipeline"])
def test_empty_tables_return_no_rows(empty_results, name):
    assert empty_results[name].result() == []
