"""Small synthetic corpora for the tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbsight.llm.queries import get_reference_sql
from tests.comparing import collect_dicts

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "kept",
    "score",
    "row",
    "count",
    "fingerprint",
    "n_words",
    "features",
    "doc.id",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables; different seeds give unrelated texts."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprvz" for vowel in "aeiouéö"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: int, edits: int = 1) -> str:
    """Return the text with ``edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"x{seed}"
    return " ".join(words)


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
        }
    )
    return spark.createDataFrame(table).coalesce(3)


EDGE_CASE_TEXTS = {
    -(2**63): random_text(1, 90),
    -4: None,
    0: "",
    1: " \t\n\n \x0b",
    2: "one",
    3: "Two Words",
    4: "two words",
    5: "ÉCOLE İß Σ 漢字かな 🙂 it's <|endoftext|>\x00\r\n\r\n!!!  12'll",
    6: "école İß Σ 漢字かな 🙂 it's <|endoftext|>\x00\r\n\r\n!!!  12'll",
    7: random_text(2, 60_000),
    8: random_text(2, 60_000) + "s",
    9: "a" * 700,
    10: f"{random_text(3, 50)}\n\n{random_text(4, 9)}\n{random_text(3, 50)}\n",
    11: random_text(5, 40),
    2**63 - 1: random_text(1, 90),
}


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return :data:`EDGE_CASE_TEXTS` plus conflicting columns, a duplicate row, a duplicate id and null ids."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (3, EDGE_CASE_TEXTS[3]),
        (11, "A lesser text"),
        (11, None),
    ]
    rows += [(None, random_text(1, 90)), (None, None)]
    ids, texts = zip(*rows)
    extra_columns = {
        name: [None if i % 2 else name for i in range(len(rows))]
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts} | extra_columns)
    ).coalesce(3)


def run_reference_sql(name: str, **tables: pa.Table) -> list[dict]:
    """Run the named query's reference SQL in DuckDB against the given tables."""
    with duckdb.connect() as conn:
        for table_name, table in tables.items():
            conn.register(table_name, table)
        return collect_dicts(conn.sql(get_reference_sql(name)).to_arrow_table())


def connected_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking every pair."""
    component_ids = {node: node for node in nodes}
    for i, node in enumerate(nodes):
        for other in nodes[:i]:
            if component_ids[node] != component_ids[other] and has_edge(node, other):
                low, high = sorted([component_ids[node], component_ids[other]])
                component_ids = {
                    member: low if label == high else label
                    for member, label in component_ids.items()
                }
    return component_ids
