"""Test the abuse grammar on hand-written clauses and the model on held-out labels. The abusive text is synthetic."""

import zlib

import pytest

from kerbsight.llm import queries, toxicity
from kerbsight.llm.abuse_grammar import AbuseGrammar
from kerbsight.llm.transducers import Transducer
from tests.building import read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    random_text,
)

GRAMMAR = AbuseGrammar()


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("a fine day", []),
        ("idiot", [1]),
        ("idiot idiot idiot...\n", [1]),
        ("you are such an idiot", [2.5]),
        ("idiots like you", [2.5]),
        ("you’re a stupid idiot", [5]),
        ("you are not an idiot", [0.25]),
        ("you are not stupid, you are pathetic", [0.25, 2.5]),
        ("not today you idiot", [2.5]),
        ("she called him an idiot. you are a moron", [0.5, 2.5]),
        ('he said "go away. you are a loser", and you are scum', [0.5, 2.5]),
        ('"you are a loser"', [2.5]),
        ("i will kill you", [4]),
        ("ich werde dich töten", [4]),
        ("kill yourself", [4]),
        ("i will never kill you", [0.4]),
        ("he wrote: i will kill you", [0.8]),
        ("this will kill the process", []),
        ("you should kill the process", []),
        ("a scumble of idioms", []),
    ],
)
def test_clause_weights(text, weights):
    assert [weight for _, weight in GRAMMAR.matches(text)] == weights


def test_transducer_composition_matches_sequential_runs():
    swap = Transducer.from_rule(
        lambda odd, s: (not odd, {"a": "b", "b": "a"}[s] if odd else s, 1.0),
        False,
        "ab",
    )
    pairs = Transducer.from_rule(
        lambda prev, s: (s, s.upper(), 10.0 * (s == prev)), None, "ab"
    )
    intermediate = list(swap.run("aababba"))
    expected = [(s, 1 + weight) for s, weight in pairs.run(s for s, _ in intermediate)]
    assert list(swap.then(pairs).run("aababba")) == expected


def test_held_out_precision_and_recall(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = collect_dicts(queries.toxicity_scores(spark, folder))
    labels = read_rows(folder, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    eval_ids = {row["doc_id"] for row in rows if row["held_out"]} & {
        label["doc_id"] for label in labels
    }
    toxic_ids = eval_ids & {label["doc_id"] for label in labels if label["toxic"]}
    flagged_ids = eval_ids & {row["doc_id"] for row in rows if row["predicted"]}
    assert len(toxic_ids & flagged_ids) >= 0.98 * len(flagged_ids)
    # Some texts labelled toxic are junk with no abusive words left, so the model cannot detect them.
    detectable_ids = toxic_ids & {row["doc_id"] for row in rows if row["n_clauses"]}
    assert len(toxic_ids & flagged_ids) >= max(
        0.95 * len(detectable_ids), 0.9 * len(toxic_ids)
    )


def test_fit_learns_stems_and_drops_common_words(spark):
    def make_text(n: int) -> str:
        return (
            f"{random_text(n, 30)} qwxyz{n} {random_text(n + 99, 9)} qwxyzing"
            if n % 5 == 0
            else f"{random_text(n, 40)} trash trash"
        )

    label_rows = [(n, int(n % 5 == 0)) for n in range(60)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int").coalesce(1)
    model = toxicity.fit_toxicity(
        documents(spark, {n: make_text(n) for n in range(60)}), labels
    )
    assert model.grammar.stems == ("qwxyz",) and "trash" not in model.grammar.words
    unseen_docs = documents(
        spark,
        {
            1: "You QWXYZER!",
            2: "Take out the trash, all the trash.",
            3: "He is not a qwxyzer.",
        },
    )
    assert collect_sorted_tuples(
        toxicity.score_toxicity(unseen_docs, model), "doc_id", "toxic"
    ) == [(1, True), (2, False), (3, False)]


def test_edge_case_documents_with_single_class_labels(spark):
    docs = create_edge_case_documents(spark)
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    actual = collect_sorted_tuples(toxicity.score_toxicity(docs, model))
    assert actual == [
        (doc_id, pytest.approx(0.018, abs=0.001), False, [])
        for doc_id in EDGE_CASE_TEXTS
    ]
