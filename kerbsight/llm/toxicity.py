"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Labelled documents are used to learn additional abusive word stems, in any language, and to calibrate the mapping from
a document's total clause weight to a probability. A document's score depends only on its text.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import repartition_small_scan, written
from kerbsight.llm.abuse_grammar import COMMON_INSULTS, AbuseGrammar
from kerbsight.llm.batches import Batches, slice_batches
from kerbsight.llm.corpus import lean_steps, deduplicate_by_doc_id, select_texts

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_STEMS = 200

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (3, 12)
# Minimum ratio of a stem's relative frequency in toxic texts to that in clean texts.
_MIN_LIFT = 10
# Minimum log-likelihood ratio for a stem to be significant, allowing for the large number of candidates tested.
_MIN_EVIDENCE = 14
# Without labels, one targeted insult or two untargeted ones reach the threshold, regardless of text length.
_PRIOR_COEFFICIENTS = (-4.0, 5.0, 0.0)
_PRIOR_VARIANCE = 16
_CLAUSES_TYPE = pa.list_(pa.struct({"clause": pa.string(), "weight": pa.float64()}))


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and logistic regression coefficients for the intercept, matched clause weight and text length."""

    grammar: AbuseGrammar = field(default_factory=AbuseGrammar)
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


def _with_features(df: DataFrame, grammar: AbuseGrammar) -> DataFrame:
    """Add the matched ``clauses`` and the regression ``features`` for each ``text``."""
    trigger_pattern = "|".join(map(re.escape, grammar.triggers()))

    @F.arrow_udf("array<struct<clause string, weight double>>")
    def match_clauses(texts: pa.Array) -> pa.Array:
        clauses = []
        for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
            lowercased = pc.utf8_lower(batch["text"])
            trigger_mask = pc.match_substring_regex(
                lowercased, trigger_pattern
            ).to_pylist()
            clauses += [
                grammar.matches(text.as_py()) if has_trigger else []
                for text, has_trigger in zip(lowercased, trigger_mask)
            ]
        return pa.array(clauses, _CLAUSES_TYPE)

    weight_sql = "aggregate(clauses.weight, 0D, (total, weight) -> total + weight)"
    features = F.expr(
        f"array(1D, log1p({weight_sql}), ln((octet_length(text) + 200) / 2000))"
    )
    return df.withColumn("clauses", match_clauses("text")).withColumn(
        "features", features
    )


def _predict_probability(model: ToxicityModel) -> Column:
    logit = sum(
        coefficient * F.col("features")[i]
        for i, coefficient in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-logit))


def _extract_word_contexts(batches: Batches) -> Batches:
    """Yield each word's last context (adjacent words) per toxic document, and document frequencies for clean ones."""
    schema = pa.schema(
        {
            "word": "string",
            "before": "string",
            "after": "string",
            "doc_id": "int64",
            "clean": "int64",
        }
    )
    for batch in slice_batches(batches, "text", 4 << 20):
        clean_counts = Counter()
        for doc_id, text, is_toxic in zip(
            batch["doc_id"].to_pylist(), pc.utf8_lower(batch["text"]), batch["toxic"]
        ):
            words = _WORD.findall(text.as_py())
            if not is_toxic.as_py():
                clean_counts.update(set(words))
            elif words:
                contexts = dict(zip(words, zip(["", *words], [*words[1:], ""])))
                yield pa.record_batch(
                    [
                        list(contexts),
                        *zip(*contexts.values()),
                        [doc_id] * len(contexts),
                        [0] * len(contexts),
                    ],
                    schema,
                )
        yield pa.record_batch(
            [
                list(clean_counts),
                *[[None] * len(clean_counts)] * 3,
                list(clean_counts.values()),
            ],
            schema,
        )


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Count ``clean`` and ``toxic`` documents per word, counting toxic ones only for distinct adjacent words.

    Otherwise, every rare word in a toxic text with many near-duplicates would appear abusive.
    """
    contexts = sample.mapInArrow(
        _extract_word_contexts,
        "word string, before string, after string, doc_id long, clean long",
    )
    return contexts.groupBy("word").agg(
        F.expr("least(count(DISTINCT before), count(DISTINCT after)) AS toxic"),
        F.sum("clean").alias("clean"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )


def _fit_grammar(word_counts: DataFrame, max_stems: int) -> AbuseGrammar:
    """Build a grammar from the common insults consistent with the labels and the stems typical of toxic texts."""
    toxic_total, clean_total = word_counts.selectExpr(
        "sum(toxic)", "sum(clean)"
    ).first()
    if not toxic_total or not clean_total:
        return AbuseGrammar()
    base_rate, (min_length, max_length) = (
        toxic_total / (toxic_total + clean_total),
        _STEM_LENGTHS,
    )
    lengths_sql = f"explode(sequence({min_length}, least(length(word), {max_length})))"
    llr_sql = f"toxic * ln(precision / {base_rate}) + if(clean = 0, 0, clean * ln((1 - precision) / {1 - base_rate}))"
    ranked_stems = (
        word_counts.filter(f"length(word) >= {min_length}")
        .selectExpr("*", f"{lengths_sql} AS letters")
        .groupBy(F.expr("left(word, letters) AS stem"))
        .agg(
            *map(
                F.expr,
                [
                    "sum(toxic) AS toxic",
                    "sum(clean) AS clean",
                    "min(first_id) < max(last_id) AS several",
                ],
            )
        )
        .withColumn("precision", F.expr("toxic / (toxic + clean)"))
        .filter(
            f"several AND toxic >= clean * {_MIN_LIFT * toxic_total / clean_total}D AND {llr_sql} >= {_MIN_EVIDENCE}"
        )
        .orderBy(F.expr(llr_sql).desc(), F.length("stem").desc(), "stem")
    )
    stems = []
    for (stem,) in ranked_stems.select("stem").take(50 * max_stems):
        if len(stems) < max_stems and not any(
            stem.startswith(other) or other.startswith(stem) for other in stems
        ):
            stems.append(stem)
    insult_counts = word_counts.filter(F.col("word").isin(*COMMON_INSULTS))
    benign_words = insult_counts.filter(
        f"(toxic + 1) / (toxic + clean + 1) < {2 * base_rate}"
    )
    return AbuseGrammar(
        COMMON_INSULTS
        - {row.word for row in benign_words.filter("clean > toxic").collect()},
        stems,
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a Gaussian prior centred on the default coefficients."""
    coefficients = prior = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (predicted - labels) + (coefficients - prior) / _PRIOR_VARIANCE
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(prior)
        ) / _PRIOR_VARIANCE
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / (1 + np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_stems: int = MAX_STEMS,
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (columns ``doc_id`` and ``toxic``, 0 or 1).

    Samples at most ``max_training_rows`` labels by hashing their ids, and learns at most ``max_stems`` stems. Null
    labels are ignored and conflicting labels resolve to toxic. Returns the default model unless both classes occur.
    """
    doc_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) > 0 AS toxic"
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    with lean_steps(docs.sparkSession), written(
        select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    ) as sample:
        if sample.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        with written(_count_words_by_label(sample)) as word_counts:
            grammar = _fit_grammar(word_counts, max_stems)
        rows = sorted(
            _with_features(sample, grammar).select("features", "toxic").collect()
        )
    return ToxicityModel(
        grammar,
        _fit_logistic_regression(*(np.array(column, float) for column in zip(*rows))),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return a ``score`` from 0 to 1, a ``toxic`` flag and the matched ``clauses`` for each ``doc_id``.

    Null and empty texts are scored like any text with no matches. Long texts are never truncated, and empty input
    returns no rows. See :mod:`kerbsight.llm.corpus` for the handling of null ids, duplicate ids and extra columns.
    """
    scored = _with_features(select_texts(docs), model.grammar).withColumn(
        "score", _predict_probability(model)
    )
    return scored.select(
        "doc_id", "score", (F.col("score") >= threshold).alias("toxic"), "clauses"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out documents that :func:`score_toxicity` flags as toxic, keeping all columns. No text is shuffled."""
    df = repartition_small_scan(deduplicate_by_doc_id(docs))
    df = df.selectExpr(
        "struct(*) AS row", "make_valid_utf8(coalesce(string(text), '')) AS text"
    )
    return (
        _with_features(df, model.grammar)
        .filter(_predict_probability(model) < threshold)
        .select("row.*")
    )
