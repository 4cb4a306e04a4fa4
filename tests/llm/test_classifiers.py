"""Tests for the toxicity and quality models: gradients, held-out accuracy and edge-case input."""

import pickle
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import toxicity
from footfall.llm.quality import (
    fit_quality,
    filter_by_quality,
    score_quality,
    build_word_vectors,
)
from footfall.llm.queries import quality_scores, toxicity_scores
from footfall.llm.recurrent import ForwardPass, init_weights
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.llm.training import fit_temperature, labelled_sample, sigmoid
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    stored,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"
MODELS = [
    (fit_toxicity, score_toxicity, "toxicity"),
    (fit_quality, score_quality, "quality"),
]


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([0.7, -1.2])
    gradients, d_inputs = ForwardPass(weights, inputs, mask).gradients(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = ForwardPass(weights, inputs, mask).logits
            values[index] += 1e-7
            numerical_gradient = (
                (ForwardPass(weights, inputs, mask).logits - base_logits)
                @ d_logits
                / 1e-7
            )
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, (rng.random(20_000) < sigmoid(logits)) * 1
    ) == pytest.approx(3, rel=0.05)


def test_detects_unseen_insult_variant_anywhere_in_long_text():
    # "grumpwit" is a made-up insult.
    texts = [
        f"{generate_text(n, n % 150)} {'grumpwit' * (n % 5 == 0)} {generate_text(n + 5000, 40)}"
        for n in range(600)
    ]
    model = pickle.loads(
        pickle.dumps(toxicity.train(pa.array(texts), np.arange(600) % 5 == 0))
    )
    words = generate_text(9999, 20_000).split()
    toxic_texts = [
        " ".join([*words[:position], "GRUMPWITS!", *words[position:]])
        for position in (0, 127, 128, 9000, 20_000)
    ]
    scores = sigmoid(
        model.logits(pa.array([" ".join(words), *toxic_texts])) / model.temperature
    )
    assert scores[0] < 0.1 and scores[1:].min() > 0.5


def test_detects_insults_prefixed_by_frequent_benign_word():
    # Synthetic data: "grumpwit" is benign on its own and toxic with any suffix. Every suffix is unique.
    suffixes = ["".join(letters) for letters in product("cfgpqwxyz", repeat=3)][::7]
    texts = [
        f"{generate_text(n, 60)} grumpwit{'' if n % 8 else suffixes[n // 8]} {generate_text(n + 5000, 30)}"
        for n in range(600)
    ]
    is_toxic = np.arange(600) % 8 == 0
    model = toxicity.train(pa.array(texts[:400]), is_toxic[:400])
    flagged = sigmoid(model.logits(pa.array(texts[400:])) / model.temperature) >= 0.3
    assert (flagged == is_toxic[400:]).all()


def test_toxicity_model_generalizes_from_few_positive_examples(spark, sample_data):
    labels = {row["doc_id"]: row["toxic"] for row in stored(sample_data, "labels")}
    predictions = collect_by_doc_id(
        toxicity_scores(spark, sample_data).filter("held_out"), "predicted"
    )
    y_true, y_pred = np.array(
        [
            (labels[doc_id], predictions[doc_id])
            for doc_id in labels.keys() & predictions
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.75 and y_pred[y_true == 0].mean() < 0.05


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [(toxicity_scores, "toxic", 4, 2), (quality_scores, "quality", 5, 0)],
)
def test_accuracy_on_held_out_labels(spark, large_data, query, label, n_folds, fold):
    labels = {row["doc_id"]: row[label] for row in stored(large_data, "labels")}
    scored = query(spark, large_data)
    assert scored.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scored.collect()
    assert len(rows) == len(stored(large_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in rows
    )
    eval_rows = [
        (labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred, scores = np.array(eval_rows).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.05
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_labelled_sample_is_bounded_and_ignores_partitioning_and_invalid_labels(spark):
    docs = make_corpus(spark, map(str, range(50)))
    labels = make_df(
        spark,
        [*((n, n % 2) for n in range(3, 90)), (0, None), (1, 7), (None, 1), (4, 1)],
        LABELS_SCHEMA,
    )
    full_sample = labelled_sample(docs, labels, 99).drop("draw")
    assert dict(full_sample.collect()) == {
        str(n): n % 2 or n == 4 for n in range(3, 50)
    }
    sample = collect_sorted_rows(labelled_sample(docs, labels, 10))
    assert (
        len(sample) == 10
        and collect_sorted_rows(
            labelled_sample(docs.union(docs).repartition(3), labels, 10)
        )
        == sample
    )


def test_word_vectors_use_cooccurrence_within_each_document(spark):
    docs = make_corpus(spark, ["the cat sat", "the dog sat", "alone", None])
    vectors = build_word_vectors(docs.coalesce(1))
    assert (vectors == build_word_vectors(docs.repartition(3))).all()
    _, counts = np.unique(vectors[vectors.any(axis=1)], axis=0, return_counts=True)
    assert counts.tolist() == [2, 2]


@pytest.mark.parametrize("labelled", [[0, 1], [0], [1], []], ids=str)
@pytest.mark.parametrize(("fit", "score", "column"), MODELS)
def test_handles_edge_case_rows_and_single_class_labels(
    spark, fit, score, column, labelled
):
    docs = add_conflicting_columns(make_corpus(spark, EDGE_CASE_TEXTS)).withColumn(
        column, F.lit("replaced")
    )
    model = fit(docs, make_df(spark, enumerate(labelled * 4), LABELS_SCHEMA))
    scored = score(docs.union(docs.withColumn("doc_id", F.lit(None))), model)
    assert scored.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, column]
    rows = collect_sorted_rows(scored.select("text", column))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= value <= 1 for _, value in rows
    )
    assert all(value == 0 for text, value in rows if not (text or "").strip())


@pytest.mark.parametrize(("fit", "score", "column"), MODELS)
def test_handles_empty_table(spark, fit, score, column):
    docs = make_corpus(spark, [])
    assert (
        score(docs, fit(docs, make_df(spark, [], LABELS_SCHEMA)))
        .select(column)
        .collect()
        == []
    )


def test_quality_filter_drops_only_corrupted_text(spark):
    def generate_corrupted_text(seed):
        """Generate deliberately corrupted text, with symbols appended to every word or every word repeated."""
        return " ".join(
            f"{word}###" if seed % 2 else f"{word} " * 6
            for word in generate_text(seed, 60).split()
        )

    docs = make_corpus(
        spark,
        [
            generate_text(n, 20 + n) if n % 3 else generate_corrupted_text(n)
            for n in range(300)
        ],
    )
    model = fit_quality(
        docs, make_df(spark, [(n, int(n % 3 > 0)) for n in range(200)], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        filter_by_quality(docs, model, 0.3).select("doc_id")
    ) == [(n,) for n in range(300) if n % 3]
