"""A quality classifier over random-indexing word vectors (Kanerva et al., 2000).

Every token has a sparse random index vector, and its embedding is the sum of its neighbours' index vectors across
the corpus. A document's embeddings are pooled into their mean and a few diversity features. A two-layer network maps
these to a logit, and temperature scaling fitted on held-out rows turns that into a calibrated probability.

Tokens are case-sensitive words and punctuation runs, since all caps and excess punctuation indicate low quality.
They are hashed into a fixed number of buckets, so the model size does not grow with the corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import SubstringHashes, runs
from footfall.llm.characters import Characters, folded, text_chunks
from footfall.llm.corpus import share, text_or_empty
from footfall.llm.training import (
    Adam,
    Weights,
    base_log_odds,
    fit_temperature,
    calibration_mask,
    labelled_sample,
    random_weights,
    sigmoid,
)

HASH_BUCKETS = 1 << 15
EMBEDDING_DIM = 64

# Number of +1/-1 entries in an index vector, each derived from one byte of the token's hash.
_INDEX_VECTOR_NONZEROS = 4
# Token distances at which vectors are compared, to detect repeated words with or without punctuation between them.
_LAGS = (1, 2)
_N_FEATURES = EMBEDDING_DIM + len(_LAGS) + 2
_TOKEN_BATCH_SIZE = 4096
_SPACE, _WORD, _PUNCTUATION = range(3)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_documents`` caps the network's labelled rows; word vectors use all documents."""

    max_documents: int = 50_000
    hidden_size: int = 32
    steps: int = 3000
    batch_size: int = 128
    weight_decay: float = 1e-3
    seed: int = 0


def _classify_character(character: str) -> int:
    return (
        _WORD if folded(character) else _SPACE if character.isspace() else _PUNCTUATION
    )


def _tokenise(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, their hash buckets, and per-text token offsets ending with the total token count."""
    characters = Characters(texts)
    char_classes = characters.mapped(_classify_character, np.uint8)
    starts, lengths = runs(char_classes)
    is_token = char_classes[starts] != _SPACE
    starts = starts[is_token]
    lengths = lengths[is_token]
    hashes = SubstringHashes(characters.codes).between(starts, starts + lengths)
    return (
        hashes,
        (hashes >> 32).view(np.int64) % HASH_BUCKETS,
        np.searchsorted(starts, characters.bounds),
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors of each token's left and right neighbours by hash bucket, within one partition."""
    sums = np.zeros(HASH_BUCKETS * EMBEDDING_DIM, np.int64)
    for texts in (chunk for batch in batches for chunk in text_chunks(batch["text"])):
        hashes, buckets, offsets = _tokenise(texts)
        has_left = np.ones(len(hashes) + 1, np.int64)
        has_left[offsets] = 0
        row_starts = buckets * EMBEDDING_DIM
        are_neighbours = has_left[1:-1]
        for byte_index in range(_INDEX_VECTOR_NONZEROS):
            bits = (hashes >> (8 * byte_index)).view(np.int64)
            columns = (bits >> 1) & (EMBEDDING_DIM - 1)
            signs = 2 * (bits & 1) - 1
            np.add.at(sums, row_starts[1:] + columns[:-1], signs[:-1] * are_neighbours)
            np.add.at(sums, row_starts[:-1] + columns[1:], signs[1:] * are_neighbours)
    sums = sums.reshape(HASH_BUCKETS, EMBEDDING_DIM)
    used_buckets = np.flatnonzero(sums.any(axis=1))
    contexts = pa.ListArray.from_arrays(
        np.arange(len(used_buckets) + 1, dtype=np.int32) * EMBEDDING_DIM,
        sums[used_buckets].ravel(),
    )
    yield pa.record_batch({"slot": used_buckets, "context": contexts})


def build_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build one unit-length context vector per hash bucket from all documents. Buckets without context get zeros."""
    partial_sums_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        _sum_contexts, "slot long, context array<long>"
    )
    totals = (
        partial_sums_df.groupBy("slot")
        .agg(*(F.sum(F.col("context")[dim]) for dim in range(EMBEDDING_DIM)))
        .toArrow()
    )
    vectors = np.zeros((HASH_BUCKETS, EMBEDDING_DIM))
    vectors[totals["slot"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def _pool(buckets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Pool one text's word vectors into features: mean vector, similarity at each lag, variance and log token count."""
    total = np.zeros(EMBEDDING_DIM)
    similarity = np.zeros(len(_LAGS))
    for start in range(0, len(buckets), _TOKEN_BATCH_SIZE):
        batch = vectors.take(
            buckets[start : start + _TOKEN_BATCH_SIZE + _LAGS[-1]], axis=0
        )
        total += batch[:_TOKEN_BATCH_SIZE].sum(axis=0)
        shifted_batches = (batch[lag : lag + _TOKEN_BATCH_SIZE] for lag in _LAGS)
        similarity += [
            np.vdot(batch[: len(shifted)], shifted) for shifted in shifted_batches
        ]
    mean = total / max(len(buckets), 1)
    similarity = similarity / max(len(buckets), 1)
    return np.concatenate([mean, similarity, [1 - mean @ mean, np.log1p(len(buckets))]])


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return the pooled feature matrix, with one row per text."""
    chunks = map(_tokenise, text_chunks(texts))
    rows = [
        _pool(text_buckets, vectors)
        for _, buckets, offsets in chunks
        for text_buckets in np.split(buckets, offsets[1:-1])
    ]
    return np.array(rows, np.float32).reshape(-1, _N_FEATURES)


@dataclass
class _Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass and return the standardised inputs, hidden activations and logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(
            inputs @ self.weights["hidden"].T + self.weights["hidden_bias"], 0
        )
        return (
            inputs,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, weight_decay: float
    ) -> Weights:
        """Return the gradients of the mean cross-entropy loss with L2 regularisation."""
        inputs, hidden, logits = self.layers(features)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.weights["output"]) * (hidden > 0)
        return {
            "hidden": d_hidden.T @ inputs + weight_decay * self.weights["hidden"],
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden + weight_decay * self.weights["output"],
            "output_bias": d_logits.sum(keepdims=True),
        }


def _fit_network(
    features: np.ndarray, labels: np.ndarray, training: TrainingConfig
) -> _Network:
    rng = np.random.default_rng(training.seed)
    weights = {
        "hidden": random_weights(rng, training.hidden_size, features.shape[1]),
        "hidden_bias": np.zeros(training.hidden_size, np.float32),
        "output": np.zeros(training.hidden_size, np.float32),
        "output_bias": np.float32([base_log_odds(labels)]),
    }
    if len(np.unique(labels)) < 2:
        return _Network(np.float32(0), np.float32(1), weights)

    scale = features.std(axis=0) + np.float32(1e-3)
    # Scale the mean vector down to the weight of a single feature so that its many dimensions don't dominate.
    scale[:EMBEDDING_DIM] *= np.sqrt(EMBEDDING_DIM)
    network = _Network(features.mean(axis=0), scale, weights)
    is_held_out = calibration_mask(labels)
    optimiser = Adam(weights, 0.01, training.steps)
    for batch in rng.choice(
        np.flatnonzero(~is_held_out), (training.steps, training.batch_size)
    ):
        optimiser.step(
            network.gradients(features[batch], labels[batch], training.weight_decay)
        )
    network.temperature = fit_temperature(
        network.layers(features[is_held_out])[-1], labels[is_held_out]
    )
    return network


@dataclass
class QualityModel:
    """Word vectors with a fitted network. It can be pickled and used on any other corpus."""

    vectors: np.ndarray
    network: _Network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for a text with no tokens."""
        features = _pooled(texts, self.vectors)
        logits = self.network.layers(features)[-1].astype(np.float64)
        return np.where(
            features[:, -1] > 0, sigmoid(logits / self.network.temperature), 0.0
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Build word vectors from all documents and fit the classifier on those in ``labels`` (``doc_id``, ``label``).

    Label 1 is high quality and 0 is low quality. If either class is missing, the model predicts the smoothed base rate.
    """
    vectors = build_word_vectors(docs)
    broadcast_vectors = share(docs.sparkSession, vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_pooled(texts, broadcast_vectors.value)), pa.list_(pa.float32())
        )

    sample_df = labelled_sample(docs, labels, training.max_documents)
    examples = sample_df.select(
        "draw",
        "label",
        F.arrow_udf(extract_features, "array<float>")("text").alias("features"),
    )
    examples = examples.toArrow().sort_by("draw")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return QualityModel(
        vectors, _fit_network(features, examples["label"].to_numpy(), training)
    )


def _quality_score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = share(docs.sparkSession, model)

    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts))

    return F.arrow_udf(predict_quality, "double")(text_or_empty())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` column: the probability that the text is high quality, or 0 if it is null, empty or blank."""
    return docs.withColumn("quality", _quality_score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with the schema unchanged."""
    return docs.filter(_quality_score(docs, model) >= threshold)
