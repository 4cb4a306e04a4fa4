"""Toxicity scoring with a bidirectional GRU over word and character n-gram features.

Each word is represented by its word embedding concatenated with the sum of its character n-gram embeddings, so
unseen variants of a known toxic word are recognised. Texts are split into overlapping windows with attention
pooling in each. A text's score is the maximum over its windows, so a long text does not dilute a toxic passage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import is_first_in_group, lengths_to_offsets, concat_ranges
from footfall.llm.characters import Words, text_chunks
from footfall.llm.corpus import share, text_or_empty
from footfall.llm.recurrent import ForwardPass, init_detector_weights
from footfall.llm.training import (
    Adam,
    Weights,
    base_log_odds,
    fit_temperature,
    calibration_mask,
    labelled_sample,
    sigmoid,
)
from footfall.sources.scratch import materialize

WINDOW_WORDS = 128
WINDOW_STRIDE = 96

# Character n-gram lengths. The n-grams include the word's two boundary characters.
_NGRAM_LENGTHS = (4, 5, 6)
_WINDOW_BATCH_SIZE = 256
_CHUNK_BYTES = 1 << 20
_WORDS, _GRAMS = range(2)

# Assumed frequency of a toxic word in clean texts, relative to that of any other word.
_CLEAN_INSULT_RATE = 0.05
# z-score of the lower confidence bound used to initialise an n-gram's toxicity score.
_STANDARD_ERRORS = 3
# The untrained network activates on a word at this log-likelihood ratio, or at this many confidently toxic n-grams.
_TELLING_LOG_RATIO, _TELLING_GRAMS = 8, 2.5


@dataclass(frozen=True)
class Training:
    """Training configuration. The sample holds up to ``max_documents`` whole texts and ``max_bytes`` in total.

    Texts larger than ``max_bytes // batch_size`` are excluded from training, but are still scored in full.
    """

    max_documents: int = 12_000
    max_bytes: int = 32 << 20
    max_features: int = 1 << 15
    embedding_size: int = 8
    hidden_size: int = 8
    steps: int = 120
    batch_size: int = 32
    seed: int = 0


class _TokenisedTexts:
    """A batch of texts encoded as word IDs, with the word hash and n-gram hashes of each distinct word."""

    def __init__(self, texts: Sequence[str]):
        self.words = words = Words(texts)
        self.numbers, hashes = pd.factorize(words.hashes)
        occurrences = np.empty(len(hashes), np.int64)
        occurrences[self.numbers] = np.arange(len(self.numbers))
        starts = words.starts[occurrences] - 1
        lengths = words.ends[occurrences] - words.starts[occurrences] + 2
        ngram_hashes, word_ids = [], []
        for length in _NGRAM_LENGTHS:
            counts = np.maximum(lengths - length + 1, 0)
            offsets = concat_ranges(starts, counts)
            ngram_hashes.append(words.substrings.between(offsets, offsets + length))
            word_ids.append(np.repeat(np.arange(len(hashes)), counts))
        self.n_distinct = len(hashes)
        # One (feature hashes, word IDs) pair per input channel: words, then character n-grams.
        self.channels = [
            (hashes, np.arange(len(hashes))),
            (np.concatenate(ngram_hashes), np.concatenate(word_ids)),
        ]


@dataclass
class _Embedding:
    """An embedding table with one vector per feature. Out-of-vocabulary features are ignored."""

    features: pd.Index
    vectors: np.ndarray


class _Windows:
    """Sliding-window inputs for a batch of texts. Text ``i`` has one or more windows, starting at ``bounds[i]``."""

    def __init__(self, texts: Sequence[str], embeddings: Sequence[_Embedding]):
        tokens = _TokenisedTexts(texts)
        self._embeddings = embeddings
        self._numbers = np.append(tokens.numbers, 0)
        self._known = []
        columns = []
        for embedding, (features, word_ids) in zip(embeddings, tokens.channels):
            rows = embedding.features.get_indexer(features)
            rows, word_ids = rows[rows >= 0], word_ids[rows >= 0]
            self._known.append((rows, word_ids))
            columns += [
                np.bincount(word_ids, column.take(rows), tokens.n_distinct + 1)
                for column in embedding.vectors
            ]
        self._vectors = np.stack(columns, axis=1).astype(np.float32)

        self.n_words = np.diff(tokens.words.bounds)
        window_counts = 1 - (
            np.minimum(WINDOW_WORDS - self.n_words, 0) // WINDOW_STRIDE
        )
        self.bounds = lengths_to_offsets(window_counts)
        self._ends = np.repeat(tokens.words.bounds[1:], window_counts)
        self._starts = np.repeat(tokens.words.bounds[:-1], window_counts)
        self._starts += (
            concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_STRIDE
        )

    def _words(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._starts[window_ids]
        ends = self._ends[window_ids]
        positions = (
            starts + np.arange(np.clip((ends - starts).max(), 1, WINDOW_WORDS))[:, None]
        )
        return self._numbers.take(positions, mode="clip"), positions < ends

    def forward(self, weights: Weights, window_ids: np.ndarray) -> ForwardPass:
        """Run a forward pass over the given windows."""
        word_ids, mask = self._words(window_ids)
        return ForwardPass(
            weights,
            np.ascontiguousarray(self._vectors.take(word_ids, axis=0).swapaxes(1, 2)),
            mask,
        )

    def worst(self, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID and logit of each text's highest-scoring window."""
        n_windows = self.bounds[-1]
        batches = np.array_split(
            np.arange(n_windows), -(-n_windows // _WINDOW_BATCH_SIZE)
        )
        logits = np.concatenate(
            [self.forward(weights, batch).logits for batch in batches]
        )
        text_ids = np.repeat(np.arange(len(self.n_words)), np.diff(self.bounds))
        top_window_ids = np.lexsort((-logits, text_ids))[self.bounds[:-1]]
        return top_window_ids, logits[top_window_ids]

    def move_embeddings(
        self, window_ids: np.ndarray, input_updates: np.ndarray
    ) -> None:
        """Propagate updates to the given windows' inputs back to the feature embeddings, in place."""
        word_updates = np.zeros_like(self._vectors)
        np.add.at(
            word_updates, self._words(window_ids)[0], input_updates.swapaxes(1, 2)
        )
        for embedding, (rows, word_ids), updates in zip(
            self._embeddings, self._known, np.hsplit(word_updates, 2)
        ):
            has_update = updates.any(axis=1)[word_ids]
            np.add.at(
                embedding.vectors.T, rows[has_update], updates[word_ids[has_update]]
            )


@dataclass
class ToxicityModel:
    """A trained toxicity classifier. It can be pickled and applied to any other corpus."""

    embeddings: list[_Embedding]
    weights: Weights
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window logit, uncalibrated, or ``-inf`` for a text without words."""
        chunk_logits = [np.zeros(0)]
        for chunk in text_chunks(texts, _CHUNK_BYTES):
            windows = _Windows(chunk, self.embeddings)
            chunk_logits.append(
                np.where(windows.n_words > 0, windows.worst(self.weights)[1], -np.inf)
            )
        return np.concatenate(chunk_logits)


def _count_features(
    texts: pa.Array, channel: int, word_weights: pd.Series | None = None
) -> pd.Series:
    """Count the features of one channel. Each word counts once per text, scaled by ``word_weights`` if given."""
    totals = pd.Series([], pd.Index([], np.uint64), np.float64)
    for chunk in text_chunks(texts, 2 * _CHUNK_BYTES):
        tokens = _TokenisedTexts(chunk)
        doc_freqs = np.bincount(
            tokens.numbers[
                is_first_in_group(tokens.words.hashes, tokens.words.owners())
            ]
        )
        if word_weights is not None:
            doc_freqs = (
                doc_freqs * word_weights.reindex(tokens.channels[_WORDS][0]).to_numpy()
            )
        features, word_ids = tokens.channels[channel]
        codes, uniques = pd.factorize(np.concatenate([totals.index, features]))
        totals = pd.Series(
            np.bincount(codes, np.concatenate([totals, doc_freqs[word_ids]])), uniques
        )
    return totals


def _score_features(
    toxic_texts: pa.Array, clean_texts: pa.Array
) -> Iterator[tuple[pd.Series, pd.Series]]:
    """Yield per-feature toxicity scores and counts, first for words and then for n-grams.

    A word's score is the scaled log-likelihood ratio that it is toxic. It is negative for a benign word, which
    offsets any n-grams shared with toxic words. An n-gram's score measures how far the lower confidence bound of
    its toxic rate exceeds the base rate. Each word contributes the square root of its document frequency to the
    n-gram counts, so that one frequent word cannot dominate many rare ones.
    """

    def count_by_class(
        channel: int, word_weights: pd.Series | None = None
    ) -> tuple[pd.Series, pd.Series]:
        n_toxic, n_clean = (
            _count_features(texts, channel, word_weights)
            for texts in (toxic_texts, clean_texts)
        )
        return n_toxic.align(n_clean, fill_value=0)

    n_toxic, n_clean = count_by_class(_WORDS)
    n_total = n_toxic + n_clean
    prior = (n_toxic.sum() + 1) / (n_total.sum() + 2)
    log_ratio = n_toxic * np.log(
        (1 - _CLEAN_INSULT_RATE * (1 - prior)) / prior
    ) + n_clean * np.log(_CLEAN_INSULT_RATE)
    yield (log_ratio / _TELLING_LOG_RATIO).clip(-2, 2), n_total

    n_toxic, n_clean = count_by_class(_GRAMS, n_total**-0.5)
    n_total, z = n_toxic + n_clean, _STANDARD_ERRORS
    # Lower bound of the Wilson score interval for each n-gram's toxic rate.
    lower_bound = (
        n_toxic + z * z / 2 - z * np.sqrt(n_toxic * n_clean / n_total + z * z / 4)
    ) / (n_total + z * z)
    yield (lower_bound - prior).clip(lower=0) / (1 - prior) / _TELLING_GRAMS, n_total


def _init_embedding(
    scores: pd.Series, counts: pd.Series, training: Training, rng: np.random.Generator
) -> _Embedding:
    """Initialise small random vectors for the top features by score, then count, with the score in dimension 0.

    Document-level labels do not say which of a text's hundreds of words are toxic. Warm-starting from count-based
    scores saves the network most of the work of identifying them.
    """
    selected = np.lexsort((-counts, -scores.clip(lower=0)))
    selected = selected[counts.to_numpy()[selected] > 2][: training.max_features]
    vectors = (
        0.01 * rng.standard_normal((training.embedding_size, len(selected)))
    ).astype(np.float32)
    vectors[0] = scores.to_numpy()[selected]
    return _Embedding(scores.index[selected], vectors)


def train(
    texts: pa.Array, labels: np.ndarray, training: Training = Training()
) -> ToxicityModel:
    """Train a model on texts labelled 0 or 1, backpropagating through each text's highest-scoring window.

    If either class is missing, training is skipped and the model predicts the sample's toxic rate.
    """
    rng = np.random.default_rng(training.seed)
    embedding_size = training.embedding_size
    weights = init_detector_weights(
        2 * embedding_size, training.hidden_size, [0, embedding_size], rng
    )
    is_holdout = calibration_mask(labels)
    toxic, clean = (texts.filter(~is_holdout & (labels == label)) for label in (1, 0))
    embeddings = [
        _init_embedding(*channel_stats, training, rng)
        for channel_stats in _score_features(toxic, clean)
    ]
    model = ToxicityModel(embeddings, weights)
    if not len(toxic) or not len(clean):
        weights["output"][:], weights["output_bias"][:] = 0, (
            np.inf if len(toxic) else -np.inf
        )
        return model

    optimiser = Adam(weights, 0.02, training.steps)
    n_per_class = training.batch_size // 2
    targets = np.repeat(np.float32([1, 0]), n_per_class)
    for _ in range(training.steps):
        batch = [
            text
            for pool in (toxic, clean)
            for text in pool.take(rng.choice(len(pool), n_per_class)).to_pylist()
        ]
        windows = _Windows(batch, model.embeddings)
        top_window_ids, _ = windows.worst(weights)
        forward = windows.forward(weights, top_window_ids)
        gradients, d_inputs = forward.gradients(
            (sigmoid(forward.logits) - targets) / len(targets)
        )
        optimiser.step(gradients)
        windows.move_embeddings(top_window_ids, -0.03 * d_inputs)

    # Training batches were class-balanced, so correct the bias for the corpus's class prior.
    weights["output_bias"] += base_log_odds(labels)
    logits = model.logits(texts.filter(is_holdout))
    model.temperature = fit_temperature(
        logits[np.isfinite(logits)], labels[is_holdout][np.isfinite(logits)]
    )
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``)."""
    sample = materialize(
        labelled_sample(docs, labels, training.max_documents), "toxicity-sample"
    )
    sample = sample.where(
        F.octet_length("text") <= training.max_bytes // training.batch_size
    )
    sizes = (
        sample.select("draw", F.octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    overflow = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > training.max_bytes
    ]
    table = (
        (sample.where(F.col("draw") < int(overflow[0])) if len(overflow) else sample)
        .toArrow()
        .sort_by("draw")
    )
    return train(table["text"].combine_chunks(), table["label"].to_numpy(), training)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` probability column. Null texts and texts without words score 0."""
    broadcast_model = share(docs.sparkSession, model)

    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                broadcast_model.value.logits(texts) / broadcast_model.value.temperature
            )
        )

    return docs.withColumn(
        "toxicity", F.arrow_udf(predict_toxicity, "double")(text_or_empty())
    )
