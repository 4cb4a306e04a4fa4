"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an identifier is not enough if it can be inferred from its context. An entity c has information content
IC(c) = -log p(c), of which a term t discloses PMI(c, t) = log p(c | t) - log p(c). Both are estimated from document
frequencies over the whole corpus. A term that discloses too large a fraction of any entity's information is
generalised to its prefix if that prefix is safe by the same measure, and is removed otherwise.

Any word may co-occur with an entity once by chance, so p(c | t) is smoothed: the first co-occurrence has weight
p(c) instead of 1. A term that never occurs without the entity still discloses it fully, however rare both are,
while a term that co-occurs with it only once and also occurs elsewhere discloses nothing.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.arrays import is_first_in_group, lengths_to_offsets, concat_ranges
from footfall.llm.characters import Words, text_chunks
from footfall.llm.corpus import settle, share, text_or_empty
from footfall.llm.identifiers import Span, canonicalise_identifier, find_identifiers
from footfall.operators.skew import skew_join_summary

GENERALISED, REMOVED = "generalised", "removed"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SANITISED_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control which entities are protected and how strictly.

    Entities are all identifiers in the corpus, plus the words or names listed in ``protected``. A term co-occurs with
    an entity if both appear in the same text. It is revealing if it discloses at least the fraction
    ``max_disclosure`` of the entity's information. Generalising a term keeps its first ``stem_chars`` characters.
    Revealing terms are redacted in all texts or, if ``everywhere`` is False, only in texts that mention an entity.
    """

    protected: tuple[str, ...] = ()
    max_disclosure: float = 0.9
    stem_chars: int = 3
    everywhere: bool = True

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all entity mentions in the text."""
        spans = find_identifiers(text)
        if pattern := "|".join(
            re.escape(name)
            for name in sorted(self.protected, key=len, reverse=True)
            if name
        ):
            spans += [
                Span("protected", *match.span())
                for match in re.finditer(rf"(?i)(?<!\w)(?:{pattern})(?!\w)", text)
            ]
        return spans


class _Terms:
    """The words outside entity mentions in a batch of texts, each with its row index, offsets, hash and stem hash."""

    def __init__(
        self,
        texts: Sequence[str],
        mentions: Sequence[list[Span]],
        policy: RedactionPolicy,
    ):
        words = Words(texts)
        mention_positions = [
            (row, span.start, span.end)
            for row, spans in enumerate(mentions)
            for span in spans
        ]
        rows, starts, ends = np.array(mention_positions, np.int64).reshape(-1, 3).T
        first_words = np.searchsorted(
            words.ends, words.text_starts[rows] + starts, side="right"
        )
        is_term = np.ones(len(words.hashes), bool)
        is_term[
            concat_ranges(
                first_words,
                np.searchsorted(words.starts, words.text_starts[rows] + ends)
                - first_words,
            )
        ] = False

        self.rows = words.owners()[is_term]
        self.text_starts = words.text_starts
        self.starts = words.starts[is_term]
        self.ends = words.ends[is_term]
        self.hashes = words.hashes[is_term]
        # Invert the hash so a stem does not collide with an identically spelled word. A short word is its own stem.
        stems = ~words.substrings.between(
            self.starts, np.minimum(self.starts + policy.stem_chars, self.ends)
        )
        self.stems = np.where(
            self.ends - self.starts > policy.stem_chars, stems, self.hashes
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and hashes of all terms and stems, deduplicated within each text."""
        is_first = is_first_in_group(self.hashes, self.rows)
        rows = self.rows[is_first]
        hashes = self.hashes[is_first]
        stems = self.stems[is_first]
        is_first = is_first_in_group(stems, rows) & (stems != hashes)
        return np.concatenate([rows, rows[is_first]]), np.concatenate(
            [hashes, stems[is_first]]
        ).view(np.int64)

    def lists(self) -> pa.Array:
        """Return one list of distinct term and stem hashes per text."""
        rows, hashes = self.distinct()
        offsets = lengths_to_offsets(
            np.bincount(rows, minlength=len(self.text_starts) - 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, hashes[np.argsort(rows, kind="stable")]
        )


def _hash_text(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True
    )


def _hash_entity(text: str, span: Span) -> int:
    return _hash_text(canonicalise_identifier(span.kind, text[span.start : span.end]))


def _term_counts(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each ``term`` or stem with its document frequency as ``term_documents``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_hashes = [np.zeros(0, np.int64)]
            for chunk in text_chunks(batch["text"]):
                term_hashes.append(
                    _Terms(
                        chunk, [policy.mentions(text) for text in chunk], policy
                    ).distinct()[1]
                )
            counts = pd.Series(np.concatenate(term_hashes)).value_counts(sort=False)
            yield pa.record_batch(
                {"term": counts.index.to_numpy(), "documents": counts.to_numpy()}
            )

    partial_counts = texts.mapInArrow(count_terms, "term long, documents long")
    return partial_counts.groupBy("term").agg(
        F.sum("documents").alias("term_documents")
    )


def _find_texts_with_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``digest``, ``copies``, ``entities`` and ``terms`` for each distinct text that mentions an entity."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in text_chunks(batch["text"])
        ):
            text_counts = Counter(chunk)
            if mentions_by_text := {
                text: spans for text in text_counts if (spans := policy.mentions(text))
            }:
                yield pa.record_batch(
                    {
                        "digest": [_hash_text(text) for text in mentions_by_text],
                        "copies": [text_counts[text] for text in mentions_by_text],
                        "entities": [
                            list({_hash_entity(text, span) for span in spans})
                            for text, spans in mentions_by_text.items()
                        ],
                        "terms": _Terms(
                            list(mentions_by_text),
                            list(mentions_by_text.values()),
                            policy,
                        ).lists(),
                    }
                )

    features = texts.mapInArrow(
        extract_features,
        "digest long, copies long, entities array<long>, terms array<long>",
    )
    agg_exprs = (F.first(name).alias(name) for name in ("entities", "terms"))
    return features.groupBy("digest").agg(F.sum("copies").alias("copies"), *agg_exprs)


def _entity_counts(entity_texts: DataFrame) -> DataFrame:
    """Return one row per text ``digest`` and ``entity``, with the entity's document frequency as ``entity_documents``.

    Entities that occur in exactly the same texts have the same revealing terms, so only one representative is kept.
    """
    mentions = entity_texts.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    agg_exprs = F.sum("copies").alias("entity_documents"), F.bit_xor("digest").alias(
        "texts"
    )
    equivalent_entities = (
        mentions.groupBy("entity").agg(*agg_exprs).groupBy("texts", "entity_documents")
    )
    representatives = equivalent_entities.agg(F.min("entity").alias("entity"))
    return mentions.join(representatives, "entity").select(
        "digest", "entity", "entity_documents"
    )


def _disclosure_ratio(cooccurrence_count: Column, n_documents: int) -> Column:
    """Compute the fraction of an entity's information content that a term discloses.

    Reads their document frequencies from the ``entity_documents`` and ``term_documents`` columns.
    """
    prior = F.col("entity_documents") / n_documents
    posterior = (cooccurrence_count - 1 + prior) / (F.col("term_documents") - 1 + prior)
    return 1 - F.try_divide(F.log(posterior), F.log(prior))


def revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the hash of each revealing ``term`` or stem, with its maximum disclosure ratio as ``disclosure``.

    An entity mentioned in every document has zero information content, so no term reveals it.
    """
    texts = docs.select(text_or_empty().alias("text"))
    n_documents = texts.count() or 1
    entity_texts = settle(_find_texts_with_entities(texts, policy), "naming-texts")
    text_terms = entity_texts.select(
        "digest", "copies", F.explode("terms").alias("term")
    )
    cooccurrences = skew_join_summary(
        text_terms, _term_counts(texts, policy), "term"
    ).join(_entity_counts(entity_texts), "digest")
    # The smaller document frequency bounds the co-occurrence count. Prune pairs that cannot reach the threshold.
    upper_bound = _disclosure_ratio(
        F.least("entity_documents", "term_documents"), n_documents
    )
    candidates = cooccurrences.where(upper_bound >= policy.max_disclosure)
    cooccurrence_count = F.sum("copies").alias("documents")
    pairs = candidates.groupBy(
        "entity", "term", "entity_documents", "term_documents"
    ).agg(cooccurrence_count)
    disclosure = _disclosure_ratio(F.col("documents"), n_documents)
    revealing_pairs = pairs.where(disclosure >= policy.max_disclosure)
    return revealing_pairs.groupBy("term").agg(F.max(disclosure).alias("disclosure"))


def _redact_spans(text: str, spans: list[Span], stem_chars: int) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans are merged into the first one."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            placeholder = (
                f"{text[start : start + stem_chars]}*"
                if kind == GENERALISED
                else f"[{kind.upper()}]"
            )
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _extract_mentions_and_terms(
    texts: Sequence[str], policy: RedactionPolicy
) -> tuple[list[list[Span]], _Terms]:
    """Return the entity mentions in each text, and the terms of the texts that are eligible for term redaction."""
    mentions = [policy.mentions(text) for text in texts]
    eligible_texts = [
        text if spans or policy.everywhere else ""
        for text, spans in zip(texts, mentions)
    ]
    return mentions, _Terms(eligible_texts, mentions, policy)


def _sanitise_batch(
    batch: pa.Array, revealing: pd.Index, policy: RedactionPolicy
) -> pa.Array:
    results = []
    for texts in text_chunks(batch):
        spans, terms = _extract_mentions_and_terms(texts, policy)
        matches = np.flatnonzero(
            revealing.get_indexer(terms.hashes.view(np.int64)) >= 0
        )
        has_safe_stem = revealing.get_indexer(terms.stems[matches].view(np.int64)) < 0
        for kind, indices in (
            (GENERALISED, matches[has_safe_stem]),
            (REMOVED, matches[~has_safe_stem]),
        ):
            rows = terms.rows[indices]
            offsets = (
                np.column_stack([terms.starts[indices], terms.ends[indices]])
                - terms.text_starts[rows, None]
            )
            for row, bounds in zip(rows, offsets.tolist()):
                spans[row].append(Span(kind, *bounds))
        redacted = [
            (_redact_spans(text, text_spans, policy.stem_chars), text_spans)
            for text, text_spans in zip(texts, spans)
        ]
        results.append(pa.array(redacted, _SANITISED_TYPE))
    return pa.concat_arrays(results)


def _sanitise_with_broadcast(
    rows: DataFrame, revealing: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    revealing_broadcast = share(
        rows.sparkSession, pd.Index(revealing.toArrow()["term"].to_numpy())
    )

    def sanitise_texts(texts: pa.Array) -> pa.Array:
        return _sanitise_batch(texts, revealing_broadcast.value, policy)

    return rows.withColumn(
        "result", F.arrow_udf(sanitise_texts, from_arrow_type(_SANITISED_TYPE))("text")
    )


def _sanitise_with_join(
    rows: DataFrame, revealing: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Sanitise by joining each text to only the revealing terms it contains."""

    def extract_terms(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_mentions_and_terms(texts, policy)[1].lists()
                for texts in text_chunks(batch)
            ]
        )

    def sanitise_texts(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return _sanitise_batch(
            texts, pd.Index(terms.flatten().unique().to_numpy()), policy
        )

    rows = rows.withColumn("digest", F.xxhash64("text"))
    terms = rows.select(
        "digest",
        F.explode(F.arrow_udf(extract_terms, "array<long>")("text")).alias("term"),
    )
    revealing_by_text = (
        terms.join(revealing, "term", "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("term").alias("terms"))
    )
    rows_with_terms = skew_join_summary(rows, revealing_by_text, "digest", "left")
    return rows_with_terms.withColumn(
        "result",
        F.arrow_udf(sanitise_texts, from_arrow_type(_SANITISED_TYPE))("text", "terms"),
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    spans_column: str | None = "spans",
    broadcast_terms: int = 2_000_000,
) -> DataFrame:
    """Sanitise the ``text`` column and add the redacted spans of the original text, unless ``spans_column`` is None.

    A span has a ``kind``, and a ``start`` and an exclusive ``end`` in code points. Spans are ordered by kind (email,
    ip, card, phone, protected, generalised, removed) and then by start. A null text stays null and has no spans.
    Duplicate rows count as separate documents. Up to ``broadcast_terms`` revealing terms are broadcast; larger sets
    are joined to the texts, with the same result.
    """
    revealing = settle(revealing_terms(docs, policy).select("term"), "revealing-terms")
    sanitise_fn = (
        _sanitise_with_broadcast
        if revealing.count() <= broadcast_terms
        else _sanitise_with_join
    )
    rows = sanitise_fn(
        docs.select(F.struct("*").alias("row"), text_or_empty().alias("text")),
        revealing,
        policy,
    )
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), F.col("result.text"))
    )
    if spans_column:
        row = row.withField(spans_column, F.col("result.spans"))
    return rows.select(row.alias("row")).select("row.*")
