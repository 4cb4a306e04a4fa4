"""Quota allocation for a data mix: capped targets, exact random splits across shards, and keyed permutations.

All results are deterministic given the seed, so each task can compute its part independently, even after a restart.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from footfall.llm.arrays import mix64

_FEISTEL_ROUNDS = 6


def capped_targets(
    caps: Sequence[Fraction], weights: Sequence[Fraction], total: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others, also by weight."""
    targets = [Fraction(0)] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            remaining * weights[source] / remaining_weight, caps[source]
        )
        remaining -= targets[source]
        remaining_weight -= weights[source]
    return targets


def multivariate_hypergeometric(
    counts: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count for each category.

    NumPy's sampler is limited to a billion items. This one takes a Bernoulli sample, then adds or removes a few
    items uniformly at random to reach the exact size. No step favours any item, so all such subsets are equally likely.
    """
    sampled = rng.binomial(counts, n_draws / max(counts.sum(), 1))
    surplus = int(sampled.sum()) - n_draws
    pool = sampled if surplus > 0 else counts - sampled
    to_adjust = np.searchsorted(
        np.cumsum(pool),
        rng.choice(pool.sum(), abs(surplus), replace=False),
        side="right",
    )
    return sampled - np.sign(surplus) * np.bincount(to_adjust, minlength=len(counts))


def split_quotas(
    quotas: np.ndarray, n_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the index, per-source block offsets and per-source block counts of each shard in ``shard_range``.

    The shards are bisected recursively, and each node splits its quotas with one hypergeometric draw. Shard sizes
    differ by at most one block, and each source's quota is met exactly. Subtrees that don't overlap ``shard_range``
    are skipped.
    """
    total = int(quotas.sum())

    def split_range(
        low: int, high: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        if high <= shard_range.start or shard_range.stop <= low:
            return
        if high - low == 1:
            yield low, offsets, counts
            return
        middle = (low + high) // 2
        n_draws = middle * total // n_shards - low * total // n_shards
        left_counts = multivariate_hypergeometric(
            counts, n_draws, np.random.default_rng([seed, low, high])
        )
        yield from split_range(low, middle, offsets, left_counts)
        yield from split_range(
            middle, high, offsets + left_counts, counts - left_counts
        )

    return split_range(0, n_shards, np.zeros_like(quotas), quotas)


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    A Feistel network permutes the range up to the next power of four, with cycle walking for out-of-range values.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
