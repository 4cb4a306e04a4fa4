"""Suffix arrays and longest common prefix (LCP) arrays via the Burrows-Wheeler transform (Beller et al., 2013)."""

import numpy as np

from footfall.llm.arrays import concat_ranges

# A 64-bit sort key must fit a position and at least two ranks.
MAX_SYMBOLS = 1 << 21


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be a unique sentinel.

    Generalises prefix doubling: each pass uses one integer sort to rank suffixes by a prefix several times longer.
    """
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"an index holds {MAX_SYMBOLS} symbols at most")
    position_bits = (n - 1).bit_length()
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(
            prefix_length, min(ranks_per_key * prefix_length, n), prefix_length
        ):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        keys <<= position_bits
        keys |= np.arange(n, dtype=np.uint64)
        keys.sort()
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        keys >>= position_bits
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(is_new_rank, dtype=np.uint64)
        prefix_length *= ranks_per_key


def bounded_common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP array of a BWT: each row's common prefix length with the previous row, capped at ``limit``.

    Rows that share a prefix form an interval. Extending all intervals of one prefix length by a symbol to the
    left gives those of the next length, and an interval end seen for the first time has an LCP of exactly the
    previous length. Only those intervals are extended further, and none beyond ``limit``.
    """
    n = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(n, np.int32)
    lf_mapping[symbol_order] = np.arange(n)
    # For each row, find the previous and next occurrence of its symbol.
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_occurrence = np.full(n, -1, np.int32)
    next_occurrence = np.full(n, n, np.int32)
    earlier_rows = symbol_order[:-1][is_same_symbol]
    later_rows = symbol_order[1:][is_same_symbol]
    prev_occurrence[later_rows], next_occurrence[earlier_rows] = (
        earlier_rows,
        later_rows,
    )

    lcp = np.full(n + 1, limit, np.int32)
    lcp[[0, n]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        # Intervals of the same prefix length never overlap, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
    return lcp[:n]


def min_owner_per_window(
    strings: np.ndarray, lengths: np.ndarray, owners: np.ndarray, min_length: int
) -> np.ndarray:
    """For each position in each string, return the smallest owner id of the ``min_length``-byte window starting there.

    ``strings`` has one padded row of bytes per string. Positions with fewer than ``min_length`` bytes
    remaining get the owner id of their own string.
    """
    n_strings, width = strings.shape
    # Terminate each string with a unique sentinel so that common prefixes cannot cross string boundaries.
    symbols = np.zeros((n_strings, width + 1), np.min_scalar_type(256 + n_strings))
    symbols[:, :width] = strings
    symbols[np.arange(n_strings), lengths] = 256 + np.arange(n_strings)
    flat_indices = np.flatnonzero(np.arange(width + 1) <= lengths[:, None])
    text = symbols.ravel()[flat_indices]

    order = suffix_array(text)
    group_starts = np.flatnonzero(
        bounded_common_prefixes(text[order - 1], min_length) < min_length
    )
    min_owners = np.repeat(owners, width + 1)
    flat_indices = flat_indices[order]
    min_owners[flat_indices] = np.repeat(
        np.minimum.reduceat(min_owners[flat_indices], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_owners.reshape(n_strings, width + 1)[:, :width]
