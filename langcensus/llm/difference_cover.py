"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from langcensus.llm.arrays import parent_indices, find_runs
from langcensus.llm.words import uint64_windows
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of non-negative integers, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(4, np.int64)])
    radix = int(text.max()) + 1
    pairs = text[:-1] * radix + text[1:]
    if radix**2 * max(radix, size + 1) >= 2**63:
        pairs = _sort_and_rank(pairs)[1]

    # Include the empty suffix when it is needed as a sentinel to terminate the first half of the ranks.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, ranks = _sort_and_rank(pairs[sample] * radix + text[sample + 2])
    if ranks[order[-1]] < len(sample) - 1:
        order = suffix_array(ranks)
    return _merge_remaining(text, pairs, sample[order], size)


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the dense rank of each key."""
    order = _argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = parent_indices(find_runs(keys[order])[1])
    return order, ranks


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the keys.

    ``np.sort`` is several times faster than ``np.argsort``, so indices are packed into the low bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def _merge_remaining(
    text: np.ndarray, pairs: np.ndarray, sorted_sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the suffixes at multiples of three, and merge them into the sorted sample.

    Any two suffixes both reach sampled positions after at most two symbols, so those symbols and one rank
    determine their order.
    """
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)
    sorted_sample = sorted_sample[sorted_sample < size]
    one_symbol_keys = text[:size] * (size + 1) + rank[1 : size + 1]
    two_symbol_keys = pairs[:size] * (size + 1) + rank[2 : size + 2]

    remaining = 3 * _argsort(one_symbol_keys[::3])
    is_mod1 = sorted_sample % 3 == 1
    positions = np.arange(len(remaining))
    positions += np.searchsorted(
        one_symbol_keys[sorted_sample[is_mod1]], one_symbol_keys[remaining]
    )
    positions += np.searchsorted(
        two_symbol_keys[sorted_sample[~is_mod1]], two_symbol_keys[remaining]
    )
    merged = np.full(size, -1)
    merged[positions] = remaining
    merged[merged < 0] = sorted_sample
    return merged


def starts_new_prefix(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each sorted suffix differs from the previous one within its first ``length`` bytes."""
    windows = uint64_windows(data)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, length, 8):
        difference = (
            windows[suffixes[matching] + offset]
            ^ windows[suffixes[matching - 1] + offset]
        )
        matching = matching[difference << 8 * max(0, offset + 8 - length) == 0]
    is_new_prefix = np.ones(len(suffixes), bool)
    is_new_prefix[matching] = False
    return is_new_prefix
