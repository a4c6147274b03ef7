"""A run-length Burrows-Wheeler index of one shard (based on Gagie, Navarro and Prezza, JACM 2020)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerward.llm.texts import sizes_to_bounds

# Sentinel that terminates each text and never matches. Bytes are encoded as their value plus one.
END_SYMBOL = 0
_SYMBOL_BITS = 9
_INITIAL_PREFIX_LENGTH = 4


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT, with the suffix array sampled only at the start and end of each run.

    Its size is proportional to the number of runs, which is small for repetitive texts.
    """

    heads: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "RunLengthIndex":
        """Build an index from the output of `encode_symbols`. Each `END_SYMBOL` forms its own run."""
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        starts = np.flatnonzero(
            np.append(True, (bwt[1:] != bwt[:-1]) | (bwt[1:] == END_SYMBOL))
        )
        ends = np.append(starts[1:], len(symbols))
        return cls(
            bwt[starts], ends - starts, suffix_array[starts], suffix_array[ends - 1]
        )

    def matching_statistics(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest common prefix (LCP) lengths with the previous and next sorted suffix.

        The larger of the two is the length of the longest substring at that position that also occurs
        elsewhere. Adjacent suffixes within a run are preceded by the same symbol, so their LCP is that
        of the previous text position minus one. Only the sampled suffixes on either side of a run
        boundary are compared directly; a linear scan over the text fills in the rest.
        """
        prev_suffixes = self.last_suffixes[:-1]
        next_suffixes = self.first_suffixes[1:]
        lcp = _common_prefix_lengths(symbols, prev_suffixes, next_suffixes)
        positions = np.arange(len(symbols))

        def propagate_lcp(samples: np.ndarray) -> np.ndarray:
            match_ends = positions.copy()
            match_ends[samples] += lcp
            return np.maximum.accumulate(match_ends) - positions

        return propagate_lcp(next_suffixes), propagate_lcp(prev_suffixes)


def encode_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with `END_SYMBOL` after each, and return the symbols and text boundary offsets."""
    bounds = sizes_to_bounds([len(text) + 1 for text in texts])
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + 1
    symbols[bounds[1:] - 1] = END_SYMBOL
    return symbols, bounds


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    n = len(symbols)
    index_bits = len(symbols).bit_length()
    padded = np.pad(symbols.astype(np.int64) + 1, (0, _INITIAL_PREFIX_LENGTH))
    keys = np.zeros(n, np.int64)
    for offset in range(_INITIAL_PREFIX_LENGTH):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + n]

    tied = np.arange(n)
    slots = np.arange(1, n + 1)
    prefix_length = _INITIAL_PREFIX_LENGTH
    suffix_ranks = np.zeros(n + 1, np.int32)
    while len(tied):
        keys, tied = _sort_pairs(keys, tied, index_bits)
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks = np.maximum.accumulate(slots * is_group_start[:-1])
        suffix_ranks[tied] = ranks
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied, slots = tied[still_tied], slots[still_tied]
        keys = ranks[still_tied] << index_bits | suffix_ranks[tied + prefix_length]
        prefix_length *= 2
    suffix_array = np.empty(n, np.int64)
    suffix_array[suffix_ranks[:n] - 1] = np.arange(n)
    return suffix_array


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key. Packing each pair into one int64, when it fits, is several times faster."""
    if int(keys.max()).bit_length() + value_bits < 64:
        packed = keys << value_bits | values
        packed.sort()
        return packed >> value_bits, packed & (1 << value_bits) - 1
    order = np.argsort(keys)
    return keys[order], values[order]


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, comparing blocks that double in size."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    block_size = 16
    while len(active):
        blocks = sliding_window_view(np.pad(symbols, (0, block_size)), block_size)
        left_blocks = blocks[left[active] + lengths[active]]
        right_blocks = blocks[right[active] + lengths[active]]
        is_mismatch = (left_blocks != right_blocks) | (left_blocks == END_SYMBOL)
        first_mismatch = is_mismatch.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
        lengths[active] += np.where(is_full_match, block_size, first_mismatch)
        active = active[is_full_match]
        block_size = 2 * block_size
    return lengths
