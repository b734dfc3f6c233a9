"""Suffix array for a block of short segments, using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# One bucket for the empty suffix, and one for each first byte.
_BUCKETS = 257


class SuffixArray:
    """Lexicographically sorted segment suffixes of at least ``min_length`` bytes.

    A suffix ends at its segment boundary and is identified by its position,
    ``segment * stride + offset``. ``order`` also includes the few shorter suffixes needed for
    induced sorting.
    """

    def __init__(self, segments: Sequence[bytes], min_length: int = 1):
        self._sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        self._width = int(self._sizes.max(initial=1))
        # Zero-pad each segment so that any suffix can be read at the full width.
        self.stride = 2 * self._width + 8
        self._text = np.array(segments, f"S{self.stride}").view(np.uint8)
        s_suffixes, l_suffixes = self._classify(min_length)
        self.order = self._induce(self._sort_directly(s_suffixes), l_suffixes)

    def lengths(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in bytes of the suffix at each position."""
        segment, offset = np.divmod(positions, self.stride)
        return self._sizes[segment] - offset

    def common_prefixes(self, max_length: int) -> np.ndarray:
        """Return the longest common prefix (LCP) array, capped at ``max_length`` bytes.

        Each entry compares a suffix in ``order`` with the previous one.
        """
        words = np.ndarray(len(self._text) - 7, "<u8", self._text, strides=(1,))
        lengths = np.minimum(self.lengths(self.order), max_length)
        limit = np.minimum(lengths, np.append(0, lengths[:-1]))
        lcp = np.zeros(len(self.order), np.int64)
        active_pairs, depth = np.flatnonzero(limit), 0
        while len(active_pairs):
            previous = self.order[active_pairs - 1]
            current = self.order[active_pairs]
            diff_bits = words[previous + depth] ^ words[current + depth]
            lcp[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            depth += 8
            active_pairs = active_pairs[
                (diff_bits == 0) & (limit[active_pairs] > depth)
            ]
        return np.minimum(lcp, limit)

    def _classify(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Split the suffixes into S-type (smaller than their successor) and L-type (larger)."""
        offsets = np.arange(self._width + 1)[:, None]
        byte_values = self._text.reshape(-1, self.stride)[:, : self._width + 1].T
        symbols = (byte_values.astype(np.int16, order="C") + 1) * (
            offsets < self._sizes
        )
        is_s_type = np.ones(symbols.shape, bool)
        for offset in reversed(range(self._width)):
            is_s_type[offset] = (
                symbols[offset] < symbols[offset + 1] + is_s_type[offset + 1]
            )
        is_needed = offsets <= self._sizes - min_length
        for offset in range(self._width):
            is_needed[offset + 1] |= is_needed[offset] & ~is_s_type[offset]

        def to_positions(mask: np.ndarray) -> np.ndarray:
            offset, segment = np.nonzero(mask)
            return segment * self.stride + offset

        return to_positions(is_needed & is_s_type), to_positions(is_needed & ~is_s_type)

    def _sort_directly(self, positions: np.ndarray) -> np.ndarray:
        # Padding is indistinguishable from real zero bytes, so break ties by shortest suffix first.
        positions = positions[np.argsort(self.lengths(positions))]
        keys = sliding_window_view(self._text, self._width)[positions]
        return positions[
            np.argsort(keys.view(f"S{self._width}").ravel(), kind="stable")
        ]

    def _induce(self, s_suffixes: np.ndarray, l_suffixes: np.ndarray) -> np.ndarray:
        """Scan the buckets in ascending order, inserting each suffix's L-type predecessor.

        Within a bucket, L-type suffixes come first, in the order of their successors.
        """
        is_l_type = np.zeros(len(self._text), bool)
        is_l_type[l_suffixes] = True
        s_buckets = (self._text[s_suffixes] + np.int64(1)) * (
            self.lengths(s_suffixes) > 0
        )
        l_counts = np.bincount(self._text[l_suffixes] + np.int64(1), minlength=_BUCKETS)
        counts = l_counts + np.bincount(s_buckets, minlength=_BUCKETS)
        ends = np.cumsum(counts)
        write_offsets = ends - counts
        order = np.empty(ends[-1], np.int64)
        order[np.arange(len(s_suffixes)) + np.cumsum(l_counts)[s_buckets]] = s_suffixes

        def insert_predecessors(start: int, stop: int) -> None:
            predecessors = order[start:stop] - 1
            predecessors = predecessors[is_l_type[predecessors]]
            predecessors = predecessors[
                np.argsort(self._text[predecessors], kind="stable")
            ]
            buckets = self._text[predecessors] + np.int64(1)
            insert_counts = np.bincount(buckets, minlength=_BUCKETS)
            write_offsets[:] += insert_counts
            order[
                np.arange(len(predecessors))
                + (write_offsets - np.cumsum(insert_counts))[buckets]
            ] = predecessors

        for bucket in np.flatnonzero(counts):
            scan_start = ends[bucket] - counts[bucket]
            while scan_start < (scan_stop := write_offsets[bucket]):
                insert_predecessors(scan_start, scan_stop)
                scan_start = scan_stop
            insert_predecessors(scan_start, ends[bucket])
        return order
