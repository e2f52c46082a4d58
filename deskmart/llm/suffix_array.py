"""Suffix arrays over the concatenated token streams of a bounded number of pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deskmart.llm.workers import sizes_to_offsets

_PAGE_SEPARATOR = b"\n "
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, applying prefix doubling only to those still tied."""
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    rank = np.zeros(size + 1, np.int64)
    positions = np.arange(size)
    keys = symbols[suffix_array]
    prefix_length = 1
    while len(positions):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[positions]] = (
            np.maximum.accumulate(np.where(is_group_start, positions, 0)) + 1
        )
        positions = positions[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffix_array[positions]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + prefix_length, size)]
        sort_order = np.argsort(keys)
        suffix_array[positions], keys, prefix_length = (
            tied[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array


class ConcatenatedTokenStreams:
    """The concatenated token streams of several pages. Each token in a stream is followed by a space.

    A token is in a repeated substring of at least `window` tokens if and only if it is in a repeated window of that
    length. Window hashes are therefore enough to share all long repeats with other tasks.
    """

    def __init__(self, streams: Sequence[bytes], window: int):
        self._window = window
        self._data = b"".join(stream + _PAGE_SEPARATOR for stream in streams)
        self._bounds = np.append(
            0, np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord(" ")) + 1
        )
        page_byte_offsets = sizes_to_offsets(
            np.array([len(stream) + len(_PAGE_SEPARATOR) for stream in streams])
        )
        self.page_starts = np.searchsorted(self._bounds, page_byte_offsets)
        self._pages = np.repeat(np.arange(len(streams)), np.diff(self.page_starts))

        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        dict_encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self._pages), buffers
        ).dictionary_encode()
        self._symbols = dict_encoded.indices.to_numpy().copy()
        distinct_tokens = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_tokens),
            np.uint64,
            len(distinct_tokens),
        )
        self._token_hashes = np.pad(token_hashes[self._symbols], (0, window))
        # End each page with a unique sentinel so that repeats cannot cross page boundaries.
        self._symbols[self.page_starts[1:] - 1] = len(
            dict_encoded.dictionary
        ) + np.arange(len(streams))

    def text(self, start: int, stop: int) -> bytes:
        """Return the tokens in `[start, stop)`, each with its trailing space."""
        return self._data[self._bounds[start] : self._bounds[stop]]

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of windows that occur on more than one page.

        Suffixes that start with the same window form a contiguous interval of the suffix array.
        """
        suffix_array = build_suffix_array(self._symbols)
        matches = np.arange(1, len(suffix_array))
        for offset in range(self._window):
            matches = matches[
                self._symbols[suffix_array[matches] + offset]
                == self._symbols[suffix_array[matches - 1] + offset]
            ]
        matches_previous = np.zeros(len(suffix_array) + 1, bool)
        matches_previous[matches] = True
        positions = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
        window_starts = suffix_array[positions[~matches_previous[positions]]]
        page_counts = self._distinct_pages(
            np.cumsum(~matches_previous[positions]) - 1,
            suffix_array[positions],
            len(window_starts),
        )
        return (
            self._window_hashes(window_starts[page_counts > 1]),
            page_counts[page_counts > 1],
        )

    def page_counts(self, window_hashes: np.ndarray) -> np.ndarray:
        """Count the distinct pages that contain each of the given windows."""
        return self._distinct_pages(
            *self._occurrences(window_hashes), len(window_hashes)
        )

    def cover(self, window_hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each token's maximum weight among the given windows that cover it, or 0 if none does."""
        window_indices, starts = self._occurrences(window_hashes)
        max_weights = np.zeros(len(self._pages), weights.dtype)
        for offset in range(self._window):
            max_weights[starts + offset] = np.maximum(
                max_weights[starts + offset], weights[window_indices]
            )
        return max_weights

    def _window_hashes(self, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._window):
            hashes = hashes * _HASH_MULTIPLIER + self._token_hashes[offset:][starts]
        return hashes.view(np.int64)

    def _occurrences(self, window_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and start offset of every occurrence of the given windows within a page."""
        starts = np.flatnonzero(
            np.arange(len(self._pages)) + self._window
            < self.page_starts[self._pages + 1]
        )
        window_indices = (
            pc.index_in(self._window_hashes(starts), pa.array(window_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            window_indices[window_indices >= 0].astype(np.int64),
            starts[window_indices >= 0],
        )

    def _distinct_pages(
        self, group_ids: np.ndarray, starts: np.ndarray, group_count: int
    ) -> np.ndarray:
        pairs = np.sort(group_ids * len(self.page_starts) + self._pages[starts])
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] // len(self.page_starts),
            minlength=group_count,
        )
