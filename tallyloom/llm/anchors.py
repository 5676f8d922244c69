"""Split texts into fragments so that identical byte n-grams, at any position, land in fragments with the same anchor.

An n-gram's anchor is its minimizer: the substring with the smallest hash, leftmost on ties. It depends only on the
n-gram's content, and adjacent n-grams usually share it. A fragment is a run of consecutive n-grams sharing an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.batches import find_run_starts, splitmix64

_BLOCK_BYTES = 1 << 17
_POSITION_MASK = np.uint64(2**24 - 1)


class Fragments(NamedTuple):
    """Parallel arrays with one element per fragment.

    A fragment covers ``strings`` consecutive n-grams from byte offset ``start`` of the text at index ``text``. Its
    anchor begins ``lead`` bytes after ``start`` and has the hash ``anchor``.
    """

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def get_anchor_window_size(ngram_bytes: int) -> int:
    """Return the number of candidate anchor positions in an n-gram.

    This is a power of two, chosen so that the anchor spans at least a third of the n-gram.
    """
    return 1 << max(2 * ngram_bytes // 3, 1).bit_length() - 1


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, ngram_bytes: int
) -> Iterator[Fragments]:
    """Group all n-grams of ``ngram_bytes`` bytes within the texts into fragments, one block of data at a time."""
    window_size = get_anchor_window_size(ngram_bytes)
    anchor_bytes = ngram_bytes - window_size + 1
    weights = splitmix64(np.arange(1, anchor_bytes + 1, dtype=np.uint64)) | np.uint64(1)
    stops = np.maximum(offsets[1:] - ngram_bytes + 1, offsets[:-1])
    boundaries = np.column_stack([offsets[:-1], stops]).ravel()
    for block_start in range(0, len(data) - ngram_bytes + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + ngram_bytes - 1]
        anchor_positions = _find_anchor_positions(block, anchor_bytes, window_size)
        block_boundaries = (
            boundaries[
                slice(
                    *boundaries.searchsorted(
                        [block_start, block_start + len(anchor_positions)]
                    )
                )
            ]
            - block_start
        )
        starts = np.sort(
            np.concatenate([find_run_starts(anchor_positions), block_boundaries])
        )
        ngram_counts = np.diff(starts, append=len(anchor_positions))
        text_indices = offsets.searchsorted(block_start + starts, "right") - 1
        is_valid = (ngram_counts > 0) & (block_start + starts < stops[text_indices])
        text_indices = text_indices[is_valid]
        starts = starts[is_valid]
        ngram_counts = ngram_counts[is_valid]
        anchor_hashes = (
            sliding_window_view(block, anchor_bytes)[anchor_positions[starts]] @ weights
        ).view(np.int64)
        yield Fragments(
            text_indices,
            block_start + starts - offsets[text_indices],
            ngram_counts,
            anchor_positions[starts] - starts,
            anchor_hashes,
        )


def _find_anchor_positions(
    block: np.ndarray, anchor_bytes: int, window_size: int
) -> np.ndarray:
    """Return the anchor position of each n-gram in the block. Candidates are ranked by a hash of up to eight bytes."""
    num_positions = len(block) - anchor_bytes + 1
    words = np.ndarray(
        num_positions, "<u8", np.concatenate([block, np.zeros(8, np.uint8)]), strides=1
    )
    ranks = (words << np.uint64(8 * max(8 - anchor_bytes, 0))) * np.uint64(
        0x9E3779B97F4A7C15
    )
    ranks &= ~_POSITION_MASK
    ranks |= np.arange(num_positions, dtype=np.uint64)
    for level in range(window_size.bit_length() - 1):
        ranks = np.minimum(ranks[: -(1 << level)], ranks[1 << level :])
    return (ranks & _POSITION_MASK).view(np.int64)
