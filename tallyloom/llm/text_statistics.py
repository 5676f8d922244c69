"""Language-independent, document-level statistics that distinguish prose from spam, lists and fragments."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    flatten_bytes,
    hash_string_lists,
    hash_shingles,
    get_offsets,
    get_parent_indices,
    iter_chunk_slices,
    find_run_starts,
)

# Bytes outside these classes are spaces, control characters or parts of non-ASCII characters.
_BYTE_CLASSES = {
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "digit": digits,
    "pause": ".,;:",
    "exclamation": "!?",
    "separator": "|\t",
    "symbol": "\"#$%&'()*+-/<=>@[\\]^_`{}~",
    "line_break": "\n",
}

STATISTIC_NAMES = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "log_words",
    "brevity",
    "log_bytes_per_word",
    "commonest_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_PORTION_BYTES = 1 << 20


def compute_text_statistics(text: Column) -> Column:
    """Return an array of finite statistics for non-null text, in ``STATISTIC_NAMES`` order. Ratios are square-root scaled."""

    @F.arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.concatenate(
            [
                _compute_batch_statistics(texts[chunk])
                for chunk in iter_chunk_slices(get_offsets(texts), _PORTION_BYTES)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(STATISTIC_NAMES),
            rows.astype(np.float32).ravel(),
        )

    return statistics(text)


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    offsets = get_offsets(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    class_counts = np.bincount(
        get_parent_indices(offsets) * num_classes + byte_to_class[flatten_bytes(texts)],
        minlength=len(texts) * num_classes,
    )
    sizes = np.maximum(np.diff(offsets), 1)

    word_hashes, word_offsets = hash_string_lists(pc.ascii_split_whitespace(texts))
    word_counts = np.diff(word_offsets)
    repeated_word_ratio, top_word_ratio = _compute_repetition_ratios(
        word_hashes, word_offsets
    )
    repeated_trigram_ratio, _ = _compute_repetition_ratios(
        *hash_shingles(word_hashes, word_offsets, 3)
    )
    repeated_line_ratio, _ = _compute_repetition_ratios(
        *hash_string_lists(pc.split_pattern(texts, "\n"))
    )
    return np.column_stack(
        [
            np.sqrt(class_counts.reshape(-1, num_classes)[:, 1:] / sizes[:, None]),
            np.log1p(word_counts),
            1 / np.sqrt(1 + word_counts),
            np.log(sizes / np.maximum(word_counts, 1)),
            *np.sqrt(
                [
                    top_word_ratio,
                    repeated_word_ratio,
                    repeated_trigram_ratio,
                    repeated_line_ratio,
                ]
            ),
        ]
    )


def _compute_repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier one and the top item's relative frequency."""
    num_texts = len(offsets) - 1
    counts = np.diff(offsets)
    text_indices = get_parent_indices(offsets)
    index_bits = np.uint64(num_texts.bit_length())
    run_starts = find_run_starts(
        np.sort(
            text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
        )
    )
    top_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        top_counts, text_indices[run_starts], np.diff(run_starts, append=len(hashes))
    )
    duplicate_counts = counts - np.bincount(
        text_indices[run_starts], minlength=num_texts
    )
    return duplicate_counts / np.maximum(counts, 1), top_counts / np.maximum(counts, 1)
