"""Array helpers for the steps that run on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def get_offsets(values: pa.Array) -> np.ndarray:
    """Where each string, binary or list value begins among all their items, from 0, and where the last one ends."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return np.concatenate(
        [[0], np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)]
    )


def flatten_bytes(values: pa.Array) -> np.ndarray:
    """The bytes of non-null strings or binaries, end to end and without a copy."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    first, last = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[first:last]


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of the value that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, end to end."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The places at which any of the equally long ``keys`` differs from the place before, and place 0."""
    opens = np.zeros(len(keys[0]), bool)
    opens[:1] = True
    for key in keys:
        opens[1:] |= key[1:] != key[:-1]
    return opens.nonzero()[0]


def iter_chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive values with about ``size`` items together, which keeps working arrays small. No value is cut."""
    cuts = [*find_run_starts(offsets[:-1] // size).tolist(), len(offsets) - 1]
    return map(slice, cuts, cuts[1:])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by non-null ``keys`` so that none ends inside a group. Gives each with its groups' offsets.

    A group is held in memory, so the caller must have bounded its size.
    """
    unfinished = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*unfinished, batch])
        starts = find_run_starts(*(batch[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        unfinished = [batch[starts[-1] :]]
    for batch in unfinished:
        yield batch, np.array([0, len(batch)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of unsigned 64-bit integers in which every bit affects all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_string_lists(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every non-empty string in the lists, and the lists' offsets among these hashes."""
    coded = parts.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(distinct),
    )
    codes = coded.indices.to_numpy()
    filled = np.flatnonzero(pc.binary_length(distinct).to_numpy()[codes])
    return hashes[codes[filled]], np.searchsorted(filled, get_offsets(parts))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``hashed_parts`` of the texts' words, lower-cased and split at white space."""
    # At final white space Arrow's split looks past the text, and what happens to lie there can join it to the word.
    return hash_string_lists(
        pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(texts)))
    )


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``width`` consecutive words of each text, or of all its words if it has fewer, with offsets."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    firsts = concat_ranges(offsets[:-1], counts)
    widths = np.repeat(lengths, counts)
    shingles = np.zeros(len(firsts), np.uint64)
    for step in range(width):
        shingles = splitmix64(
            shingles + words.take(firsts + step, mode="clip") * (step < widths)
        )
    return shingles, np.concatenate([[0], np.cumsum(counts)])
