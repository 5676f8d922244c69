"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

A text is a set of terms weighted by term frequency. For each sample, every term gets random values r and c from
Gamma(2, 1) and b from Uniform(0, 1), which are independent of the text. These map its weight w to a level
t = floor(ln w / r + b) and a waiting time c / exp(r (t - b + 1)). The sample is the term with the minimum waiting time,
together with its level. The probability that two texts produce the same sample equals their generalised Jaccard
similarity: the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    hash_shingles,
    hash_words,
    get_offsets,
    get_parent_indices,
    iter_chunk_slices,
    find_run_starts,
    splitmix64,
)
from tallyloom.llm.columns import pack_columns, unpack_columns, text_or_empty

_SAMPLE_DIGITS = 8
_PORTION_BYTES = 1 << 23
_TERM_BATCH_SIZE = 1 << 14
# The odd multipliers from MurmurHash3's 32-bit finaliser.
_HASH_MULTIPLIERS = np.array([0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Computes ``samples`` weighted MinHash values per text, using lower-cased n-grams of ``words`` words as terms.

    The standard error of a similarity estimate is at most ``0.5 / sqrt(samples)``. Fingerprints are only comparable
    if they come from identically configured samplers.
    """

    samples: int = 128
    words: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or self.words < 1:
            raise ValueError("samples and words must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint each full text as a string with eight hex digits per sample. Null is treated as empty text."""
        return F.arrow_udf(self.fingerprint_batch, "string")(
            F.coalesce(text, F.lit(""))
        )

    def fingerprint_batch(self, texts: pa.Array) -> pa.Array:
        """Fingerprint an Arrow batch of non-null texts. This is fastest when texts that share words are adjacent."""
        chunks = iter_chunk_slices(get_offsets(texts), _PORTION_BYTES)
        signatures = (
            self.signatures(*self.weighted_terms(texts[chunk])) for chunk in chunks
        )
        return pa.array(
            [row.tobytes().hex() for rows in signatures for row in rows.astype(">u4")],
            pa.string(),
        )

    def weighted_terms(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct term hashes as one flat array, with their counts and the per-text offsets."""
        terms, offsets = hash_shingles(*hash_words(texts), self.words)
        vocabulary, codes = _dictionary_encode(terms)
        doc_terms = np.sort(get_parent_indices(offsets) << 32 | codes)
        starts = find_run_starts(doc_terms)
        return (
            vocabulary[doc_terms[starts] & 0xFFFFFFFF],
            np.diff(starts, append=len(doc_terms)),
            starts.searchsorted(offsets),
        )

    def signatures(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one row of 32-bit samples per set of ``terms``, given any positive ``weights``. Empty sets get zeros."""
        signatures = np.zeros((len(offsets) - 1, self.samples), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        # Most (term, weight) pairs repeat across texts, so deduplicate them and sample each pair once.
        pairs, codes = _dictionary_encode(
            terms ^ splitmix64(weights.astype(np.float64).view(np.uint64))
        )
        source_indices = np.empty(len(pairs), np.intp)
        source_indices[codes] = np.arange(len(codes))
        keys = split_term_hashes(terms[source_indices])
        log_weights = np.log(weights[source_indices]).astype(np.float32)
        # Pack the waiting time in the high bits and a (term, level) hash in the low bits, so the minimum holds the sample.
        entries = np.empty(len(pairs), [("sample", "<u4"), ("wait", "<f4")])
        term_ids = keys[0] ^ keys[1]
        for sample_idx in range(self.samples):
            for start in range(0, len(pairs), _TERM_BATCH_SIZE):
                batch = slice(start, start + _TERM_BATCH_SIZE)
                r, c, b = self.draws(keys[:, batch], sample_idx)
                levels = np.floor(log_weights[batch] / r + b)
                entries["wait"][batch] = c * np.exp(r * (b - levels - 1))
                entries["sample"][batch] = term_ids[batch] ^ levels.view(np.uint32)
            signatures[non_empty, sample_idx] = np.minimum.reduceat(
                entries.view("<u8").take(codes), offsets[non_empty]
            )
        return signatures

    def draws(
        self, keys: np.ndarray, sample_idx: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Derive r, c and b by hashing ``keys`` from ``split_term_hashes``, so no per-term lookup table is needed."""
        bits = keys[0] ^ self._streams[sample_idx]
        bits *= _HASH_MULTIPLIERS[0]
        bits += keys[1]
        for multiplier in _HASH_MULTIPLIERS:
            bits ^= bits >> 15
            bits *= multiplier
        uniform = (bits >> 8 | 1).view(np.int32).astype(np.float32)
        uniform *= 2.0**-24
        return (
            -np.log(uniform[0] * uniform[1]),
            -np.log(uniform[2] * uniform[3]),
            uniform[4],
        )

    @cached_property
    def _streams(self) -> np.ndarray:
        counters = np.arange(5 * self.samples, dtype=np.uint64) + splitmix64(
            np.array([self.seed + 1], np.uint64)
        )
        return splitmix64(counters).astype(np.uint32).reshape(-1, 5, 1)


def split_term_hashes(terms: np.ndarray) -> np.ndarray:
    """Split 64-bit term hashes into two rows: the low 32 bits and the high 32 bits."""
    return np.array([terms, terms >> 32]).astype(np.uint32)


def fingerprint_documents(
    docs: DataFrame,
    sampler: WeightedMinHashSampler = WeightedMinHashSampler(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return every row with the columns in ``carry`` (all by default) and a ``fingerprint`` of its ``text``.

    A fingerprint depends only on the text, so there is no shuffle, ids may be null, and duplicate rows or texts get
    identical fingerprints. Long texts are not truncated. Null, empty and blank texts get an all-zero fingerprint, so
    they match only each other. An existing ``fingerprint`` column is overwritten. Empty input produces empty output.
    """
    texts = docs.select(pack_columns(docs, carry), text_or_empty().alias("text"))
    return unpack_columns(texts, fingerprint=sampler.fingerprint(F.col("text")))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of samples that match in two fingerprints, an unbiased estimate of the texts' similarity."""
    samples = (
        F.regexp_extract_all(col, F.lit(f".{{{_SAMPLE_DIGITS}}}"), 0)
        for col in (left, right)
    )
    matches = F.array_remove(F.zip_with(*samples, lambda x, y: x == y), False)
    return F.array_size(matches) * _SAMPLE_DIGITS / F.length(left)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)
