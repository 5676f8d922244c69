"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed-size windows.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum over the
per-partition token counts converts these to global offsets, and the second pass splits the token stream at every
multiple of the sequence length. No tokens are shuffled, and only the last sequence needs padding.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import get_offsets, iter_chunk_slices
from tallyloom.llm.columns import array_literal, text_or_empty
from tallyloom.llm.tokens import ID_BYTES, Vocabulary
from tallyloom.plans.staging import stage

_PORTION_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int = 4096
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``sequence_length`` tokens. Returns one row per piece:

    ``doc_id``; ``start``, the piece's token offset in the document; ``length``; ``doc_tokens``;
    ``sequence_id``; ``offset`` in the sequence; and ``ids``, as little-endian unsigned 32-bit integers.

    Documents are concatenated in input order, each followed by the EOS token, so null or empty text is one token.
    Long documents span as many sequences as needed. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored. Empty input returns an empty result.
    """
    if sequence_length < 1:
        raise ValueError("length must be positive")
    tokenized = stage(_tokenize_documents(docs, vocabulary))
    token_counts = dict(
        tokenized.groupBy("partition").agg(F.sum("doc_tokens")).collect()
    )
    partition_offsets = list(
        accumulate(
            (token_counts.get(i, 0) for i in range(max(token_counts, default=0))),
            initial=0,
        )
    )
    global_offset = F.get(
        array_literal(partition_offsets, "bigint"), F.col("partition")
    ) + F.col("local_offset")
    with_offsets = tokenized.withColumn("begin", global_offset).withColumn(
        "end", F.col("begin") + F.col("doc_tokens")
    )

    sequence_ids = F.sequence(
        F.expr(f"begin div {sequence_length}"),
        F.expr(f"(end - 1) div {sequence_length}"),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest("begin", sequence_start)
    piece_end = F.least("end", sequence_start + sequence_length)
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (piece_start - F.col("begin")).alias("start"),
        (piece_end - piece_start).alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        F.col("ids")
        .substr(
            (piece_start - F.col("begin")) * ID_BYTES + 1,
            (piece_end - piece_start) * ID_BYTES,
        )
        .alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, padded to ``sequence_length``, and its document ``boundaries``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.rpad(
            concatenated_ids,
            sequence_length * ID_BYTES,
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.definition, vocabulary.end_id, vocabulary.by_word)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        partition_id = TaskContext.get().partitionId()
        next_offset = 0
        for batch in batches:
            encode = encode or Vocabulary(*broadcast_vocab.value).encoder()
            for chunk in iter_chunk_slices(get_offsets(batch["text"]), _PORTION_BYTES):
                ids = encode(batch["text"][chunk])
                offsets = next_offset + get_offsets(ids) // ID_BYTES
                next_offset = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "partition": pa.repeat(
                            pa.scalar(partition_id, pa.int32()), len(ids)
                        ),
                        "local_offset": offsets[:-1],
                        "doc_tokens": offsets[1:] - offsets[:-1],
                        "ids": ids,
                    }
                )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        encode_partition,
        "doc_id bigint, partition int, local_offset bigint, doc_tokens bigint, ids binary",
    )
