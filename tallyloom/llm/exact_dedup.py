"""Sort-based exact deduplication on the full text, using only DataFrame operations.

Normalised texts are range-partitioned using sampled bounds. One task sorts each partition, spilling to disk if
needed, and compares every text in full with the previous one. A bound may fall inside a duplicate group, so large
groups do not cause skew; groups that span partitions are merged afterwards by their full text.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    array_literal,
    count_at_most,
    lower_ascii,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from tallyloom.plans.sizing import num_shuffle_partitions
from tallyloom.plans.staging import stage

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 1_000_000
_PREFIX_BYTES = 16
_DIGEST_DIGITS = 16
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + _DIGEST_DIGITS


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Group documents whose ``text`` is identical after ``normalise``, and mark one row per group to keep.

    Returns every input row with the columns in ``carry`` (all by default), plus:

    - ``keep_id``: the smallest or largest ``doc_id`` in the group, depending on ``keep``;
    - ``group_size``: the number of rows in the group;
    - ``kept``: true for exactly one row per group, even if that row is itself duplicated;
    - ``text_sha256``: the digest of the normalised text.

    Null text is treated as empty, and texts are compared in full regardless of length. A row with a null id is kept
    only if its group has no non-null id. Output columns overwrite input columns of the same name. Empty input
    produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    doc_id = F.col("doc_id").cast("long")
    precedence = doc_id if keep == "smallest" else F.bitwise_not(doc_id)

    def add_sort_keys(rows: DataFrame) -> DataFrame:
        content = normalise(text_or_empty()).alias("content")
        rows = rows.select(
            pack_columns(rows, carry),
            doc_id.alias("id"),
            precedence.alias("precedence"),
            content,
        )
        return rows.withColumn("digest", F.sha2("content", 256)).withColumn(
            "range_key", _range_partition_key()
        )

    num_partitions = num_shuffle_partitions(docs.sparkSession)
    fraction = min(
        1.0,
        min(_SAMPLES_PER_RANGE * num_partitions, _MAX_SAMPLES) / max(1, docs.count()),
    )
    bounds = _compute_range_bounds(
        add_sort_keys(docs.sample(fraction, seed=0)), num_partitions
    )
    runs = stage(_group_duplicate_runs(add_sort_keys(docs), bounds))
    # Each bound splits at most one group, so there are at most two boundary runs per bound to broadcast.
    joined = runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    )
    is_boundary_run = F.col("whole_size").isNotNull()
    return unpack_columns(
        joined,
        keep_id=F.when(is_boundary_run, F.col("head.id")).otherwise(F.col("run_id")),
        group_size=F.coalesce("whole_size", "run_size"),
        kept=F.col("opens")
        & (~is_boundary_run | (F.col("head.range") == F.col("range"))),
        text_sha256=F.col("digest"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with their original columns."""
    marked = mark_exact_duplicates(
        docs.select("doc_id", "text", pack_columns(docs)), keep, carry=["row"]
    )
    return unpack_columns(marked.where("kept"))


def _range_partition_key() -> Column:
    """Build a compact surrogate for the sort key, so range bounds stay small regardless of text length.

    The text prefix is followed by three tie-breakers: a digest for texts with the same prefix, the id for
    duplicate texts, and the source partition id for duplicate rows.
    """
    prefix = F.hex(F.substring(F.col("content").cast("binary"), 1, _PREFIX_BYTES))
    unsigned_precedence = F.lpad(
        F.hex(F.col("precedence").bitwiseXOR(F.lit(-(2**63)))), 16, "0"
    )
    return F.concat(
        F.rpad(prefix, 2 * _PREFIX_BYTES, "0"),
        F.substring("digest", 1, _DIGEST_DIGITS),
        F.coalesce(unsigned_precedence, F.lit("null")),
        F.hex(F.spark_partition_id()),
    )


def _compute_range_bounds(sample: DataFrame, num_partitions: int) -> list[str]:
    keys = sorted(sample.select("range_key").toArrow().column(0).to_pylist())
    return (
        sorted(
            {keys[len(keys) * i // num_partitions] for i in range(1, num_partitions)}
        )
        if keys
        else []
    )


def _group_duplicate_runs(rows: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Sort each partition and number its runs of identical texts. Only runs at a partition boundary retain their text."""
    partitioned = rows.withColumn(
        "range", count_at_most(bounds, "string", F.col("range_key"))
    )
    partitioned = partitioned.repartitionById(len(bounds) + 1, "range")
    sort_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("precedence")
    )
    flagged = partitioned.withColumns(
        {
            "opens": ~F.lag("content").over(sort_window).eqNullSafe(F.col("content")),
            "place": F.row_number().over(sort_window),
        }
    )
    bound_prefixes = array_literal(
        [bound[:_CONTENT_DIGITS] for bound in bounds], "string"
    )
    is_at_boundary = F.substring("range_key", 1, _CONTENT_DIGITS).isin(
        F.get(bound_prefixes, F.col("range") - 1), F.get(bound_prefixes, F.col("range"))
    )
    boundary_text = F.when(F.col("opens") & is_at_boundary, F.col("content")).alias(
        "border_text"
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = flagged.select(
        "row", "id", "digest", "range", "opens", "place", boundary_text
    ).withColumn(
        "run", F.max(F.when(F.col("opens"), F.col("place"))).over(cumulative_window)
    )
    run_window = Window.partitionBy("range", "run")
    return numbered.withColumns(
        {
            "run_size": F.count("*").over(run_window),
            "run_id": F.min_by("id", "place").over(run_window),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """For each run at a partition boundary, return the size and first row of its full duplicate group."""
    groups = (
        runs.where(F.col("border_text").isNotNull())
        .groupBy("border_text")
        .agg(
            F.sum("run_size").alias("whole_size"),
            F.min(F.struct("range", "id")).alias("head"),
            F.collect_list(F.struct("range", "run")).alias("parts"),
        )
    )
    return groups.select(F.inline("parts"), "whole_size", "head")
