"""Deduplication of repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Consecutive lines are hashed as short n-grams, and the minimum hash in each window of ``min_run`` lines is selected as
a fingerprint, so identical runs are guaranteed to share one. Only positions with a shared fingerprint are candidates.
They are extended in both directions, and an extension that also occurs earlier in the corpus is a duplicate.
Overlapping duplicates are merged into maximal runs. Matching uses aggregations, never a pairwise self-join.

A run shorter than the window may have no fingerprint, yet a single line can be a whole paragraph. A second pass
therefore checks the remaining shorter runs, and keeps a duplicate only if it is short and rare enough to be coincidental.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import pack_columns, row_key, unpack_columns, text_or_empty
from tallyloom.llm.scratch import stage_and_release
from tallyloom.operators.joins import join_lookup


def remove_repeated_lines(
    docs: DataFrame,
    min_run: int = 3,
    gram: int = 2,
    carry: Sequence[str] | None = None,
    min_length: int = 50,
    min_count: int = 10,
) -> DataFrame:
    """Remove runs of at least ``min_run`` lines that also start earlier in the same document or in a smaller ``doc_id``.

    A shorter run with an earlier occurrence is removed if its lines total at least ``min_length`` characters, if it
    occurs at least ``min_count`` times in the corpus, or if it makes up the entire text.

    Lines are trimmed and compared by 64-bit hash. Blank lines are ignored for matching and removed with any run that
    encloses them. Runs are detected on the original input and may overlap. ``gram`` only affects performance.

    Returns every row with the columns in ``carry`` (all by default), the remaining ``text``, ``n_lines`` and
    ``removed``: the maximal runs as zero-based, end-exclusive (start, end) line ranges. Null text stays null and,
    like empty text, has no lines. Long texts are searched in full. Duplicate rows count as one document and get the
    same result. Different texts with the same id are ordered by hash, and null ids sort last. Output columns
    overwrite input columns of the same name. Empty input produces empty output.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("gram must lie between 1 and min_run")
    keyed = docs.select(
        pack_columns(docs, carry),
        row_key("doc_id", text_or_empty()),
        F.col("text").cast("string"),
    )
    hashed = stage_and_release(_hash_lines(keyed))
    repeats = stage_and_release(_find_long_repeats(hashed, min_run, gram))
    if min_run > 1:
        short_repeats = _short_repeats(hashed, repeats, min_run, min_length, min_count)
        repeats = repeats.drop("start").unionByName(short_repeats)
    to_remove = repeats.select(
        "key", F.explode(F.sequence("first", "last")).alias("line")
    )
    to_remove = stage_and_release(
        to_remove.groupBy("key").agg(
            F.sort_array(F.collect_set("line")).alias("doomed")
        )
    )

    # Avoid a broadcast join: the line numbers grow with the corpus and are much larger in memory than on disk.
    marked = join_lookup(keyed, to_remove.hint("merge"), ["key"]).withColumn(
        "lines", _split_lines()
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "doomed")
    remaining_text = F.array_join(
        F.transform(kept_indices, lambda idx: F.get("lines", idx)), "\n"
    )
    next_indices = F.transform("doomed", lambda idx: idx + 1)
    starts = F.array_except("doomed", next_indices)
    ends = F.array_except(next_indices, "doomed")
    return unpack_columns(
        marked,
        text=F.when(F.col("doomed").isNull(), F.col("text")).otherwise(remaining_text),
        n_lines=F.size("lines").cast("long"),
        removed=F.coalesce(
            F.arrays_zip(starts.alias("start"), ends.alias("end")), F.array()
        ),
    )


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _slice_padded(array: str, start: Column, count: int) -> Column:
    """Return ``count`` elements from ``start``, null if out of bounds. ``slice`` would copy the whole array each time."""
    return F.array(*(F.get(array, start + i) for i in range(count)))


def _window_starts(array: str, size: int) -> Column:
    return F.when(
        F.size(array) >= size, F.sequence(F.lit(0), F.size(array) - size)
    ).otherwise(F.array())


def _map_sliding_windows(
    array: str, size: int, value: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``value(window, start)`` to each sliding window of ``size`` elements."""
    return F.transform(
        _window_starts(array, size),
        lambda start: value(_slice_padded(array, start, size), start),
    )


def _hash_lines(keyed: DataFrame) -> DataFrame:
    """Return one row per document with the ``number``, ``hash`` and ``length`` of its non-blank ``lines``."""
    hashed = F.transform(
        F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(" \t\r"))),
        lambda line, idx: F.struct(
            idx.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("length"),
        ),
    )
    non_blank = F.filter(hashed, lambda line: line.length > 0)
    return keyed.select("key", non_blank.alias("lines")).dropDuplicates(["key"])


def _fingerprints(hashed: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Return one row per selected n-gram, with the context ``lines`` that a run could span, starting at ``offset``."""
    radius = min_run - gram
    grams = hashed.withColumn(
        "grams",
        _map_sliding_windows("lines", gram, lambda lines, _: F.xxhash64(lines.hash)),
    )
    min_positions = _map_sliding_windows(
        "grams",
        radius + 1,
        lambda window, start: start + F.array_position(window, F.array_min(window)) - 1,
    )

    def with_context(pos: Column) -> Column:
        context = F.array_compact(
            _slice_padded("lines", pos - radius, radius + min_run)
        )
        offset = F.greatest(pos - radius, F.lit(0))
        return F.struct(
            F.get("grams", pos).alias("fingerprint"),
            context.alias("lines"),
            offset.alias("offset"),
        )

    return grams.select(
        "key",
        F.inline(
            F.transform(
                F.array_distinct(min_positions).cast("array<int>"), with_context
            )
        ),
    )


def _find_long_repeats(hashed: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Find repeats of ``min_run``-line runs after their first occurrence. ``start`` is an index into the non-blank lines."""

    def build_run(lines: Column, start: Column) -> Column:
        return _build_run_struct(lines, min_run, start=F.col("offset") + start)

    fingerprints = stage_and_release(_fingerprints(hashed, min_run, gram))
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    matched = join_lookup(
        fingerprints, shared_fingerprints, ["fingerprint"], "left_semi"
    )
    runs = stage_and_release(
        matched.select(
            "key", F.inline(_map_sliding_windows("lines", min_run, build_run))
        )
    )
    return _find_later_occurrences(runs, among=runs).select(
        "key", "first", "last", "start"
    )


def _short_repeats(
    hashed: DataFrame, repeats: DataFrame, min_run: int, min_length: int, min_count: int
) -> DataFrame:
    """Find repeats of shorter runs that are significant (``telling``) or frequent and lie outside the long ``repeats``."""
    repeat_starts = repeats.groupBy("key").agg(F.collect_set("start").alias("taken"))
    marked = hashed.join(repeat_starts.hint("merge"), "key", "left").withColumn(
        "taken", F.coalesce("taken", F.array())
    )
    short_runs = F.concat(
        *(_build_short_runs(size, min_run, min_length) for size in range(1, min_run))
    )
    runs = stage_and_release(marked.select("key", F.inline(short_runs)))
    duplicates = _find_later_occurrences(runs.where("open"), among=runs)
    return duplicates.where(F.col("telling") | (F.col("count") >= min_count)).select(
        "key", "first", "last"
    )


def _build_short_runs(size: int, min_run: int, min_length: int) -> Column:
    """Build the runs of ``size`` lines. ``telling`` flags runs for which even one repeat is unlikely to be coincidental.

    ``open`` is false for a run inside a long repeat. Such a run is already removed and cannot be the first occurrence,
    so it is emitted only when ``telling`` is false, to count towards the frequency of its other occurrences.
    """

    def build_runs(starts: Column, is_open: bool) -> Column:
        def build_run(start: Column) -> Column:
            lines = _slice_padded("lines", start, size)
            length = F.aggregate(lines, F.lit(0), lambda acc, line: acc + line.length)
            return _build_run_struct(
                lines,
                size,
                telling=(length >= min_length) | (F.size("lines") == size),
                open=F.lit(is_open),
            )

        return F.transform(starts, build_run)

    covered_starts = F.flatten(
        F.transform("taken", lambda start: F.sequence(start, start + min_run - size))
    )
    count_only_runs = F.filter(
        build_runs(F.array_distinct(covered_starts), False), lambda run: ~run.telling
    )
    return F.concat(
        build_runs(F.array_except(_window_starts("lines", size), covered_starts), True),
        count_only_runs,
    )


def _build_run_struct(lines: Column, size: int, **extra_fields: Column) -> Column:
    """Build a struct with the hashes of ``size`` lines as ``run``, plus the ``first`` and ``last`` line numbers."""
    first = lines[0].number.alias("first")
    last = lines[size - 1].number.alias("last")
    return F.struct(
        lines.hash.alias("run"),
        first,
        last,
        *(col.alias(name) for name, col in extra_fields.items())
    )


def _find_later_occurrences(runs: DataFrame, among: DataFrame) -> DataFrame:
    """Return the ``runs`` that have an earlier occurrence in ``among``, with their occurrence ``count`` in ``among``."""
    position = F.struct("key", "first")
    run_stats = among.groupBy("run").agg(
        F.min(position).alias("earliest"), F.count("*").alias("count")
    )
    return join_lookup(
        runs, run_stats.where(F.col("count") > 1), ["run"], "inner"
    ).where(position > F.col("earliest"))
