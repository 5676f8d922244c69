"""Detect credentials in text with regex rules and entropy checks, using only DataFrame operations.

Rules match well-known credential formats. In addition, every long run of one character class is a candidate for
a sliding-window scan: spans where the window's Shannon entropy reaches the class threshold are reported, except
for allow-listed parts. Candidates are split into short overlapping segments and repartitioned across all tasks,
so a key dump or one huge encoded file does not turn the task that read it into a straggler.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from math import log2
from operator import or_
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    array_literal,
    pack_columns,
    unique_row_id,
    unpack_columns,
    text_or_empty,
)
from tallyloom.plans.sizing import num_shuffle_partitions
from tallyloom.plans.staging import stage


class SecretRule(NamedTuple):
    """Regex rule whose capture ``group``, which must end ``pattern``, is the secret. Secrets under ``min_length`` are ignored."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """Entropy threshold, in ``bits`` per character, for a ``window`` of 1 to 255 characters from ``alphabet``."""

    kind: str
    alphabet: str
    window: int
    bits: float

    @property
    def candidates(self) -> SecretRule:
        codes = set(map(ord, self.alphabet))
        range_starts = sorted(c for c in codes if c - 1 not in codes)
        range_ends = sorted(c for c in codes if c + 1 not in codes)
        ranges = "".join(
            rf"\x{{{first:x}}}-\x{{{last:x}}}"
            for first, last in zip(range_starts, range_ends)
        )
        return SecretRule(self.kind, f"[{ranges}]{{{self.window},}}")

    @property
    def most_mass(self) -> int:
        """Maximum scaled sum of c log c over a high-entropy window's character counts c, plus a rounding tolerance."""
        return (
            round(self.window * (log2(self.window) - self.bits) * _ENTROPY_SCALE)
            + self.window
        )


# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Random windows of 24 characters average about 3.5, 4.0, 4.0 and 4.25 bits.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 24, 3.0),
    CharacterClass("entropy_base32", ascii_uppercase + "234567", 24, 3.6),
    CharacterClass("entropy_base36", ascii_lowercase + digits, 24, 3.6),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 24, 4.0),
)

# Words and paths, constants, numbers, camel-case names, UUIDs, placeholders and sequential characters.
ALLOW_LIST = (
    "^[A-Z]?[a-z/_-]+$",
    "^[A-Z/_-]+$",
    "^[0-9+/_-]+$",
    "^[/_-]*+(?:[A-Z]?[a-z]{2,}+[/_-]*+)++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "(?i:example|placeholder|changeme)",
    "(?i:abcdefgh|01234567)",
)

# Entropy sums use fixed-point integers with this scale, so incremental updates accumulate no rounding error.
_ENTROPY_SCALE = 2**30
_MAX_WINDOW_LENGTH = 255
_PART_BOUNDARY_PATTERN = "(?<=[/_-])|(?=[/_-])"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    carry: Sequence[str] | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return every row with the columns in ``carry`` (default: all) and the ``secrets`` found in its ``text``.

    ``secrets`` is an array of (kind, start, end) with zero-based code point offsets and an exclusive end, sorted
    by start and then by kind in the order given. Matches of one kind are leftmost and non-overlapping; matches of
    different kinds may overlap. A rule's span covers only the secret, or with ``whole_matches`` the full regex
    match, such as the variable name too. ``allow_list`` patterns exempt text from the entropy check. A match
    exempts only the parts of a candidate that it overlaps, delimited by ``/``, ``_`` and ``-``. It never
    suppresses a rule match.

    Null or empty text yields an empty array, and long text is not truncated. Rows are scanned independently, so
    duplicate rows get identical results and ids are not used. An existing ``secrets`` column is overwritten.
    Empty input returns an empty DataFrame.
    """
    if not all(
        1 <= character_class.window <= _MAX_WINDOW_LENGTH for character_class in classes
    ):
        raise ValueError(f"a window must hold 1 to {_MAX_WINDOW_LENGTH} characters")
    all_rules = [*rules, *(character_class.candidates for character_class in classes)]
    hits = F.concat(
        *(
            _find_rule_matches(text_or_empty(), rule, index, whole_matches)
            for index, rule in enumerate(all_rules)
        )
    )
    scanned = stage(
        docs.select(pack_columns(docs, carry), unique_row_id(), hits.alias("hits"))
    )

    running_window = (
        Window.partitionBy("serial", "search")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = scanned.select("serial", F.inline("hits")).withColumn(
        "end", F.sum("advance").over(running_window)
    )
    matches = matches.withColumn("start", F.col("end") - F.col("width"))
    min_length = F.get(
        array_literal([rule.min_length for rule in rules], "int"), F.col("search")
    )
    spans = matches.where(
        (F.col("search") < len(rules)) & (F.length("value") >= min_length)
    )
    spans = spans.select("serial", "search", "start", "end")
    is_allowed = reduce(
        or_,
        (F.col("value").rlike(rf"\A(?:{pattern})\z") for pattern in allow_list),
        F.lit(False),
    )
    if classes:
        candidates = matches.where((F.col("search") >= len(rules)) & ~is_allowed)
        candidates = candidates.withColumn(
            "value", _mask_allow_listed(F.col("value"), allow_list, classes)
        )
        spans = spans.union(
            _find_high_entropy_spans(candidates, classes, F.col("search") - len(rules))
        )

    kinds = F.lit([rule.kind for rule in all_rules])
    collected_spans = F.sort_array(
        F.collect_list(F.struct("search", "start", "end"))
    ).alias("pieces")
    merged_spans = F.sort_array(_merge_adjacent_spans("pieces", len(rules)))
    labeled_spans = F.transform(
        merged_spans,
        lambda span: F.struct(F.get(kinds, span.search), span.start, span.end),
    ).cast(_SPANS_TYPE)
    spans_by_row = (
        spans.groupBy("serial")
        .agg(collected_spans)
        .select("serial", labeled_spans.alias("spans"))
    )
    matched_df = scanned.where(F.size("hits") > 0).join(spans_by_row, "serial", "left")
    unmatched_df = scanned.where(F.size("hits") == 0)
    return unpack_columns(
        matched_df.unionByName(unmatched_df, allowMissingColumns=True),
        secrets=F.coalesce("spans", F.array().cast(_SPANS_TYPE)),
    )


def _find_rule_matches(
    text: Column, rule: SecretRule, rule_index: int, whole_matches: bool
) -> Column:
    """Return the matches in order, with their ``value``, span ``width`` and ``advance`` from the previous match's end."""
    values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    strides = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)
    full_matches = (
        [F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("all")]
        if whole_matches and rule.group
        else []
    )
    hits = F.transform(
        F.arrays_zip(values.alias("value"), strides.alias("stride"), *full_matches),
        lambda hit, match_index: F.struct(
            F.lit(rule_index).alias("search"),
            match_index.alias("turn"),
            F.length(hit.stride).alias("advance"),
            F.length(hit["all" if full_matches else "value"]).alias("width"),
            hit.value.alias("value"),
        ),
    )
    return F.when(text.rlike(rule.pattern), hits).otherwise(F.array())


def _mask_allow_listed(
    candidate: Column, allow_list: Sequence[str], classes: Sequence[CharacterClass]
) -> Column:
    """Mask every part that overlaps an allow-list match with a character outside all classes, preserving length."""
    used_codes = {
        ord(character) for char_class in classes for character in char_class.alphabet
    }
    mask_char, delimiter = map(
        chr, sorted(set(range(32, 34 + len(used_codes))) - used_codes)[:2]
    )

    def mask_if(chunk: Column, is_allowed: Column) -> Column:
        return F.when(
            is_allowed, F.repeat(F.lit(mask_char), F.length(chunk))
        ).otherwise(chunk)

    for pattern in allow_list:
        delimited = F.regexp_replace(
            candidate, pattern, f"\\{delimiter}$0\\{delimiter}"
        )
        chunks = F.split(delimited, rf"\x{{{ord(delimiter):x}}}")
        candidate = F.array_join(
            F.transform(chunks, lambda chunk, i: mask_if(chunk, i % 2 == 1)), ""
        )
    parts = F.split(candidate, _PART_BOUNDARY_PATTERN)
    return F.array_join(
        F.transform(parts, lambda part: mask_if(part, part.contains(mask_char))), ""
    )


def _find_high_entropy_spans(
    candidates: DataFrame, classes: Sequence[CharacterClass], class_index: Column
) -> DataFrame:
    """Return the span covered by high-entropy windows in each segment of each candidate.

    A segment is two windows long, and the next one starts at the first window that does not fit. Every window
    therefore belongs to exactly one segment, and any two windows in a segment overlap or are adjacent.
    """

    def lookup_by_class(values: Iterable[object]) -> Column:
        return F.get(F.lit(list(values)), class_index)

    segment_pattern = lookup_by_class(
        f"(?s)(?=(.{{{cls.window},{2 * cls.window}}})).{{1,{cls.window + 1}}}"
        for cls in classes
    )
    segments = candidates.select(
        "serial",
        "search",
        "start",
        F.posexplode(F.regexp_extract_all("value", segment_pattern, 1)).alias(
            "number", "segment"
        ),
    )
    # Segments are small but CPU-intensive, so fix the partition count instead of deriving it from the data size.
    repartitioned = segments.repartition(
        num_shuffle_partitions(candidates.sparkSession), "serial", "start", "number"
    )
    alphabet = lookup_by_class(cls.alphabet for cls in classes)
    prepared = repartitioned.select(
        "*",
        lookup_by_class(cls.window for cls in classes).alias("window"),
        lookup_by_class(cls.most_mass for cls in classes).alias("most_mass"),
        F.transform(
            F.split("segment", ""), lambda character: F.instr(alphabet, character) + 1
        ).alias("symbols"),
    )
    span = _scan_entropy_windows(
        max(len(cls.alphabet) for cls in classes), max(cls.window for cls in classes)
    )
    segment_offset = (F.col("start") + F.col("number") * (F.col("window") + 1)).alias(
        "origin"
    )
    segment_spans = prepared.select("serial", "search", segment_offset, F.inline(span))
    return segment_spans.select(
        "serial",
        "search",
        F.col("origin") + F.col("begin"),
        F.col("origin") + F.col("stop"),
    )


def _scan_entropy_windows(max_alphabet_size: int, max_window_length: int) -> Column:
    """Slide a ``window`` over ``symbols`` and return the high-entropy (begin, stop) span as a one-item array, or null.

    A window of w characters with counts c has entropy log w - (sum of c log c) / w. Each step changes two counts,
    so that sum, ``mass``, is updated with two deltas from a lookup table. The counts are stored as the code points
    of a string, so one can be replaced without evaluating the others. Symbol 1 is padding, which initially fills
    the window. It also represents masked characters, and any window containing it is skipped.
    """
    window, padding = F.col("window"), F.lit(1)
    table = [
        round(count * log2(max(count, 1)) * _ENTROPY_SCALE)
        for count in range(max_window_length + 1)
    ]
    terms = array_literal(table, "bigint")
    deltas = array_literal([b - a for a, b in pairwise(table)], "bigint")

    def named_struct(**fields: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def slide_window(acc: Column, incoming: Column) -> Column:
        outgoing = F.coalesce(F.get("symbols", acc.end - window), padding)
        end = acc.end + 1
        in_count, out_count = (
            F.ascii(F.substring(acc.counts, symbol, 1))
            for symbol in (incoming, outgoing)
        )
        counts = F.overlay(
            F.overlay(acc.counts, F.char(in_count + 1), incoming),
            F.char(out_count - 1),
            outgoing,
        )
        term_sum = acc.mass + F.when(incoming == outgoing, 0).otherwise(
            F.get(deltas, in_count) - F.get(deltas, out_count - 1)
        )
        padding_count = (
            F.ascii(acc.counts)
            + (incoming == padding).cast("int")
            - (outgoing == padding).cast("int")
        )
        is_high_entropy = (padding_count == 0) & (term_sum <= F.col("most_mass"))
        return named_struct(
            end=end,
            counts=F.when(incoming == outgoing, acc.counts).otherwise(counts),
            mass=term_sum,
            begin=F.coalesce(acc.begin, F.when(is_high_entropy, end - window)),
            stop=F.when(is_high_entropy, end).otherwise(acc.stop),
        )

    def extract_span(acc: Column) -> Column:
        return F.when(
            acc.begin.isNotNull(), F.array(named_struct(begin=acc.begin, stop=acc.stop))
        )

    null_int = F.lit(None).cast("int")
    initial_counts = F.concat(
        F.char(window), F.repeat(F.char(F.lit(0)), max_alphabet_size)
    )
    initial_state = named_struct(
        end=F.lit(0),
        counts=initial_counts,
        mass=F.get(terms, window),
        begin=null_int,
        stop=null_int,
    )
    return F.aggregate("symbols", initial_state, slide_window, extract_span)


def _merge_adjacent_spans(spans_col: str, first_class_index: int) -> Column:
    """Return the sorted spans as (start, search, end), merging overlapping or adjacent entropy spans of one class."""

    def should_merge(left: Column, right: Column) -> Column:
        same_class = (left.search == right.search) & (left.search >= first_class_index)
        return F.coalesce(same_class & (left.end >= right.start), F.lit(False))

    first_spans = F.filter(
        spans_col, lambda span, i: ~should_merge(F.get(spans_col, i - 1), span)
    )
    last_spans = F.filter(
        spans_col, lambda span, i: ~should_merge(span, F.get(spans_col, i + 1))
    )
    return F.arrays_zip(
        first_spans.start.alias("start"),
        first_spans.search.alias("search"),
        last_spans.end.alias("end"),
    )
