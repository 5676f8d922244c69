import random
import re
from collections import Counter

import pytest

from tallyloom.llm import line_dedup, queries
from tallyloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    null_last,
    edge_case_documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted


def iter_line_runs(text, max_length):
    lines = (line.strip(" \t\r") for line in (text or "").split("\n"))
    non_blank = [(line_number, line) for line_number, line in enumerate(lines) if line]
    for size in range(1, max_length + 1):
        for start in range(len(non_blank) - size + 1):
            yield *zip(*non_blank[start : start + size]), size == len(non_blank)


def brute_force_dedup(rows, min_run, min_count=10):
    seen, results = set(), {}
    counts = Counter(
        run for _, text in set(rows) for _, run, _ in iter_line_runs(text, min_run)
    )
    for doc_id, text in sorted(set(rows), key=lambda row: null_last(row[0])):
        lines = text.split("\n") if text else []
        removal_mask = bytearray(len(lines))
        for line_numbers, run, is_whole_doc in iter_line_runs(text, min_run):
            if run in seen and (
                len(run) == min_run
                or len("".join(run)) >= 50
                or counts[run] >= min_count
                or is_whole_doc
            ):
                removal_mask[line_numbers[0] : line_numbers[-1] + 1] = b"x" * (
                    line_numbers[-1] + 1 - line_numbers[0]
                )
            seen.add(run)
        cleaned_text = text and "\n".join(
            line for line, is_removed in zip(lines, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            cleaned_text,
            len(lines),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
        )
    return [results[row] for row in rows]


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            num_lines,
            sum(end - start for start, end in runs),
            len(runs),
            runs,
            text,
        )
        for doc_id, text, num_lines, runs in brute_force_dedup(
            read_stored_rows(data_dir, "documents", "doc_id", "text"), 3
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_lines(spark, data_dir), expected)


def test_removes_run_whose_fingerprint_first_appeared_in_another_context(spark):
    texts = ["x\na\nb\ny\nb\nc\nz", "a\nb\nc", "top\n a\r\n\nb\nc\nend", "a\nb\nother"]
    cleaned = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert [text for _, text in collect_sorted(cleaned, "doc_id", "text")] == [
        *texts[:2],
        "top\nend",
        texts[3],
    ]


def deduplicate_texts(spark, texts):
    cleaned = remove_repeated_lines(documents(spark, enumerate(texts)))
    return [row.text for row in sorted(cleaned.collect())]


def test_long_run_of_short_lines_is_detected_only_by_fingerprints(spark, monkeypatch):
    passage = "\n".join(f"verse {i}" for i in range(40))
    original_fingerprints = line_dedup._fingerprints
    texts = [passage, f"top\n{passage}\nend"]
    assert deduplicate_texts(spark, texts) == [passage, "top\nend"]
    monkeypatch.setattr(
        line_dedup, "_fingerprints", lambda *args: original_fingerprints(*args).limit(0)
    )
    assert deduplicate_texts(spark, texts) == texts


def test_short_runs_are_counted_everywhere_but_flagged_only_outside_long_repeats(
    spark, monkeypatch
):
    passage = f"{random_text(20, 1)}\nYes.\n{random_text(20, 2)}"
    captured = []
    original_short_repeats = line_dedup._short_repeats
    monkeypatch.setattr(
        line_dedup,
        "_short_repeats",
        lambda *args: captured.append(original_short_repeats(*args)) or captured[0],
    )
    assert deduplicate_texts(spark, [*[passage] * 9, "top\nYes."]) == [
        passage,
        *[""] * 8,
        "top",
    ]
    assert [(row.key.id, row.first, row.last) for row in captured[0].collect()] == [
        (9, 1, 1)
    ]


def test_removes_long_duplicate_line_in_any_script(spark):
    passage = random_text(60, "passage")
    long_cjk_line = "文" * 50
    short_cjk_line = "字" * 49
    texts = [
        f"{passage}\none\n{long_cjk_line}\ntwo\n{short_cjk_line}",
        f"top\n {passage}\nend",
        f"{long_cjk_line}\nthree\n{short_cjk_line}",
    ]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        "top\nend",
        f"three\n{short_cjk_line}",
    ]


def test_deduplicates_boilerplate_but_keeps_infrequent_short_lines(spark):
    bodies = [f"Yes.\nbody {i}" for i in range(9)] + ["body 9"]
    texts = [f"{body}\nAll rights reserved." for body in bodies]
    assert deduplicate_texts(spark, texts) == [texts[0], *bodies[1:]]


def test_removes_duplicates_of_one_and_two_line_documents(spark):
    line_pair = f"{'x' * 25}\n\n{'y' * 25}"
    texts = [
        line_pair,
        "Hello.\nBye.",
        "Hi.",
        line_pair,
        "Hello.\nBye.",
        "Hi.",
        f"top\n{line_pair}\nend",
    ]
    assert deduplicate_texts(spark, texts) == [*texts[:3], "", "", "", "top\nend"]


# With so few distinct lines, nearly all are frequent, so the min_count rule would mask runs that winnowing misses.
@pytest.mark.parametrize(
    "min_run, gram, min_count",
    [(1, 1, 10**6), (3, 2, 10**6), (6, 2, 10**6), (3, 2, 10)],
)
def test_edge_cases_and_random_lines_match_brute_force(
    large_spark, min_run, gram, min_count
):
    rng = random.Random(min_run)
    lines = ["a", "b", " a\t", "c", "é", "", " "]
    texts = ["\n".join(rng.choices(lines, k=count)) for count in [*range(80), 20_000]]
    rows = [
        *edge_case_documents(),
        *enumerate(texts),
        (70, texts[70]),
        (None, texts[60]),
    ]
    cleaned = remove_repeated_lines(
        with_conflicting_columns(documents(large_spark, rows)),
        min_run,
        gram,
        min_count=min_count,
    )
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "removed"),
        brute_force_dedup(rows, min_run, min_count),
    )
    assert_conflicting_columns_preserved(cleaned, "removed")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
