"""Pure-Python reference implementation of conversation repair for the tests."""

import re
from functools import cache
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def find_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        is_duplicate = (role, text) in seen
        faults.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char[0] in ".!?" else "truncated"
            )
        )
        seen.add((role, text))
    return faults


def candidate_edits(
    rows: list[tuple], faults: list[str | None], index: int
) -> list[tuple]:
    """Return (cost, edit code, next index, emitted turns) for each edit allowed before or on the row at ``index``."""
    edits = [(5, "I", index, ((role, ""),)) for role in ("user", "assistant")]
    if index < len(rows):
        _, role, text = rows[index]
        edits.append((2, "D", index + 1, ()))
        if faults[index] in (None, "truncated"):
            penalty = 5 if faults[index] else 0
            edits.append((penalty, "K", index + 1, ((role, text),)))
            edits += [
                (1 + penalty, "R", index + 1, ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
    return edits


def role_initials(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def enumerate_repairs(rows: list[tuple]) -> list[tuple]:
    """Return (cost, audit, turns) for every repair that costs no more than deleting all rows."""
    faults = find_faults(rows)
    repairs = []
    stack = [(0, "", 0, ())]
    while stack:
        cost, audit, index, turns = stack.pop()
        if cost <= 2 * len(rows) and VALID_ROLE_PREFIX.fullmatch(role_initials(turns)):
            if index == len(rows) and VALID_ROLE_SEQUENCE.fullmatch(
                role_initials(turns)
            ):
                repairs.append((cost, audit, turns))
            stack += [
                (cost + c, audit + a, i, turns + t)
                for c, a, i, t in candidate_edits(rows, faults, index)
            ]
    return repairs


def find_best_repair(rows: list[tuple]) -> tuple:
    """Return the minimum of ``enumerate_repairs``, using memoized recursion from the last row backwards."""
    faults = find_faults(rows)

    @cache
    def repair_suffix(index: int, prev_role: str, consecutive_inserts: int) -> tuple:
        candidates = (
            [(0, "", ())] if index == len(rows) and prev_role in ("", "a") else []
        )
        for cost, edit_code, next_index, turns in candidate_edits(rows, faults, index):
            roles = prev_role + role_initials(turns)
            if (not turns or roles in ("s", "u", "su", "ua", "au")) and (
                edit_code != "I" or consecutive_inserts < 2
            ):
                suffix = repair_suffix(
                    next_index,
                    roles[-1:],
                    consecutive_inserts + 1 if edit_code == "I" else 0,
                )
                candidates.append(
                    (cost + suffix[0], edit_code + suffix[1], turns + suffix[2])
                )
        return min(candidates, default=(float("inf"), "", ()))

    for index in reversed(range(len(rows))):
        for prev_role in ("", "s", "u", "a"):
            repair_suffix(index, prev_role, 0)
    return repair_suffix(0, "", 0)


def build_report(rows: list[tuple]) -> tuple:
    """Return (gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns) for (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    return (
        gaps,
        *map(find_faults(rows).count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        *find_best_repair(rows),
    )
