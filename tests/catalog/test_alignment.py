from tallyloom.catalog.alignment import _join_candidate_rows
from tests.support import assert_same_rows, make_df


def test_join_candidate_rows_does_not_shuffle_rows_per_candidate(large_spark, capsys):
    rows = [
        (name, value, name / 100)
        for name in range(12)
        for value in range(40)
        if (name + value) % 3
    ]
    candidates = [
        (name, leader)
        for name in range(14)
        for leader in range(name)
        if name != leader + 2
    ]
    joined_df = _join_candidate_rows(
        make_df(large_spark, "name bigint, value bigint, share double", rows),
        make_df(large_spark, "name bigint, leader bigint", candidates),
        "value",
    )
    expected = [
        (name, value, share, leader, leader_share)
        for name, value, share in rows
        for leader, leader_value, leader_share in rows
        if value == leader_value and (name, leader) in candidates
    ]
    assert_same_rows(joined_df, expected)
    joined_df.select("*").explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any(
        "value#" in node and "leader#" in node for node in shuffles
    )
