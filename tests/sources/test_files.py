import csv
import json
import random
from collections import Counter
from itertools import batched

import pandas as pd
import pytest

from tallyloom.sources.record_files import (
    CsvTable,
    JsonLines,
    PartSize,
    count_csv_cells,
    read_csv_cells,
    read_json_records,
    serialize_records,
    write_records,
)
from tests.catalog.brute_force import cells
from tests.support import assert_same_rows, make_df

RECORDS_SCHEMA = (
    "owner string, row_index bigint, fields array<struct<name: string, value: string>>"
)
FILE_FORMATS = {
    "j": JsonLines(),
    "plain": CsvTable(),
    "indexed": CsvTable(True),
    "dated": CsvTable(True, {"day": "a,b"}),
}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    # Generate field names and values that exercise CSV quoting, escaping and encoding edge cases.
    rng = random.Random(9)
    fragments = [
        "",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\ufeff",
        "\0",
        "я",
        "A",
        "a",
        "`.",
        "\u2028",
        "🛠",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(3)))

    group_sizes = {"big/run=1": 45, "007": 3, "": 1}
    groups = {
        owner: [
            {
                "id": str(i),
                **{random_text(): rng.choice([random_text(), None]) for _ in range(4)},
            }
            for i in range(size)
        ]
        for owner, size in group_sizes.items()
    }
    groups["007"][0]["long"] = 'x"' * 200_000
    rows = [
        (owner, i, list(record.items()))
        for owner in groups
        for i, record in enumerate(groups[owner])
    ]
    path = tmp_path_factory.mktemp("records") / "out"
    write_records(
        make_df(spark, RECORDS_SCHEMA, rows),
        "owner",
        ["row_index"],
        str(path),
        FILE_FORMATS,
        PartSize(rows=10),
    )
    return path, groups


def test_csv_cells_round_trip(spark, written):
    path, groups = written
    expected = [
        cell for owner, records in groups.items() for cell in cells(owner, records)
    ]
    assert_same_rows(read_csv_cells(spark, str(path), "indexed", "owner"), expected)


def test_cell_counts_include_empty_columns(spark, written):
    path, groups = written
    expected = []
    for owner, records in groups.items():
        non_empty_counts = Counter(
            name for record in records for name, value in record.items() if value
        )
        column_names = dict.fromkeys(name for record in records for name in record)
        expected += [
            (owner, i, name, len(records), non_empty_counts[name])
            for i, name in enumerate(column_names)
        ]
    assert_same_rows(count_csv_cells(spark, str(path), "plain", "owner"), expected)


def test_json_preserves_per_record_fields_order_and_nulls(spark, written):
    path, groups = written
    expected = [
        (owner, list(record.items()))
        for owner, records in groups.items()
        for record in records
    ]
    assert_same_rows(read_json_records(spark, str(path), "j", "owner"), expected)
    lines = b"".join(
        part.read_bytes() for part in sorted(path.glob("file=j/owner=big*/*.json"))
    ).splitlines()
    assert [json.loads(line) for line in lines] == groups["big/run=1"]


def test_large_group_is_split_into_ordered_part_files_with_headers(written):
    path, _ = written
    tables = []
    for part in sorted(path.glob("file=dated/owner=big*/*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            tables.append(list(csv.reader(file)))
    assert [len(table) - 1 for table in tables] == [10, 10, 10, 10, 5]
    assert {(table[0][0], table[0][1], table[0][-1]) for table in tables} == {
        ("", "id", "day")
    }
    assert [(row[0], row[-1]) for table in tables for row in table[1:]] == [
        (str(i), "a,b") for i in range(45)
    ]


def test_csv_output_matches_pandas(spark, tmp_path):
    records = [
        {"a": " x ", "b": 'say "hi", ok'},
        {"c": "line\nbreak", "a": ""},
        {"b": None},
    ]
    df = make_df(
        spark,
        RECORDS_SCHEMA,
        [("run", i, list(record.items())) for i, record in enumerate(records)],
    )
    write_records(
        df, "owner", ["row_index"], f"{tmp_path}/out", {"t": CsvTable(with_index=True)}
    )
    [part] = tmp_path.glob("out/file=t/*/*.csv")
    assert part.read_text() == pd.DataFrame(records).to_csv()


def test_each_sort_order_is_preserved_across_parts_split_by_byte_size(
    large_spark, tmp_path
):
    arrival_order = random.Random(3).sample(range(60), 60)
    rows = [
        (
            "run",
            i,
            [("id", str(i)), ("text", "x" * (500 + 10 * i))],
            arrival_order.index(i),
        )
        for i in range(60)
    ]
    formats = {
        "collected": JsonLines(order=("arrival",)),
        "sorted": JsonLines(),
        "table": CsvTable(with_index=True),
    }
    df = make_df(large_spark, f"{RECORDS_SCHEMA}, arrival int", rows)
    write_records(
        df,
        "owner",
        ["row_index"],
        f"{tmp_path}/out",
        formats,
        PartSize(bytes=10_000, rows=100),
    )
    parts = {
        name: sorted(tmp_path.glob(f"out/file={name}/owner=run/part*"))
        for name in formats
    }
    assert all(
        len(paths) >= 3 and max(part.stat().st_size for part in paths) < 12_000
        for paths in parts.values()
    )
    for name, expected in {
        "collected": arrival_order,
        "sorted": sorted(arrival_order),
    }.items():
        lines = "".join(part.read_text() for part in parts[name]).splitlines()
        assert [int(json.loads(line)["id"]) for line in lines] == expected
    table = pd.concat(pd.read_csv(part, index_col=0) for part in parts["table"])
    assert list(table.index) == list(table["id"]) == sorted(arrival_order)


def test_field_is_renamed_on_collision_with_constant_column(spark, tmp_path):
    df = make_df(
        spark, RECORDS_SCHEMA, [("run", 0, [("day", "own"), ("day_1", "other")])]
    )
    write_records(
        df,
        "owner",
        ["row_index"],
        f"{tmp_path}/out",
        {"t": CsvTable(constants={"day": "added"})},
    )
    [part] = tmp_path.glob("out/file=t/*/*.csv")
    assert part.read_text() == "day_2,day_1,day\nown,other,added\n"


def test_serialization_uses_no_python_udfs_and_sorts_once(spark, capsys):
    df = make_df(spark, f"{RECORDS_SCHEMA}, arrival int", [("run", 0, [("a", "b")], 0)])
    serialize_records(
        df,
        "owner",
        ["row_index"],
        FILE_FORMATS | {"collected": JsonLines(order=("arrival",))},
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.partition("Exchange")[0].count("Sort ") == 1


def test_wide_csv_has_one_column_per_distinct_field_name(spark, tmp_path):
    records = [
        {
            f"name {number * 7 % 30_011}": str(number)
            for number in range(row, 40_000, 40)
        }
        for row in range(40)
    ]
    df = make_df(
        spark,
        RECORDS_SCHEMA,
        [("run", i, list(record.items())) for i, record in enumerate(records)],
    )
    write_records(
        df, "owner", ["row_index"], f"{tmp_path}/out", {"t": CsvTable(with_index=True)}
    )
    assert (tmp_path / "out/_SUCCESS").exists()
    assert (
        tmp_path / "out/file=t/owner=run/part-000000.csv"
    ).read_text() == pd.DataFrame(records).to_csv()


def test_parts_are_numbered_consecutively_and_never_header_only(spark, tmp_path):
    rows = [
        ("run", 0, [("a", "x" * 5_000)]),
        ("run", 1, [("a", None)]),
        ("run", 2, []),
        ("bare", 0, []),
    ]
    formats = {"plain": CsvTable(), "indexed": CsvTable(with_index=True)}
    write_records(
        make_df(spark, RECORDS_SCHEMA, rows),
        "owner",
        ["row_index"],
        f"{tmp_path}/out",
        formats,
        PartSize(10, 1_000),
    )
    parts = {
        part.name: part.read_text()
        for part in tmp_path.glob("out/file=plain/owner=run/part*")
    }
    assert parts == {
        "part-000000.csv": f"a\n{'x' * 5_000}\n",
        "part-000001.csv": 'a\n""\n""\n',
    }
    assert (
        tmp_path / "out/file=indexed/owner=bare/part-000000.csv"
    ).read_text() == "\n0\n"


@pytest.mark.parametrize("rows_per_part", [100, 30])
def test_json_only_output_is_sorted(spark, tmp_path, rows_per_part):
    rows = [
        (owner, i, [("id", str(i))])
        for i in random.Random(1).sample(range(100), 100)
        for owner in "abcdefghij"
    ]
    formats = {"j": JsonLines()}
    part_size = PartSize(rows=rows_per_part)
    write_records(
        make_df(spark, RECORDS_SCHEMA, rows),
        "owner",
        ["row_index"],
        f"{tmp_path}/out",
        formats,
        part_size,
    )
    for owner in "abcdefghij":
        parts = [
            part.read_text().splitlines()
            for part in sorted(tmp_path.glob(f"out/file=j/owner={owner}/*.json"))
        ]
        assert parts == [
            [f'{{"id":"{i}"}}' for i in part]
            for part in batched(range(100), rows_per_part)
        ]


def test_writes_one_file_per_part_on_mounted_filesystem(written):
    path, _ = written
    file_names = [file.name for file in path.glob("file=*/*/*")]
    assert len(file_names) == 4 * 7 and all(
        name.startswith("part-") for name in file_names
    )
