import json
from collections import defaultdict
from datetime import date

import pandas as pd
import pyarrow.parquet as pq

from tallyloom.catalog import queries, sql
from tallyloom.catalog.export import SORTED_CSV, export_a, export_b
from tallyloom.sources.record_files import PartSize, read_csv_cells
from tallyloom.sources.tables import read_table
from tests.catalog import brute_force
from tests.crawl.brute_force import group_by_run, load_captures
from tests.support import assert_same_rows, collect_sorted, fetch_sql_rows

EXPORT_DATE = date(2023, 3, 5)


def read_export_text(export_dir, name, run_id):
    """Concatenate the part files of an export, keeping only the first CSV header."""
    extension = name.rpartition(".")[2]
    first, *rest = (
        part.read_bytes()
        for part in sorted(
            export_dir.glob(f"file={name}/run_id={run_id}/*.{extension}")
        )
    )
    return b"".join(
        [
            first,
            *(
                part.partition(b"\n")[2] if extension == "csv" else part
                for part in rest
            ),
        ]
    ).decode()


def read_export_records(export_dir, name, run_id):
    return [
        list(json.loads(line).items())
        for line in read_export_text(export_dir, name, run_id).splitlines()
    ]


def assert_csv_exports_match(export_dir, run_id, records):
    pdf = pd.DataFrame(records)
    assert read_export_text(export_dir, "sorted.csv", run_id) == pdf.to_csv()
    assert (
        read_export_text(export_dir, "sorted-with-date.csv", run_id)
        == pdf.assign(export_date=EXPORT_DATE).to_csv()
    )


def test_layout_a_export_matches_brute_force(spark, odd_crawl, tmp_path):
    export_dir = tmp_path / export_a(
        read_table(spark, odd_crawl, "captures"),
        str(tmp_path),
        EXPORT_DATE,
        PartSize(rows=2),
    )
    assert len(list(export_dir.glob("file=unsorted.json/run_id=run-a/*.json"))) >= 3
    run = group_by_run(load_captures(odd_crawl))["run-a"]
    expected = [list(record.items()) for record in brute_force.records_a(run)]
    assert read_export_records(export_dir, "unsorted.json", "run-a") == expected
    list_only = [
        dict(record)
        for record in read_export_records(export_dir, "list-only.json", "run-a")
    ]
    # An attribute with the same name as a card field overrides that field only in the enriched record.
    cards = [
        card
        for page in run[2:5]
        for card in brute_force.parse_cards_a(page)
        if None not in card.values()
    ]
    assert list_only == cards != [dict(record[:11]) for record in expected]
    assert_csv_exports_match(export_dir, "run-a", brute_force.sorted_records_a(run))
    rejects_df = spark.read.parquet(f"{export_dir}/rejects.parquet").where(
        "run_id = 'run-a'"
    )
    assert collect_sorted(rejects_df, "capture_id", "pos", "problem") == [
        (2, 3, "missing prod_dom_url, prod_abs_url"),
        (
            4,
            3,
            "missing prod_list_price, prod_list_unit, prod_list_old_price, prod_list_old_unit",
        ),
        (6, None, "missing the name or the value of an attribute"),
        (11, None, "missing price, price_currency"),
    ]


def test_layout_b_export_is_not_overwritten_by_later_export(spark, odd_crawl, tmp_path):
    captures_df = read_table(spark, odd_crawl, "captures")
    export_dir = tmp_path / export_b(
        captures_df, str(tmp_path), EXPORT_DATE, PartSize(rows=1)
    )
    assert len(list(export_dir.glob("file=unsorted.json/run_id=run-b/*.json"))) >= 3
    later_dir = export_b(captures_df.limit(0), str(tmp_path), EXPORT_DATE)
    assert (
        later_dir == f"{export_dir}-1"
        and read_csv_cells(spark, later_dir, SORTED_CSV, "run_id").isEmpty()
    )
    run = group_by_run(load_captures(odd_crawl))["run-b"]
    expected = {
        "unsorted.json": brute_force.records_b(run),
        "sorted.json": brute_force.sorted_records_b(run),
    }
    for name, records in expected.items():
        assert read_export_records(export_dir, name, "run-b") == [
            list(record.items()) for record in records
        ]
    assert_csv_exports_match(export_dir, "run-b", brute_force.sorted_records_b(run))


def test_stored_records_round_trip_through_csv(spark, odd_records):
    records_by_id = {
        row["record_id"]: row
        for row in pq.read_table(f"{odd_records}/product_records.parquet").to_pylist()
    }
    records_by_shop = defaultdict(list)
    for record_id, shop, *_ in sorted(
        fetch_sql_rows(sql.EXPORT_ORDER, odd_records), key=lambda row: row[1:]
    ):
        records_by_shop[shop].append(records_by_id[record_id])

    def to_fields(row):
        breadcrumbs = " > ".join(
            crumb for crumb in row["breadcrumbs"] or [] if crumb is not None
        )
        row = row | {
            "run_at": f"{row['run_at']:%Y-%m-%d %H:%M:%S}",
            "breadcrumbs": breadcrumbs,
            "name": row["product_name"],
        }
        fixed_fields = [
            (name, row[name])
            for name in "run_at list_title list_price url breadcrumbs sku name price price_old".split()
        ]
        attributes = [
            (attr["attr_key"] or "", attr["attr_value"]) if attr else ("", None)
            for attr in row["attrs"] or []
        ]
        return brute_force.with_unique_names(fixed_fields + attributes)

    expected = [
        cell
        for shop, rows in records_by_shop.items()
        for cell in brute_force.cells(shop, list(map(to_fields, rows)))
    ]
    assert_same_rows(queries.catalog_csv_export(spark, odd_records), expected)
