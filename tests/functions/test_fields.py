import random
import time

from pyspark.sql import functions as F

from tallyloom.functions.fields import upsert_fields, disambiguate_field_names
from tests.catalog import brute_force
from tests.support import assert_same_rows, make_df

FIELDS_TYPE = "array<struct<name: string, value: string>>"


def deduplicate_field_names(spark, name_lists):
    records = [[(name, str(i)) for i, name in enumerate(names)] for names in name_lists]
    return records, make_df(spark, f"f {FIELDS_TYPE}", zip(records)).select(
        disambiguate_field_names(F.col("f")).alias("f")
    )


def test_disambiguation_depends_on_field_order(spark):
    _, result = deduplicate_field_names(
        spark,
        [["a", "a", "a"], ["a", "a", "a_1"], ["a", "a_1", "a"], ["", "", "A", "a"], []],
    )
    expected = [
        ["a", "a_1", "a_2"],
        ["a", "a_1", "a_1_1"],
        ["a", "a_1", "a_2"],
        ["", "_1", "A", "a"],
        [],
    ]
    assert_same_rows(result.select("f.name"), zip(expected))


def test_disambiguation_matches_brute_force_on_random_records(spark):
    rng = random.Random(4)
    names = ["a", "a", "a", "a_1", "a_2", "a_4", "a_1_1", "a_01", "b", ""]
    records, result = deduplicate_field_names(
        spark,
        [rng.choices(names, k=rng.randint(1, 14)) for _ in range(1_000)]
        + [["a"] * 600],
    )
    assert_same_rows(
        result,
        [(list(brute_force.with_unique_names(record).items()),) for record in records],
    )


def test_disambiguation_scales_to_thousands_of_colliding_names(spark):
    _, result = deduplicate_field_names(
        spark, [[f"a_{suffix}" for suffix in range(1, 1_001)] + ["a"] * 1_000]
    )
    start_time = time.monotonic()
    assert result.select("f.name").first()[0][1_000:] == [
        "a",
        *(f"a_{suffix}" for suffix in range(1_001, 2_000)),
    ]
    assert time.monotonic() - start_time < 15


def test_upsert_updates_existing_fields_in_place_and_appends_new_ones(spark):
    old = [("a", "1"), ("b", "2"), ("c", "3")]
    new = [("d", "4"), ("b", None), ("a", "5")]
    result = make_df(
        spark, f"old {FIELDS_TYPE}, new {FIELDS_TYPE}", [(old, new)]
    ).select(upsert_fields(F.col("old"), F.col("new")))
    assert_same_rows(result, [(list((dict(old) | dict(new)).items()),)])
