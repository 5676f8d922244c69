"""Helpers for records whose schema varies by row, stored as ``array<struct<name, value>>``.

Scraped field names may be empty, duplicated or differ only in case, so they cannot be used as Spark column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import evaluate_once


def field(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def build_fields(*columns: str, **named_exprs: Column) -> Column:
    """Build an array of fields from the given columns, followed by the named expressions."""
    values = {**{column: F.col(column) for column in columns}, **named_exprs}
    return F.array(*(field(F.lit(name), value) for name, value in values.items()))


def disambiguate_field_names(fields: Column) -> Column:
    """Rename each field, in order, to the first unused name among ``name``, ``name_1``, ``name_2``...

    A generated name can collide with a later original name: ``a, a, a_1`` becomes ``a, a_1, a_1_1``.
    The search only runs for records with duplicate names.
    """

    def rename_duplicates(record: Column) -> Column:
        renamed_fields = F.zip_with(
            evaluate_once(record["name"], _make_names_unique), record["value"], field
        )
        return F.when(
            F.size(F.array_distinct(record["name"])) == F.size(record), record
        ).otherwise(renamed_fields)

    return evaluate_once(fields, rename_duplicates)


def _make_names_unique(names: Column) -> Column:
    def append_unique_name(used_names: Column, name: Column) -> Column:
        def add_suffix(suffix: Column) -> Column:
            return F.concat(name, F.lit("_"), suffix.cast("string"))

        def is_unused(candidate: Column) -> Column:
            return ~F.array_contains(used_names, candidate)

        def find_unused_name(min_suffix: Column) -> Column:
            candidates = F.transform(
                F.sequence(min_suffix, F.size(used_names)), add_suffix
            )
            return F.when(
                is_unused(add_suffix(min_suffix)), add_suffix(min_suffix)
            ).otherwise(F.array_except(candidates, used_names)[0])

        # After n occurrences of this name, every suffix below n is already in use.
        occurrences = F.size(used_names) - F.size(
            F.array_remove(F.slice(names, 1, F.size(used_names)), name)
        )
        unique_name = F.when(is_unused(name), name).otherwise(
            evaluate_once(F.greatest(occurrences, F.lit(1)), find_unused_name)
        )
        return F.array_append(used_names, unique_name)

    return F.aggregate(names, F.array().cast("array<string>"), append_unique_name)


def get_field_value(fields: Column, name: Column | str) -> Column:
    """Return the value of the first field called ``name``, or null if there is none."""
    return F.get(
        fields["value"], (F.array_position(fields["name"], name) - 1).cast("int")
    )


def upsert_fields(fields: Column, updates: Column) -> Column:
    """Upsert ``updates`` into ``fields`` by name, replacing existing fields in place and appending new ones."""

    def merge(pair: Column) -> Column:
        old, new = pair["old"], pair["new"]
        updated = F.transform(
            old,
            lambda old_field: field(
                old_field["name"],
                get_field_value(F.concat(new, old), old_field["name"]),
            ),
        )
        inserted = F.filter(
            new, lambda new_field: ~F.array_contains(old["name"], new_field["name"])
        )
        has_overlap = F.arrays_overlap(old["name"], new["name"])
        return F.when(has_overlap, F.concat(updated, inserted)).otherwise(
            F.concat(old, new)
        )

    return evaluate_once(F.struct(fields.alias("old"), updates.alias("new")), merge)
