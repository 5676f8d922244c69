"""The tables that make up a ledger."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.staging import stage
from tallyloom.sources.tables import (
    validate_table_schemas,
    read_database_table,
    read_table,
)

TABLES = (
    "postings",
    "companies",
    "accounts",
    "balance_units",
    "prop_values",
    "doc_props",
    "operations",
)


class Ledger:
    """Exposes the seven ledger tables as attributes. Tables load lazily, so a job needs only the ones it uses."""

    postings: DataFrame
    companies: DataFrame
    accounts: DataFrame
    balance_units: DataFrame
    prop_values: DataFrame
    doc_props: DataFrame
    operations: DataFrame

    def __init__(self, table_loader: Callable[[str], DataFrame]):
        self._open_table = table_loader

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        table = self._open_table(name)
        setattr(self, name, table)
        return table

    @classmethod
    def read(cls, spark: SparkSession, folder: str, check: bool = False) -> Ledger:
        """Read the Parquet tables in ``folder``. With ``check``, fail fast on a missing or mistyped column."""
        if check:
            validate_table_schemas(spark, folder, *TABLES)
        return cls(lambda name: read_table(spark, folder, name))

    @classmethod
    def read_database(
        cls, spark: SparkSession, url: str, options: Mapping[str, str]
    ) -> Ledger:
        """Read JDBC tables or views with the ledger's table names and columns. Fails fast if one is missing."""
        tables = {
            name: read_database_table(spark, url, name, options) for name in TABLES
        }
        # Jobs scan a table more than once. Staging it reduces database load and gives every scan the same snapshot.
        return cls(lambda name: stage(tables[name]))

    def with_tables(self, **overrides: DataFrame) -> Ledger:
        """Return a copy of the ledger with the given tables replaced."""
        return Ledger(
            lambda name: overrides[name] if name in overrides else getattr(self, name)
        )

    def for_companies(self, company_ids: Sequence[int] | None) -> Ledger:
        """Return the ledger with ``companies`` filtered to the given ids. None selects all companies."""
        if company_ids is None:
            return self
        return self.with_tables(
            companies=self.companies.where(F.col("company_id").isin(list(company_ids)))
        )

    def extents(self) -> DataFrame:
        """Return each table's row count and id range, for reconciling an extract with its source system."""

        def compute_table_stats(name: str) -> DataFrame:
            table = getattr(self, name)
            id_column = table.columns[0]
            return table.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.min(id_column).alias("first_id"),
                F.max(id_column).alias("last_id"),
            )

        return reduce(DataFrame.union, map(compute_table_stats, TABLES))
