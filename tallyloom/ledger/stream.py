"""Streaming backfill of incoming postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ledger.backfill import fill_units
from tallyloom.ledger.matching import (
    MatchingRule,
    resolve_eligible_accounts,
    resolve_eligible_postings,
    build_unit_lookup,
)
from tallyloom.ledger.tables import Ledger
from tallyloom.plans.staging import stage
from tallyloom.sources.folders import Folder
from tallyloom.sources.loads import LoadPartitionedTable

_UNIT_KEYS = ["company_id", "unit_id"]


class PostingStreamSink:
    """Appends each backfilled micro-batch to ``<path>/postings`` and its unmatched postings to ``<path>/misses``.

    The other ledger tables are static, so the unit lookup is built once. Running counts are kept in a table
    rather than in streaming state, so backdated postings are counted no matter how late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ledger: Ledger,
        rule: MatchingRule = MatchingRule(),
    ):
        self._folder = Folder(spark, path)
        self._ledger = ledger
        self._rule = rule
        self._lookup = stage(build_unit_lookup(ledger, rule))
        schema = (
            "company_id bigint, unit_id bigint, posting_count bigint, last_date date"
        )
        self._counts = LoadPartitionedTable(spark, f"{path}/counts", schema)

    def load(self, postings: DataFrame, load_id: str) -> None:
        ledger = self._ledger.with_tables(postings=postings)
        account_units = stage(
            resolve_eligible_accounts(ledger, self._rule, self._lookup)
        )
        filled = fill_units(postings, account_units, self._rule)
        unmatched = resolve_eligible_postings(ledger, self._rule, account_units).where(
            F.col("unit_id").isNull()
        )
        (self._folder / "postings").publish(f"load={load_id}", filled.write.parquet)
        (self._folder / "misses").publish(
            f"load={load_id}", unmatched.drop("unit_id", "matched_by").write.parquet
        )
        self._counts.append(_add_up(account_units), load_id)

    def read(self) -> DataFrame:
        """Return running counts of eligible postings per company and unit, with unmatched postings under a null unit."""
        return _add_up(self._counts.read())


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_UNIT_KEYS).agg(
        F.sum("posting_count").alias("posting_count"),
        F.max("last_date").alias("last_date"),
    )
