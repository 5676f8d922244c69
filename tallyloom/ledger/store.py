"""A restartable backfill that commits each company atomically, so it can be interrupted at any point."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ledger.audit import (
    build_audit_lines,
    add_company_counts,
    company_sort_order,
)
from tallyloom.ledger.backfill import fill_units
from tallyloom.ledger.matching import MatchingRule, resolve_eligible_accounts
from tallyloom.ledger.tables import Ledger
from tallyloom.ledger.trace import TraceTable
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.staging import stage
from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import SCHEMAS

_TRACE_OUTBOX_DIR = "_trace"


class PostingStore:
    """A copy of the postings partitioned as ``owner=<company>/version=<n>``. Reads use each company's latest version.

    A new version is published by an atomic rename, so readers see all of a company's updates or none. Postings of
    unknown companies share one partition, so the number of owner partitions is bounded by the companies table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)
        self._owners = self._root / "postings"

    def create(self, ledger: Ledger) -> None:
        """Initialize the store with the ledger's postings, unless it already exists."""
        company_owners = ledger.companies.select(
            "company_id", F.col("company_id").cast("string").alias("owner")
        )
        with_owner = join_lookup(
            ledger.postings, company_owners, ["company_id"]
        ).fillna({"owner": "unknown"})
        self._root.publish("postings", lambda path: _write_version(with_owner, 0, path))

    def read(self) -> DataFrame:
        latest_paths = [
            f"{self._owners.path}/{owner}/version={version}"
            for owner, version in self._versions().items()
        ]
        return self._spark.read.schema(SCHEMAS["postings"]).parquet(*latest_paths)

    def commit(
        self,
        postings: DataFrame,
        counts: DataFrame,
        audit_log: tuple[DataFrame, TraceTable] | None = None,
    ) -> None:
        """Replace the postings of companies with updates in ``counts``, and write ``audit_log`` for all companies.

        Postings and audit lines are each written by one Spark job, then committed per company by renames. Audit
        lines are committed to an outbox inside the company's new version and moved to the trace table from there,
        so a crash can neither lose nor duplicate them.
        """
        version = max(self._versions().values(), default=0) + 1
        pending_dir, (audit_lines, trace) = self._root.pending(), audit_log or (
            None,
            None,
        )
        postings_to_write = postings.join(
            counts.where(F.col("updated") > 0), "company_id", "left_semi"
        )
        _write_version(
            postings_to_write.withColumn("owner", F.col("company_id")),
            version,
            pending_dir.path,
        )
        if trace:
            audit_lines.hint("rebalance", "company_id").write.parquet(
                (pending_dir / _TRACE_OUTBOX_DIR).path, partitionBy="company_id"
            )
        for company in counts.orderBy(*company_sort_order()).toLocalIterator():
            partition_path = f"owner={company.company_id}/version={version}"
            outbox = (
                pending_dir / _TRACE_OUTBOX_DIR / f"company_id={company.company_id}"
            )
            if company.updated:
                if trace:
                    outbox.move_to(pending_dir / partition_path / _TRACE_OUTBOX_DIR)
                (pending_dir / partition_path).move_to(self._owners / partition_path)
                outbox = self._owners / partition_path / _TRACE_OUTBOX_DIR
            if trace:
                trace.take(outbox)

    def finish_logging(self, trace: TraceTable) -> None:
        """Flush to ``trace`` any outboxes left in committed versions by a crash."""
        for owner in self._owners.names():
            for version in (self._owners / owner).names():
                if (
                    outbox := self._owners / owner / version / _TRACE_OUTBOX_DIR
                ).exists():
                    trace.take(outbox)

    def _versions(self) -> dict[str, int]:
        return {
            owner: max(
                int(name.removeprefix("version="))
                for name in (self._owners / owner).names()
            )
            for owner in self._owners.names()
        }


def backfill_store(
    store: PostingStore,
    ledger: Ledger,
    rule: MatchingRule = MatchingRule(),
    stop_after: int | None = None,
    trace: TraceTable | None = None,
    started_at: datetime | None = None,
) -> DataFrame:
    """Backfill the stored postings and return the counts for each processed company.

    ``stop_after`` limits the run to that many companies, in name order. A restart needs no checkpoint because
    backfilled postings are no longer eligible. Each company's audit lines are timestamped with the run's start
    time and written to ``trace``, which must be on the same file system as the store.
    """
    stored_ledger = ledger.with_tables(postings=store.read())
    if stop_after is not None:
        stored_ledger = stored_ledger.with_tables(
            companies=ledger.companies.orderBy(*company_sort_order()).limit(stop_after)
        )
    account_units = stage(resolve_eligible_accounts(stored_ledger, rule))
    counts = stage(add_company_counts(stored_ledger.companies, account_units))
    audit_log = None
    if trace:
        store.finish_logging(trace)
        audit_log = (
            trace.next_lines(
                build_audit_lines(stored_ledger, rule, account_units),
                counts,
                started_at or datetime.now(UTC),
            ),
            trace,
        )
    store.commit(
        fill_units(stored_ledger.postings, account_units, rule), counts, audit_log
    )
    return counts.select("company_id", "selected", "not_found", "updated")


def _write_version(postings: DataFrame, version: int, path: str) -> None:
    # Rebalance to keep the file count per company low while still splitting skewed companies across tasks.
    postings.hint("rebalance", "owner").withColumn(
        "version", F.lit(version)
    ).write.parquet(path, partitionBy=["owner", "version"])
