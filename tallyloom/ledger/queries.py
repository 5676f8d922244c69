"""Ledger jobs that run on a folder of tables with the default rule. Any output is written to new folders."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ledger import audit, master_data, matching, reports, trace
from tallyloom.ledger.backfill import build_change_set, run_backfill
from tallyloom.ledger.checks import validate_inputs
from tallyloom.ledger.store import PostingStore, backfill_store
from tallyloom.ledger.stream import PostingStreamSink
from tallyloom.ledger.suggestions import suggest_units
from tallyloom.ledger.tables import Ledger
from tallyloom.plans.staging import new_output_path
from tallyloom.sources.tables import read_table, write_table
from tallyloom.streaming.replay import drain_to_table, stream_table


def ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the schemas of the seven ledger tables and return each table's row count and ID range."""
    return Ledger.read(spark, folder, check=True).extents()


def ledger_posting_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return postings with the balance flag and match key of their debit account."""
    postings = matching.join_posting_accounts(Ledger.read(spark, folder))
    return postings.select(
        "posting_id", "company_id", "account_id", "acc_balance", "match_key"
    )


def ledger_status_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings whose external register status allows updates."""
    return read_table(spark, folder, "postings").where(matching.is_unregistered())


def ledger_eligible_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings eligible for the backfill, unmodified."""
    return matching.get_eligible_postings(Ledger.read(spark, folder))


def ledger_unit_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the property codes and values of every balance unit."""
    return matching.get_unit_properties(Ledger.read(spark, folder))


def ledger_min_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum unit ID per company, account prefix and structure code."""
    return matching.get_min_unit_ids(Ledger.read(spark, folder))


def ledger_unit_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unit for each company and account prefix, flagging ambiguous matches."""
    return matching.build_unit_lookup(Ledger.read(spark, folder))


def ledger_resolve_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each eligible posting's resolved unit, if any, and the structure it matched on."""
    resolved = matching.resolve_eligible_postings(Ledger.read(spark, folder))
    return resolved.select(
        "posting_id", "company_id", "match_key", "unit_id", "matched_by"
    )


def ledger_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the missing units, log the run and return the updated postings table."""
    return run_backfill(spark, folder, new_output_path(spark, "ledger")).postings


def ledger_backfill_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each company's eligible postings and how many of them can be backfilled."""
    return audit.summarize_backfill(Ledger.read(spark, folder))


def ledger_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append the backfill log to an audit table and return the new lines."""
    audit_lines = audit.build_audit_lines(Ledger.read(spark, folder))
    return audit.append_audit(audit_lines, new_output_path(spark, "audit")).drop(
        "run_at"
    )


def ledger_backfill_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a stored copy, stopping after half the companies and restarting, and return both runs' counts."""
    ledger = Ledger.read(spark, folder)
    path = new_output_path(spark, "ledger-store")
    PostingStore(spark, path).create(ledger)
    first_counts = backfill_store(
        PostingStore(spark, path), ledger, stop_after=ledger.companies.count() // 2
    )
    second_counts = backfill_store(PostingStore(spark, path), ledger)
    return first_counts.select(F.lit(1).alias("run_no"), "*").union(
        second_counts.select(F.lit(2), "*")
    )


def ledger_backfill_trace(
    spark: SparkSession,
    folder: str,
    first_start: datetime = datetime(2024, 1, 9, tzinfo=UTC),
    second_start: datetime = datetime(2024, 1, 10, tzinfo=UTC),
) -> DataFrame:
    """Log a partial backfill and its restart to a copy of the trace table, and return the job's full history."""
    ledger = Ledger.read(spark, folder)
    path = new_output_path(spark, "traced-store")
    store = PostingStore(spark, path)
    trace_table = trace.TraceTable(spark, path)
    store.create(ledger)
    trace_table.create(read_table(spark, folder, "trace_log"))
    backfill_store(
        store,
        ledger,
        stop_after=ledger.companies.count() // 2,
        trace=trace_table,
        started_at=first_start,
    )
    backfill_store(store, ledger, trace=trace_table, started_at=second_start)
    return trace.build_trace_report(trace_table.read()).select(
        "line_no", "rn", "date_stamp", "data1", "data2"
    )


def ledger_backfill_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a stream of postings and return the final counts per company and unit."""
    sink_factory = partial(PostingStreamSink, ledger=Ledger.read(spark, folder))
    return drain_to_table(
        stream_table(spark, folder, "postings"), sink_factory, "ledger-stream"
    )


def ledger_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write the backfill's change set without applying it (a dry run)."""
    return write_table(
        build_change_set(Ledger.read(spark, folder)), new_output_path(spark, "changes")
    )


def ledger_input_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Write validation findings for rows with orphaned foreign keys or unmatchable property values."""
    return write_table(
        validate_inputs(Ledger.read(spark, folder, check=True)),
        new_output_path(spark, "findings"),
    )


def ledger_selection_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each company's selected postings and its excluded postings by reason."""
    return reports.build_selection_funnel(Ledger.read(spark, folder))


def ledger_unmatched_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmatched postings, labelled with their business operation."""
    return audit.get_unmatched_postings(Ledger.read(spark, folder))


def ledger_unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return postings whose existing unit conflicts with the matching rule."""
    return reports.find_unit_conflicts(Ledger.read(spark, folder))


def ledger_monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unit coverage of postings before and after the backfill, by company and month."""
    return reports.compute_monthly_coverage(Ledger.read(spark, folder))


def ledger_split_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Return operations that the backfill leaves split across units or only partially filled."""
    return reports.find_split_operations(Ledger.read(spark, folder))


def ledger_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmatched account prefixes, ranked by the number of affected postings."""
    return master_data.rank_unmatched_keys(Ledger.read(spark, folder))


def ledger_near_miss_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return unit match keys at edit distance 1 from an unmatched account prefix."""
    return master_data.find_near_miss_units(Ledger.read(spark, folder))


def ledger_unit_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group units that share account prefixes, as candidates for merging."""
    return master_data.group_units_by_shared_keys(Ledger.read(spark, folder))


def ledger_unit_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest units for holdout and unmatched postings, based on historical postings."""
    return suggest_units(
        Ledger.read(spark, folder), new_output_path(spark, "unit-model")
    )


def ledger_trace_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backfill's trace log in chronological order, with its total elapsed time."""
    return trace.build_trace_report(read_table(spark, folder, "trace_log"))


def trace_company_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the elapsed time and log line count of each job's pass over a company."""
    return trace.sessionize_company_passes(read_table(spark, folder, "trace_log"))


def trace_elapsed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return step duration quantiles per traced job and month."""
    return trace.compute_elapsed_quantiles(read_table(spark, folder, "trace_log"))
