import shutil

import pyarrow.parquet as pq
import pytest

from tallyloom import cli
from tallyloom.ledger.sql import FILLED_POSTINGS
from tallyloom.registry import named_queries
from tallyloom.sources.tables import SchemaError
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture
def run(spark, monkeypatch, capsys, small_data_dir, tmp_path):
    """Return a function that runs a CLI command in the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command):
        cli.main(
            [arg.format(data=small_data_dir, tmp=tmp_path) for arg in command.split()]
        )
        return capsys.readouterr().out

    return run_command


def test_all_queries_are_listed_and_documented(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        named_queries()
    )
    assert all(query.__doc__ for query in named_queries().values())


def test_change_set_is_written_and_applied(spark, run, small_data_dir, tmp_path):
    run("query ledger_change_set --tables {data} --output {tmp}/changes")
    run("apply-changes --tables {data} --changes {tmp}/changes --output {tmp}/applied")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/applied/postings.parquet"),
        FILLED_POSTINGS,
        small_data_dir,
    )


def test_backfill_accepts_companies_and_cutoff_options(spark, run, tmp_path):
    assert "not_found" in run(
        "backfill --tables {data} --output {tmp} --cutoff 2023-06-01 --companies 1001"
    )
    audit_df = spark.read.parquet(f"{tmp_path}/audit_log")
    assert collect_sorted(
        audit_df.where("data2 LIKE '% с 01.06.2023: %'"), "data1"
    ) == [("nCOMPANY=1001",)]


def test_backfill_fails_before_writing_if_column_is_missing(
    run, small_data_dir, tmp_path
):
    postings_path = (
        shutil.copytree(
            small_data_dir, tmp_path / "broken", copy_function=shutil.copyfile
        )
        / "postings.parquet"
    )
    pq.write_table(
        pq.read_table(postings_path).drop_columns("ext_status"), postings_path
    )
    with pytest.raises(SchemaError, match="postings.ext_status is missing"):
        run("backfill --tables {tmp}/broken --output {tmp}/out")
    assert not (tmp_path / "out").exists()


def test_publish_sends_directory_files_to_sink(spark, run, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/_ticket.xml").write_bytes(b"<t/>")
    assert "sent" in run(
        "publish --files {tmp}/files --sink {tmp}/sink --topic t --report {tmp}/report"
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/sink"), "topic", "value") == [
        ("t", b"<t/>")
    ]


def test_topic_is_archived_and_replayed(run, tmp_path):
    run(
        "archive-messages --tables {data} --topics desk.gateway.pulse --output {tmp}/a --checkpoint {tmp}/c"
    )
    assert "lossless" in run("replay --envelopes {tmp}/a/envelopes --output {tmp}/r")
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("r/records/topic=*")
    ] == ["topic=desk.gateway.pulse"]


@pytest.mark.parametrize(
    ("table", "column"), [("progress", "next_offset"), ("current-catalog", "listed")]
)
def test_maintain_prints_resulting_table(run, table, column):
    assert column in run(
        f"maintain {table} --tables {{data}} --output {{tmp}}/t --checkpoint {{tmp}}/c"
    )
