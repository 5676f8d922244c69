from tallyloom.llm import __main__ as command_line
from tests.llm.corpus import read_stored_rows
from tests.support import assert_same_rows


def test_writes_query_result_to_parquet(spark, small_data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["exact_copies", "--tables", small_data_dir, "--output", f"{tmp_path}/copies"]
    )
    output_df = spark.read.parquet(f"{tmp_path}/copies").select("doc_id")
    assert_same_rows(output_df, read_stored_rows(small_data_dir, "documents", "doc_id"))
