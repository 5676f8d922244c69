import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyloom.sources.tables import SchemaError, validate_table_schemas, write_table


def test_schema_error_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"account_id": ["1"], "acc_number": ["x"], "extra": [1]}),
        tmp_path / "accounts.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="account_id is string, expected bigint; accounts.acc_balance is missing",
    ):
        validate_table_schemas(spark, str(tmp_path), "accounts")


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    stored_df = write_table(spark.range(2), f"{tmp_path}/table")
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), f"{tmp_path}/table")
    assert stored_df.count() == 2
