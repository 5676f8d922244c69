"""Input table schemas, and readers that apply them to ``<folder>/<name>.parquet`` or a database table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.plans.branches import run_concurrently

ERROR_TYPE = "struct<code: int, fatal: boolean, name: string, retriable: boolean, str: string, txn_requires_abort: boolean>"

SCHEMAS = {
    "companies": "company_id bigint, company_name string",
    "doc_props": "prop_id bigint, code string",
    "accounts": "account_id bigint, acc_number string, acc_balance int",
    "balance_units": "unit_id bigint, company_id bigint",
    "prop_values": """
        value_id bigint, unit_id bigint, prop_id bigint, company_id bigint, unitcode string, str_value string""",
    "operations": "operation_id bigint, operation_pref string, operation_numb string, operation_date date",
    "postings": """
        posting_id bigint, operation_id bigint, company_id bigint, account_id bigint, op_date date,
        unit_debit bigint, unit_credit bigint, ext_status int""",
    "trace_log": """
        rn bigint, date_stamp date, time_stamp bigint, job_tag string, data1 string, data2 string,
        elapsed_time bigint""",
    "payload_files": "file_path string, modified_at timestamp, file_bytes binary",
    "topic_messages": f"""
        poll_id bigint, received_at timestamp, topic string, msg_partition int, msg_offset bigint,
        msg_key binary, msg_value binary, headers array<struct<hdr_key: string, hdr_value: binary>>,
        msg_time timestamp, time_type int, latency double, msg_error {ERROR_TYPE}""",
    "captures": """
        capture_id bigint, run_id string, shop string, kind string, url string, final_url string, attempt int,
        status int, captured_at timestamp, is_start boolean, categories array<string>, page_limit int,
        html string""",
    "product_records": """
        record_id bigint, shop string, run_at timestamp, layout string, url string, list_title string,
        sku string, product_name string, list_price string, price string, price_old string,
        breadcrumbs array<string>, attrs array<struct<attr_key: string, attr_value: string>>""",
    "pages": "page_id bigint, url string, html string",
}
SCHEMAS |= {
    "measured_records": SCHEMAS["product_records"],
    "redesign_captures": SCHEMAS["captures"],
}

# JDBC source types accepted for columns declared as integer, string or date.
_COMPATIBLE_JDBC_TYPES = {
    **dict.fromkeys(
        ["integer", "long"], {"byte", "short", "integer", "long", "decimal"}
    ),
    "string": {"string", "char", "varchar"},
    "date": {"date", "timestamp", "timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a stored table is missing a declared column or a column has the wrong type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def validate_table_schemas(spark: SparkSession, folder: str, *names: str) -> None:
    """Raise a ``SchemaError`` listing every missing or mistyped column of the given tables.

    Spark reads a missing column as nulls, so jobs call this before they write anything.
    """
    tables = run_concurrently(
        spark,
        *(partial(spark.read.parquet, f"{folder}/{name}.parquet") for name in names),
    )
    errors = []
    for name, table in zip(names, tables):
        actual_types = dict(table.dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(f"{name}.{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError("; ".join(errors))


def read_database_table(
    spark: SparkSession, url: str, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table or view over JDBC in parallel, range-partitioned on its first column, which is its numeric key.

    ``options`` are passed to Spark's JDBC source; ``numPartitions`` limits the number of connections. A missing
    or mistyped column raises a ``SchemaError`` before any row is read.
    """
    fields = StructType.fromDDL(SCHEMAS[name]).fields
    key_col = fields[0].name

    def read_jdbc(**read_options: object) -> DataFrame:
        return spark.read.load(
            format="jdbc",
            url=url,
            **{"numPartitions": 32, "fetchsize": 10_000, **options},
            **read_options,
        )

    actual_types = {
        field.name.lower(): field.dataType.typeName()
        for field in read_jdbc(query=f"SELECT * FROM {name}").schema
    }
    errors = []
    for field in fields:
        expected = field.dataType.typeName()
        actual = actual_types.get(field.name, "missing")
        if actual not in _COMPATIBLE_JDBC_TYPES.get(expected, {expected}):
            errors.append(f"{name}.{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError("; ".join(errors))
    min_key, max_key = read_jdbc(
        query=f"SELECT MIN({key_col}) AS low_key, MAX({key_col}) AS high_key FROM {name}"
    ).first()
    df = read_jdbc(
        dbtable=name,
        partitionColumn=key_col,
        lowerBound=int(min_key or 0),
        upperBound=int(max_key or 0),
    )
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in fields)
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
