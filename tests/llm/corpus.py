"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = [
    *"row key serial content range run kept size rank position shard score statistics copies data value".split(),
    *"hits secrets lines removed start ids label weight node".split(),
    "odd.name",
    "odd `name`",
]


def random_text(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering null, empty and very long texts, duplicate rows, and null, duplicate or extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "İstanbul ß 😀\x00 ÉÈ"),
        (9005, random_text(60, "twice")),
        (9005, random_text(60, "twice")),
        (9006, random_text(40, "one id")),
        (9006, random_text(40, "two texts")),
        (None, random_text(50, "no id")),
        (None, None),
        (2**63 - 1, random_text(50, "no id")),
        (-(2**63), random_text(30_000, "long")),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return make_df(spark, f"doc_id bigint, text string{extra_schema}", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "theirs"} == set(
        overwritten_columns
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def store(df: DataFrame, data_dir: object, table_name: str) -> str:
    df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def null_last(value: object) -> tuple:
    return value is None, value


def connected_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (ID, degree, minimum ID in its component) for each row. Edges are pairs of indices into ``ids``."""
    components = [{i} for i in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in edges:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return [
        (row_id, degree, min((ids[member] for member in members), key=null_last))
        for row_id, degree, members in zip(ids, degrees, components)
    ]
