from bisect import bisect_right
from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted


def assert_balanced_and_contiguous(assigned, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted(assigned, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    loads = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(loads) - min(loads) <= 1


def test_query_produces_forty_balanced_shards(spark, data_dir):
    result = queries.ring_shards(spark, data_dir)
    assert_balanced_and_contiguous(result, 40)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, crc32(text), "rows", None) for doc_id, text in texts
    ]
    assert_same_rows(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )


def test_rows_skip_only_full_shards_on_hash_ring(spark):
    positions, owners = zip(*build_hash_ring(10, 4))
    assigned = assign_shards(
        spark.range(3000), 10, key="id", virtual_nodes=4, slack=0.25
    )
    rows = assigned.select(F.xxhash64("id"), "shard", "home_shard").collect()
    loads = Counter(shard for _, shard, _ in rows)
    assert max(loads.values()) == 375 and any(
        shard != home_shard for _, shard, home_shard in rows
    )
    for position, shard, home_shard in rows:
        ring_index = bisect_right(positions, position)
        probe_order = owners[ring_index:] + owners[:ring_index]
        assert probe_order[0] == home_shard
        assert all(
            loads[skipped] == 375 for skipped in probe_order[: probe_order.index(shard)]
        )


def test_adding_a_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    df = spark.range(20_000)
    before, repartitioned, after = (
        collect_sorted(assign_shards(keys_df, num_shards, key="id"), "id", "shard")
        for keys_df, num_shards in [(df, 40), (df.repartition(3), 40), (df, 41)]
    )
    assert before == repartitioned
    assert sum(old != new for old, new in zip(before, after)) < 0.1 * len(before)


def test_edge_case_rows_and_hot_key_are_distributed_evenly(large_spark):
    rows = edge_case_documents() + [(7, "again")] * 50 + [(None, None)] * 20
    assigned = assign_shards(with_conflicting_columns(documents(large_spark, rows)), 7)
    assert_balanced_and_contiguous(assigned, 7)
    assert_same_rows(assigned.select("doc_id", "text"), rows)
    assert_conflicting_columns_preserved(assigned, "shard")


def test_written_shards_round_trip(spark, tmp_path):
    assigned = assign_shards(documents(spark, edge_case_documents()), 20)
    write_shards(assigned, str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")), *assigned.columns
    ) == collect_sorted(assigned)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
