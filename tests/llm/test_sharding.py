import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col

from loadbay.llm import queries, queries_sql
from loadbay.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.corpus import (
    assert_matches_sql,
    edge_case_rows,
    row_multiset,
    sample_rows,
    very_long_text,
)


def reference_jump_hash(key, n_shards):
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assigned):
    slots_by_shard = defaultdict(list)
    for shard, slot in row_multiset(assigned, "shard", "slot").elements():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1] + [
        rng.randrange(-(2**63), 2**63) for _ in range(300)
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    for key, *shards in keys_df.select(
        "key", *(jump_hash(col("key"), n_shards) for n_shards in shard_counts)
    ).collect():
        assert shards == [
            reference_jump_hash(key, n_shards) for n_shards in shard_counts
        ]
    with pytest.raises(ValueError):
        jump_hash(col("key"), 0)


def test_adding_shard_moves_proportional_share_of_rows_to_new_shard_only(spark):
    moved = row_multiset(
        find_rows_to_reshard(spark.range(9000), 8, 9, "id"), "new_shard"
    )
    assert list(moved) == [(8,)] and moved.total() == pytest.approx(1000, rel=0.1)


def test_edge_case_rows(awkward_docs, no_broadcasts):
    assigned = assign_shards(awkward_docs, 3, order_by=["text"])
    assert_contiguous_slots(assigned)
    assert row_multiset(assigned, "doc_id", "text", "cell") == Counter(
        (*row, "mine") for row in edge_case_rows()
    )
    assert len(row_multiset(assigned, "doc_id", "shard")) == len(
        {doc_id for doc_id, _ in edge_case_rows()}
    )
    reassigned = assign_shards(awkward_docs.repartition(3), 3, order_by=["text"])
    assert row_multiset(reassigned, "doc_id", "text", "slot") == row_multiset(
        assigned, "doc_id", "text", "slot"
    )


def test_very_long_text_is_not_truncated(documents):
    assert (
        assign_shards(documents([(1, very_long_text())]), 8, order_by=["text"])
        .first()
        .text
        == very_long_text()
    )


def test_empty_table(documents):
    assert assign_shards(documents([]), 8).count() == 0


def test_written_shards_match_assignment(spark, tmp_path):
    write_shards(spark.range(100), str(tmp_path / "shards"), 4, "id")
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "id", "shard"
    ) == row_multiset(assign_shards(spark.range(100), 4, "id"), "id", "shard")


def test_query_matches_sql_and_assigns_valid_shards(spark, sample_dir):
    result = queries.document_shards(spark, sample_dir)
    assert_contiguous_slots(result)
    assert_matches_sql(result, queries_sql.DOCUMENT_SIZES, sample_dir)
    shard_pairs = row_multiset(result, "shard", "grown_shard")
    assert {shard for shard, _ in shard_pairs} == set(range(8))
    assert all(new_shard in (shard, 8) for shard, new_shard in shard_pairs)


def test_query_matches_reference_shard_assignment(spark, sample_dir):
    def spark_hash(data):
        return int.from_bytes(xxhash.xxh64_digest(data, 42), signed=True)

    shard_sizes, expected = Counter(), Counter()
    for doc_id, text in sorted(
        sample_rows(sample_dir), key=lambda row: spark_hash(struct.pack("<q", row[0]))
    ):
        shard, new_shard = (
            reference_jump_hash(spark_hash(str(doc_id).encode()), n_shards)
            for n_shards in (8, 9)
        )
        expected[
            doc_id, zlib.crc32(text.encode()), shard, shard_sizes[shard], new_shard
        ] += 1
        shard_sizes[shard] += 1
    columns = ("doc_id", "text_crc32", "shard", "slot", "grown_shard")
    assert (
        row_multiset(queries.document_shards(spark, sample_dir), *columns) == expected
    )
