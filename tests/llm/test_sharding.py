import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriesflow.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_manifest,
    shard_for_key,
    write_shards,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)


def reference_shard_for_key(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_jump_hash_matches_scalar_reference(keys, num_shards):
    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == [
        reference_shard_for_key(key, num_shards) for key in keys
    ]


def test_adding_shard_moves_minimal_keys_and_stays_balanced(spark):
    shards = (
        spark.range(34_000)
        .select(
            shard_for_key("id", 16).alias("old"), shard_for_key("id", 17).alias("new")
        )
        .toPandas()
    )
    assert set(shards.new[shards.old != shards.new]) == {16}
    assert list(shards.new.value_counts()) == pytest.approx([2000] * 17, rel=0.1)


def test_manifest_handles_edge_case_rows(spark):
    rows = (
        [(n, "é" * n) for n in range(200)]
        + [(7, "hot")] * 100
        + [(None, "a"), (-1, None), (300, "x" * 2_000_000)]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    manifest = collect_sorted(shard_manifest(docs, 3))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    assert [row[:3] for row in manifest] == expected
    assert {(row[0], row[3]) for row in manifest} == set(
        collect_sorted(assign_shards(docs, 3).select("doc_id", "shard"))
    )
    for shard in range(3):
        slots, ids = zip(
            *sorted((row[4], row[0]) for row in manifest if row[3] == shard)
        )
        assert slots == tuple(range(len(slots)))
        assert list(ids) == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert collect_sorted(shard_manifest(docs.repartition(5), 3)) == manifest


def test_written_shards_round_trip(spark, tmp_path):
    docs = documents(spark, [(n, f"text {n}") for n in range(60)])
    write_shards(docs, str(tmp_path / "shards"), 4)
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted(assign_shards(docs, 4))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shard_manifest(documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)
