"""Test that k-d tree sharding balances shard sizes, groups similar rows and loses no data."""

import zlib
from collections import defaultdict
from random import Random

from slotcast.llm.sharding import plan_shards, write_shards
from tests.compare import rows
from tests.llm.samples import documents, make_edge_case_rows, sort_rows


def group_by_shard(manifest, column):
    groups = defaultdict(list)
    for shard, value in rows(manifest, "shard", column):
        groups[shard].append(value)
    return groups


def test_shards_meet_target_size_with_skewed_keys(spark):
    rng = Random(1)
    input_rows = [
        (
            (
                doc_id,
                "é" * rng.randint(0, 30),
                rng.choice(["a", "b", None]),
                str(doc_id % 11),
            )
            if doc_id % 3
            else (doc_id, "same", "a", "hot")
        )
        for doc_id in range(3000)
    ]
    total_bytes = sum(len(text.encode()) + 1 for _, text, *_ in input_rows)
    manifest = plan_shards(
        documents(spark, input_rows), target_bytes=total_bytes // 5 + 1
    ).toArrow()
    sizes_by_shard = group_by_shard(manifest, "size")
    assert list(sizes_by_shard) == [0, 1, 2, 3, 4]
    assert all(
        abs(sum(sizes) - total_bytes / 5) <= 61 for sizes in sizes_by_shard.values()
    )
    assert all(
        slots == list(range(len(slots)))
        for slots in group_by_shard(manifest, "slot").values()
    )


def test_splits_on_widest_dimension(spark):
    input_rows = [
        (doc_id, "text", str(doc_id % 2), str(doc_id // 2 % 2)) for doc_id in range(200)
    ]
    ids_by_shard = group_by_shard(
        plan_shards(documents(spark, input_rows), shards=4), "doc_id"
    )
    assert sorted(ids_by_shard.values()) == [
        list(range(first_id, 200, 4)) for first_id in range(4)
    ]


def test_manifest_and_shards_include_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    manifest_df = plan_shards(docs_df, ["n_chars"], shards=2)
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(rows(manifest_df, "doc_id", "size", "text_crc32")) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("document.*")
    assert sort_rows(rows(written_df, "doc_id", "text")) == sort_rows(
        make_edge_case_rows()
    )
