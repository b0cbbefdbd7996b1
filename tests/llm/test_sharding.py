"""Tests for shard load balancing, group colocation and contiguous slot numbering."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq

from citeweave.llm.queries import balanced_shards
from citeweave.llm.sharding import assign_shards, pack_vectors, write_shards
from tests.llm.corpora import to_multiset, make_df, generate_text, read_rows, words_of


def compute_load_imbalance(loads):
    return (loads / loads.mean() - 1).abs().max()


def test_assigns_one_slot_per_row_and_colocates_duplicates(spark, corpus):
    assignments = balanced_shards(spark, corpus).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in read_rows(corpus)]
    assert to_multiset(row[:3] for row in assignments) == to_multiset(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    for shard in {row.shard for row in assignments}:
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert 0 <= shard < 24 and slots == list(range(len(slots)))
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )


def test_pack_vectors_uses_remaining_capacity_per_dimension():
    vectors = np.array([[0.9, 0.1], [0.1, 0.8], [0.3, 0.0], [0.0, 0.2]])
    assert pack_vectors(vectors, np.ones((2, 2)), (1, 1)).tolist() == [0, 1, 1, 0]


def test_balances_bytes_tokens_and_rows_regardless_of_partitioning(spark):
    templates = ["a " * 200, "x" * 900, "tiny", generate_text(0, 40)]
    docs_df = make_df(
        spark,
        [
            (doc_id, f"{doc_id} {templates[doc_id % 4] * (1 + doc_id % 7)}")
            for doc_id in range(8000)
        ],
    )
    assignments = (
        assign_shards(docs_df, 5, lane_rows=2000)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    by_shard = assignments.assign(
        tokens=assignments.text.map(words_of).map(len), rows=1
    ).groupby("shard")
    assert len(by_shard) == 5
    assert all(
        compute_load_imbalance(by_shard[dimension].sum()) < 0.03
        for dimension in ("size", "tokens", "rows")
    )
    repartitioned_assignments = (
        assign_shards(docs_df.repartition(3), 5, lane_rows=2000)
        .orderBy("doc_id")
        .toPandas()
    )
    assert repartitioned_assignments.shard.equals(assignments.shard)


def test_balances_bytes_when_one_third_of_rows_are_duplicates(spark):
    for duplicate_text in (generate_text(1, 30), None):
        docs_df = make_df(
            spark,
            [
                (doc_id, generate_text(doc_id, 30) if doc_id % 3 else duplicate_text)
                for doc_id in range(6000)
            ],
        )
        sizes = assign_shards(docs_df, 8).toPandas().groupby("shard")["size"].sum()
        assert len(sizes) == 8 and compute_load_imbalance(sizes) < 0.1


def test_uses_custom_group_and_token_columns_and_writes_in_slot_order(spark, tmp_path):
    docs_df = make_df(
        spark,
        [
            (doc_id or None, f"text {doc_id}", f"site{doc_id % 9}")
            for doc_id in range(90)
        ],
    )
    write_shards(
        assign_shards(docs_df, 3, group_column="source", token_column="doc_id"),
        str(tmp_path / "out"),
    )
    shards = [
        pq.read_table(shard_dir) for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert [shard["slot"].to_pylist() for shard in shards] == [list(range(30))] * 3
    assert [len(shard["source"].unique()) for shard in shards] == [3] * 3
