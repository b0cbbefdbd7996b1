"""Tests for joining upserts to subsequent citations, covering window boundaries and a skewed join key."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import functions as F

from citeweave.operators.changes import arrival_events, references_after_upserts
from citeweave.plans import updates, updates_sql
from tests.helpers import assert_matches_sql, make_timestamp, write_catalog


def test_window_boundaries_have_microsecond_precision(spark, tmp_path):
    rng = random.Random(3)
    boundary_timestamps = [
        make_timestamp(start + offset) + timedelta(microseconds=delta_us)
        for start in (0, -24 * 20_000)
        for offset in range(0, 49, 12)
        for delta_us in (-1, 0, 1)
    ]
    paper_ids = [str(i) for i in range(12)]
    upserts = [
        (ts, ts, "upsert", paper_id)
        for paper_id in paper_ids
        for ts in boundary_timestamps
    ]
    adds = [
        (ts, ts, "add", rng.choice(paper_ids), rng.choice("abc"))
        for ts in rng.choices(boundary_timestamps, k=120)
    ]
    catalog_dir = write_catalog(
        tmp_path,
        paper_changes=[(change_id, *row) for change_id, row in enumerate(upserts)],
        citation_changes=[(change_id, *row) for change_id, row in enumerate(adds)],
    )
    assert_matches_sql(
        updates.stream_reference_arrivals(spark, catalog_dir),
        updates_sql.ARRIVING_CITATIONS,
        catalog_dir,
    )


def test_hot_key_does_not_cause_join_explosion(spark):
    """A naive join of each upsert to every later citation would produce five billion rows."""
    num_changes = 100_000
    changes_df = spark.range(num_changes).selectExpr(
        "id AS change_id", "timestamp_millis(id * 100) AS changed_at"
    )
    upserts_df = changes_df.selectExpr("*", "'upsert' AS op", "'hot' AS paper_id")
    adds_df = changes_df.selectExpr(
        "*", "'add' AS op", "'hot' AS src", "string(change_id) AS dst"
    )
    counts_df = references_after_upserts(arrival_events(upserts_df, adds_df))
    assert (
        counts_df.filter(
            F.col("reference_count") == num_changes - F.col("change_id")
        ).count()
        == num_changes
    )
