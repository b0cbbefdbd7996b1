"""Change log aggregation. Results are unaffected by duplicate rows or arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_divide,
    utc_date,
)
from citeweave.operators.joins import union_all
from citeweave.operators.ordering import with_running_aggregates
from citeweave.runtime import materialize

CHANGE_ORDER = ("changed_at", "change_id")
LATE_AFTER_HOURS = 48
# Time bucket width for running aggregates, so even a single paper's changes for one day are split across tasks.
MICROS_PER_BUCKET = 1_000_000


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest row per key by ``order``, using partial aggregation before the shuffle.

    Nulls sort first, so any change supersedes an initial row.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_values = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    return rows.groupBy(*keys).agg(latest_values).select(*keys, "_last.*")


def summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def as_initial_changes(rows: DataFrame, op: str) -> DataFrame:
    """Convert initial rows to change records that sort before all other changes."""
    return rows.withColumns(
        {
            "op": F.lit(op),
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
        }
    )


def daily_citation_counts(changes: DataFrame) -> DataFrame:
    """Count ``adds``, ``removes`` and ``late_changes`` per UTC ``change_day`` and ``dst``.

    ``changes`` must already be deduplicated.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return changes.groupBy(utc_date("changed_at").alias("change_day"), "dst").agg(
        F.count_if(F.col("op") == "add").alias("adds"),
        F.count_if(F.col("op") == "remove").alias("removes"),
        F.count_if(delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias(
            "late_changes"
        ),
    )


def arrival_events(paper_changes: DataFrame, citation_changes: DataFrame) -> DataFrame:
    """Union batch or streaming upserts and added citations into ``paper_id, day, moment, change_id, dst``.

    ``change_id`` is set for upserts and ``dst`` for citations. Each citation is emitted for its own day and
    the previous day, so all citations within 24 hours after an upsert share its ``paper_id, day`` key.
    """
    event_micros = F.unix_micros("changed_at")
    day = floor_divide(event_micros, MICROS_PER_DAY)
    upserts = paper_changes.filter("op = 'upsert'").select(
        "paper_id", day.alias("day"), event_micros.alias("moment"), "change_id"
    )
    citations = citation_changes.filter(
        "op = 'add' AND src IS NOT NULL AND dst IS NOT NULL"
    ).select(
        F.col("src").alias("paper_id"),
        F.explode(F.array(day - 1, day)).alias("day"),
        event_micros.alias("moment"),
        "dst",
    )
    return union_all([upserts, citations])


def references_after_upserts(events: DataFrame) -> DataFrame:
    """Count the distinct papers cited within 24 hours after each upsert and find the first citation time.

    ``events`` comes from :func:`arrival_events`. To avoid joining upserts to citations, a single
    reverse-chronological sweep per paper and day tracks the number of open :func:`_citation_intervals`
    and the earliest citation time seen so far.
    """
    group_keys = ["paper_id", "day"]
    interval_deltas = _citation_intervals(events).selectExpr(
        *group_keys, "stack(2, closes, 1, opens - 1, -1) AS (moment, cited)"
    )
    changes = events.selectExpr(
        *group_keys,
        "moment",
        "change_id",
        "if(dst IS NULL, NULL, moment) AS citation_at",
    )
    sweep_events = materialize(
        union_all([interval_deltas, changes])
        .groupBy(*group_keys, "moment", "change_id")
        .agg(F.sum("cited").alias("cited"), F.min("citation_at").alias("citation_at"))
    )
    running_aggregates = with_running_aggregates(
        sweep_events,
        {"cited": F.sum, "citation_at": F.min},
        order=[F.desc("moment"), F.asc_nulls_first("change_id")],
        slab=-floor_divide(F.col("moment"), MICROS_PER_BUCKET),
        by=group_keys,
    )
    return running_aggregates.filter("change_id IS NOT NULL").selectExpr(
        "change_id",
        "paper_id",
        "coalesce(cited_so_far, 0) AS reference_count",
        "if(cited_so_far > 0, timestamp_micros(citation_at_so_far), NULL) AS first_reference_at",
    )


def _citation_intervals(events: DataFrame) -> DataFrame:
    """Return the time intervals (``opens`` to ``closes``) in which an upsert would count a cited paper.

    Each paper, day and cited paper has at most two disjoint intervals: from the start of the day to that
    day's last citation, and from 24 hours before the next day's first citation to the end of the day.
    """
    day_start = F.col("day") * MICROS_PER_DAY
    event_micros = F.col("moment")
    day_end = day_start + MICROS_PER_DAY - 1
    citation_bounds = (
        events.filter("dst IS NOT NULL")
        .groupBy("paper_id", "day", "dst")
        .agg(
            F.max(F.when(event_micros <= day_end, event_micros)).alias("last_today"),
            F.min(F.when(event_micros > day_end, event_micros)).alias("first_tomorrow"),
        )
    )
    early_interval = (day_start, F.col("last_today"))
    late_interval = (
        F.greatest(F.col("first_tomorrow") - MICROS_PER_DAY, F.col("last_today") + 1),
        F.when(F.col("first_tomorrow").isNotNull(), day_end),
    )
    intervals = citation_bounds.select(
        "paper_id",
        "day",
        F.stack(F.lit(2), *early_interval, *late_interval).alias("opens", "closes"),
    )
    return intervals.filter("opens <= closes")
