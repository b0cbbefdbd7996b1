"""Test that stored tables, incremental jobs and streams give the same results after reruns, crashes and restarts."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from citeweave.cli import STREAMS
from citeweave.jobs import ingest
from citeweave.jobs.classify import train_model
from citeweave.jobs.maintenance import LinkStore, PaperStore, WeightStore
from citeweave.jvm import Folder
from citeweave.operators.changes import summed
from citeweave.operators.comparison import PaperProfiles
from citeweave.operators.discovery import TitleRule
from citeweave.operators.tfidf import TEXT_FIELDS, TermHasher, TextWeights
from citeweave.operators.titles import title_sets
from citeweave.plans import delivery_sql, updates, updates_sql
from citeweave.sources.catalog import Catalog
from citeweave.sources.stored import KeyedTable
from citeweave.sources.text_files import restore_source_files
from citeweave.streaming.candidates import CandidateScores
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    settings,
    write_catalog,
    write_table,
)

NUM_BATCHES = 3


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@pytest.fixture
def stop_at(monkeypatch):
    """Crash the job just before or after it writes a commit marker whose path contains the given substring."""

    @contextmanager
    def inject_crash(path_substring, after=False):
        original_touch = Folder.touch

        def touch_or_crash(folder, name):
            should_crash = path_substring in f"{folder.path}/{name}"
            if after or not should_crash:
                original_touch(folder, name)
            if should_crash:
                raise SimulatedCrash("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="on purpose"
        ):
            patch.setattr(Folder, "touch", touch_or_crash)
            yield

    return inject_crash


def test_keyed_table_compacts_increments_and_retains_old_versions(
    spark, tmp_path, stop_at
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            "key bigint, n bigint",
            ["key"],
            summed,
            max_increments=3,
        )

    def make_batch(num_rows):
        return spark.range(num_rows).selectExpr("id AS key", "1L AS n")

    assert open_table().read().collect() == []
    for num_rows in (1, 2, 2, 3, 1, 4):
        open_table().merge(make_batch(num_rows), f"batch-{num_rows}")
    with stop_at("batch-5"):
        open_table().merge(make_batch(5), "batch-5")
    assert [commit.kind for commit in open_table().commits] == ["increment"] * 3 + [
        "snapshot",
        "increment",
    ]
    assert dict(open_table().read().collect()) == {0: 4, 1: 3, 2: 2, 3: 1}
    assert dict(open_table().read(version=2).collect()) == {0: 2, 1: 1}
    with pytest.raises(ValueError, match="label"):
        open_table().merge(make_batch(1), "../elsewhere")


def test_ingest_resumes_without_duplicating_rows(
    spark, awkward_catalog, tmp_path, stop_at
):
    files = restore_source_files(Catalog(spark, awkward_catalog))
    store_dir = str(tmp_path)
    with stop_at("train_pairs"):
        ingest.ingest_delivery(spark, files, store_dir)
    assert ingest.open_tables(spark, store_dir)["train_pairs"].read().count() == 0
    for _ in range(2):
        assert_matches_sql(
            ingest.ingest_delivery(spark, files, store_dir),
            delivery_sql.LINE_OUTCOMES,
            awkward_catalog,
        )
    stored_dfs = {
        name: table.read()
        for name, table in ingest.open_tables(spark, store_dir).items()
    }
    assert sum(df.count() for df in stored_dfs.values()) == sum(
        len(generate_edge_case_tables()[name]) for name in ingest.TARGET_TABLES
    )
    assert stored_dfs["papers"].filter("paper_id = '87'").collect() == [
        ("87", 1999, "gauge", None, "J1", None)
    ]


def test_out_of_order_changes_match_full_recompute(
    spark, awkward_catalog, tmp_path, stop_at
):
    tables = Catalog(spark, awkward_catalog)
    hasher = TermHasher(tables.stop_words)

    def apply_changes(changes):
        paper_store = PaperStore(spark, str(tmp_path / "papers"))
        weight_store = WeightStore(
            paper_store, str(tmp_path / "idf"), hasher, TEXT_FIELDS
        )
        link_store = LinkStore(paper_store, str(tmp_path))
        paper_store.load(tables.papers)
        return (
            paper_store,
            paper_store.merge(changes),
            weight_store.refresh(),
            link_store,
            link_store.refresh(),
        )

    apply_changes(tables.paper_changes.filter("change_id % 2 = 1"))
    for commit_dir in ("papers/_commits", "links/_commits"):
        with stop_at(commit_dir):
            apply_changes(tables.paper_changes.filter("change_id % 2 = 0"))
    apply_changes(tables.paper_changes.filter("change_id % 2 = 0"))
    paper_store, merged_count, weights, link_store, link_changes = apply_changes(
        tables.paper_changes
    )

    assert merged_count == link_changes.count() == 0
    assert_matches_sql(paper_store.papers(), updates_sql.MERGED_PAPERS, awkward_catalog)
    assert_same_rows(
        weights.to_frame(spark),
        TextWeights.fit(paper_store.papers(), hasher).to_frame(spark),
    )
    assert_same_rows(
        link_store.links(),
        TitleRule()
        .links(title_sets(paper_store.papers()))
        .select("src", "dst")
        .distinct(),
    )
    with pytest.raises(ValueError, match="other stop words"):
        WeightStore(
            paper_store, str(tmp_path / "idf"), TermHasher(), TEXT_FIELDS
        ).refresh()


def test_link_between_unchanged_papers_is_removed_when_bucket_occurs_in_all_titles(
    spark, tmp_path
):
    papers = [
        ("1", 2000, "note gauge"),
        ("2", 2001, "note string"),
        ("3", 2001, "other"),
    ]
    catalog_dir = write_catalog(
        tmp_path,
        papers=papers,
        paper_changes=[(1, make_timestamp(0), make_timestamp(0), "delete", "3")],
    )
    assert updates.refresh_discovered_links(spark, catalog_dir).collect() == [
        ("2", "1", "removed")
    ]


def write_input_batch(input_dir: Path, batch_index: int) -> None:
    """Write one batch of each streamed table. Duplicates and related rows are spread across batches."""
    for table in ("papers", "test_pairs", "paper_changes", "citation_changes"):
        write_table(
            input_dir / f"{table}.parquet" / f"{batch_index}.parquet",
            table,
            generate_edge_case_tables()[table][batch_index::NUM_BATCHES],
        )


EXPECTED_RESULT_SQL = {
    "word-statistics": updates_sql.WORD_STATISTICS,
    "title-matches": updates_sql.TITLE_MATCHES,
    "reference-arrivals": updates_sql.ARRIVING_CITATIONS,
    "citation-network": updates_sql.CURRENT_NETWORK,
    "daily-citations": updates_sql.DAILY_CITATIONS,
    "discovery-recall": updates_sql.DAILY_RECALL,
}


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, awkward_catalog, tmp_path, stop_at, stream
):
    job_cls, streaming_tables, static_tables = STREAMS[stream]
    input_catalog = Catalog(spark, str(tmp_path / "inbox"))
    tables = Catalog(spark, awkward_catalog)

    def run_stream():
        job = job_cls(spark, str(tmp_path / "job"))
        streams = [
            input_catalog.stream(name, files_per_batch=1) for name in streaming_tables
        ]
        job.start(
            *streams, *(getattr(tables, name) for name in static_tables)
        ).awaitTermination()
        return job

    write_input_batch(tmp_path / "inbox", 0)
    write_input_batch(tmp_path / "inbox", 1)
    with stop_at("batch-0", after=True):
        run_stream()
    with stop_at("batch-1"):
        run_stream()
    write_input_batch(tmp_path / "inbox", 2)
    assert_matches_sql(
        run_stream().read(), EXPECTED_RESULT_SQL[stream], awkward_catalog
    )


def test_streaming_scores_match_batch_scores_after_crashes(
    spark, awkward_catalog, tmp_path, stop_at
):
    input_catalog = Catalog(spark, str(tmp_path / "inbox"))
    tables = Catalog(spark, awkward_catalog)
    profiles = PaperProfiles.fit(tables.papers, tables.stop_words)
    model = train_model(profiles, tables.train_pairs, str(tmp_path / "model"))

    def run_stream():
        job = CandidateScores(spark, str(tmp_path / "job"))
        job.start(
            input_catalog.stream("test_pairs", files_per_batch=1), profiles, model
        ).awaitTermination()
        return job.read()

    for batch_index in range(NUM_BATCHES):
        write_input_batch(tmp_path / "inbox", batch_index)
    with stop_at("batch-0", after=True):
        run_stream()
    with stop_at("batch-1"):
        run_stream()
    scores = run_stream()
    assert_same_rows(scores.select("src", "dst"), tables.test_pairs)
    assert_same_rows(
        scores.filter("status = 'scored'").drop("status"),
        model.predict(tables.test_pairs, profiles),
    )
    assert {row[2:] for row in scores.filter("status <> 'scored'").collect()} == {
        ("unknown_paper", *[None] * 6)
    }


def test_streaming_scoring_balances_hot_key_across_tasks(
    spark, small_catalog, tmp_path
):
    tables = Catalog(spark, small_catalog)
    profiles = PaperProfiles.fit(tables.papers, tables.stop_words)
    model = train_model(profiles, tables.train_pairs, str(tmp_path / "model"))
    ids = [row.paper_id for row in tables.papers.collect()]
    pairs = [(src, dst) for src in ids for dst in ids[:100] + ids[:1] * 100]
    write_table(tmp_path / "test_pairs.parquet", "test_pairs", pairs)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        stream = Catalog(spark, str(tmp_path)).stream("test_pairs")
        CandidateScores(spark, str(tmp_path / "job")).start(
            stream, profiles, model
        ).awaitTermination()
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "job" / "scores").rglob("part-*.parquet")
    ]
    assert (
        sum(rows_per_file) == 200 * len(ids)
        and max(rows_per_file) < sum(rows_per_file) / 3
    )


def test_query_resumes_from_persistent_store_with_rocksdb_state(
    spark, awkward_catalog, tmp_path
):
    for batch_index in range(NUM_BATCHES):
        write_input_batch(tmp_path / "inbox", batch_index)
        daily_citations = updates.stream_daily_citations(
            spark, str(tmp_path / "inbox"), str(tmp_path / "store")
        )
    assert_matches_sql(daily_citations, updates_sql.DAILY_CITATIONS, awkward_catalog)
    assert (
        "RocksDB"
        in (
            tmp_path
            / "store"
            / "days"
            / "checkpoint"
            / "offsets"
            / str(NUM_BATCHES - 1)
        ).read_text()
    )
