"""Test the file-based jobs and the CLI on a hand-computed example and on full deliveries."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import pytest

from citeweave import cli
from citeweave.operators.comparison import PaperProfiles
from citeweave.operators.discovery import TitleRule
from citeweave.operators.discovery_quality import match_ground_truth, score_rule
from citeweave.operators.titles import title_sets
from citeweave.plans import delivery, delivery_sql, updates_sql
from citeweave.plans.shared_sql import tokens
from citeweave.sources import text_files
from citeweave.sources.catalog import PAIR_SCHEMA
from tests.helpers import fetch_sql_rows

# Six synthetic papers.
EXAMPLE_INPUTS = {
    "papers": """\
1,1993,Gauge theory on the lattice,"A. Smith,B. Jones",Nucl.Phys.,lattice gauge theory confinement
2,1994,gauge theory on the torus,b. jones,nucl.phys.,gauge theory torus
3,1994,gauge theory on the sphere,"C. Lee, B. Jones",,the sphere gauge
4,1998,black hole entropy,,Phys.Rev.,
5,2003,black hole entropy revisited,"D. Kim,",Phys.Rev.,entropy black hole
6,2003,,"E. Roy,",,string duality
""",
    "train": "2 1 1\n3 2 1\n6 1 0\n4 2 0\n" * 5,
    "test": "2 1\n3 2\n5 4\n6 5\n6 3\n1 99\n",
    "citations": "# header\n2\t1\n3\t2\n5\t4\n6\t4\n",
}


@pytest.fixture
def files(tmp_path):
    for name, content in EXAMPLE_INPUTS.items():
        (tmp_path / name).write_text(content)
    return text_files.Delivery(*(str(tmp_path / name) for name in EXAMPLE_INPUTS))


@pytest.fixture
def run(spark, files, capsys):
    """Run a CLI command on the selected example files and return the rows of the printed table."""

    def run_command(name, inputs, *args):
        cli.main(
            [
                name,
                *(
                    f"--{input_name}={getattr(files, input_name)}"
                    for input_name in inputs
                ),
                *map(str, args),
            ]
        )
        table_lines = [
            line.strip("|")
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            tuple(cell.strip() for cell in line.split("|")) for line in table_lines[1:]
        ]

    return run_command


def test_pair_features_match_hand_computed_values(spark, files):
    profiles = PaperProfiles.fit(
        text_files.read_papers(spark, files.papers), ["on", "the"]
    )
    features_df = profiles.compare(text_files.read_candidate_pairs(spark, files.test))
    assert {
        row.pair_id: tuple(round(value, 6) for value in row[-4:])
        for row in features_df.collect()
    } == {
        "2 1": (1.031083, 0.626340, 1, 1),
        "3 2": (0.313170, 0.626340, 0, 0),
        "5 4": (0, 2.153741, 0, 1),
        "6 5": (0, 0, 0, 0),
        "6 3": (0, 0, 0, 0),
    }


def test_discovery_scores_match_hand_computed_values(spark, files):
    titles = title_sets(text_files.read_papers(spark, files.papers))
    scores = score_rule(
        TitleRule(), titles, text_files.read_citations(spark, files.citations)
    )
    assert sorted(scores.collect()) == [
        ("distinct", 4, 4, 2, 0.5, 0.5, 0.5),
        ("rows", 6, 5, 3, 0.5, 0.6, 6 / 11),
    ]


def test_match_ground_truth_supports_directed_and_undirected_links(spark, files):
    titles = title_sets(text_files.read_papers(spark, files.papers))
    ground_truth = spark.createDataFrame(
        [("2", "3"), ("1", "3"), ("6", "4")], PAIR_SCHEMA
    )
    assert match_ground_truth(TitleRule(), titles, ground_truth).collect() == [
        ("2", "3")
    ]
    undirected_matches = match_ground_truth(
        TitleRule(), titles, ground_truth, directed=False
    ).collect()
    assert sorted(undirected_matches) == [
        ("2", "3"),
        ("3", "1"),
        ("3", "1"),
        ("3", "2"),
    ]


def test_discover_command_can_skip_papers_without_a_title(run, files):
    Path(files.papers).write_text(EXAMPLE_INPUTS["papers"] + "7,2003\n")
    assert dict(run("discover", ["papers", "citations"]))["predicted"] == "8.0"
    assert (
        dict(run("discover", ["papers", "citations"], "--skip-blank"))["predicted"]
        == "6.0"
    )


def test_discover_command_output_matches_reported_counts(spark, run, tmp_path):
    report = dict(
        run("discover", ["papers", "citations"], "--output", tmp_path / "links")
    )
    assert (report["predicted"], report["truth"], report["hits"]) == (
        "6.0",
        "5.0",
        "3.0",
    )
    links = spark.read.parquet(str(tmp_path / "links")).collect()
    assert sorted(row.src + row.dst for row in links) == [
        "21",
        "21",
        "23",
        "31",
        "31",
        "32",
    ]


def test_classify_command_saves_a_model_that_predict_and_score_reuse(
    spark, run, awkward_catalog, tmp_path
):
    report = dict(
        run(
            "classify",
            EXAMPLE_INPUTS,
            "--output",
            tmp_path / "first",
            "--model",
            tmp_path / "model",
        )
    )
    assert (report["train_rows"], report["test_rows"], report["actual_links"]) == (
        "20.0",
        "5.0",
        "3.0",
    )
    run(
        "predict",
        ["papers", "test"],
        "--output",
        tmp_path / "second",
        "--model",
        tmp_path / "model",
    )
    first, second = (
        sorted(spark.read.parquet(str(tmp_path / name)).collect())
        for name in ("first", "second")
    )
    assert first == second

    stream_report = run(
        "score",
        [],
        "--model",
        tmp_path / "model",
        "--data",
        awkward_catalog,
        "--store",
        tmp_path / "store",
    )
    assert sum(int(count) for *_, count in stream_report) == len(
        fetch_sql_rows("FROM test_pairs", awkward_catalog)
    )


def test_follow_command_is_idempotent(run, awkward_catalog, tmp_path):
    follow_args = (
        "follow",
        [],
        "word-statistics",
        "--data",
        awkward_catalog,
        "--store",
        tmp_path / "store",
    )
    expected = sorted(
        row[1] for row in fetch_sql_rows(updates_sql.WORD_STATISTICS, awkward_catalog)
    )
    for _ in range(2):
        assert sorted(int(row[1]) for row in run(*follow_args)) == expected


def test_challenge_and_ingest_commands(run, tmp_path):
    split_sizes = run(
        "challenge",
        ["papers", "citations"],
        "--output",
        tmp_path / "sets",
        "--test-share",
        0,
    )
    assert split_sizes == [("train", "0", "4"), ("train", "1", "4")]
    assert ("train_lines", "repeat", "16") in run(
        "ingest", EXAMPLE_INPUTS, "--store", tmp_path / "store", "--delivery", "one"
    )


def test_query_update_and_list_commands(run, awkward_catalog, tmp_path, capsys):
    assert (
        len(
            run(
                "query",
                [],
                "audit_pairs",
                "--data",
                awkward_catalog,
                "--output",
                tmp_path / "audit",
            )
        )
        == 3
    )
    update_args = (
        "update",
        [],
        "--data",
        awkward_catalog,
        "--store",
        tmp_path / "store",
    )
    assert [status for status, _ in run(*update_args)] == ["added"] and run(
        *update_args
    ) == []
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.catalog_queries())
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", awkward_catalog])


def test_read_papers_tolerates_malformed_lines(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [
        '1,1999,"never closed',
        '2,1999,a"b"c,"d"e',
        "3,1999,\\",
        '"',
        "," * 50_000,
        "#4,1999",
        "5,\x00",
    ]
    lines_without_id = ["", " \t", "\x00", "\f"]
    (tmp_path / "papers").write_text("\n".join(lines + lines_without_id))
    assert len(
        text_files.read_papers(spark, str(tmp_path / "papers")).collect()
    ) == len(lines)


def test_read_papers_ignores_extra_fields_in_oversized_lines(spark, tmp_path):
    # Synthetic, deliberately oversized lines.
    extra_fields = ",x" * 1_100_000
    escaped_text = 'a, \\"b\\", \\alpha ' * 40_000
    lines = [
        f'1,1999,t,"a,b",,"{escaped_text}"{extra_fields}',
        f'2,1999,"{escaped_text}"',
        f'3,"odd"quote{extra_fields}',
        f'4,"{extra_fields}',
    ]
    (tmp_path / "papers").write_text("\n".join(lines))
    papers = sorted(text_files.read_papers(spark, str(tmp_path / "papers")).collect())
    text = escaped_text.replace('\\"', '"')
    assert papers[:2] == [
        ("1", 1999, "t", "a,b", None, text),
        ("2", 1999, text, None, None, None),
    ]
    assert [paper.paper_id for paper in papers[2:]] == ["3", "4"]


def test_classification_job_uses_every_row(spark, catalog, awkward_catalog):
    id_counts = Counter(
        row[0]
        for row in fetch_sql_rows(delivery_sql.PARSED_PAPERS, catalog)
        if row[0] is not None
    )
    citation_pairs = {
        frozenset(row[:2])
        for row in fetch_sql_rows(delivery_sql.PARSED_CITATIONS, catalog)
    }
    train_rows = [
        row
        for row in fetch_sql_rows(delivery_sql.PARSED_LABELED_PAIRS, catalog)
        if row[2] in (0, 1)
    ]
    test_rows = fetch_sql_rows(delivery_sql.PARSED_CANDIDATE_PAIRS, catalog)
    linked_rows = [row for row in test_rows if frozenset(row[:2]) in citation_pairs]

    (report,) = delivery.classify_links_job(spark, catalog).collect()
    assert list(report[:3]) == [
        sum(id_counts[row[0]] * id_counts[row[1]] for row in rows)
        for rows in (train_rows, test_rows, linked_rows)
    ]
    assert (
        report.tp + report.fn == report.actual_links
        and sum(report[3:7]) == report.test_rows
    )
    assert catalog == awkward_catalog or report.weighted_f1 >= 0.72


def test_discovery_job_matches_brute_force(spark, catalog):
    papers = fetch_sql_rows(delivery_sql.PARSED_PAPERS, catalog)
    titles_sql = f"(SELECT DISTINCT title AS original, title FROM ({delivery_sql.PARSED_PAPERS}))"
    title_buckets = defaultdict(set)
    for title, bucket in fetch_sql_rows(
        f"SELECT original, bucket FROM {tokens(titles_sql, ('title',), 'original')}",
        catalog,
    ):
        title_buckets[title].add(bucket)
    citation_counts = Counter(
        row[:2] for row in fetch_sql_rows(delivery_sql.PARSED_CITATIONS, catalog)
    )

    (report,) = delivery.discover_links_job(spark, catalog).collect()
    clusters = defaultdict(list)
    for paper in (paper for paper in papers if paper[1] is not None):
        clusters[
            min(report[:3], key=lambda centroid, year=paper[1]: abs(centroid - year))
        ].append(paper)
    links = []
    for centroid, members in clusters.items():
        assert centroid == pytest.approx(
            sum(paper[1] for paper in members) / len(members)
        )
        for a, b in permutations(
            {paper for paper in members if paper[0] is not None}, 2
        ):
            if a[0] != b[0] and 10 * len(
                title_buckets[a[2]] & title_buckets[b[2]]
            ) > 3 * len(title_buckets[a[2]] | title_buckets[b[2]]):
                links.append((a[0], b[0]) if a[1] >= b[1] else (b[0], a[0]))
    assert report[3:6] == (
        len(links),
        citation_counts.total(),
        sum(citation_counts[link] for link in links),
    )
