"""Predict, discover and analyse citations between papers with Apache Spark."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from citeweave.jobs import challenge, classify, discover, ingest, maintenance
from citeweave.operators.classifier import LinkModel
from citeweave.operators.comparison import PaperProfiles
from citeweave.operators.eras import ERA_COUNT
from citeweave.operators.evaluation import unpivot_metrics
from citeweave.operators.sampling import HELD_OUT_SHARE, SEED
from citeweave.operators.tfidf import BUCKETS, TEXT_FIELDS, TermHasher
from citeweave.operators.titles import MAX_DISTANCE
from citeweave.plans import (
    classification,
    delivery,
    discovery,
    network,
    pairs,
    subjects,
    text,
    updates,
)
from citeweave.session import build_session
from citeweave.sources import text_files
from citeweave.sources.catalog import Catalog
from citeweave.streaming.candidates import CandidateScores
from citeweave.streaming.citations import (
    CitationNetwork,
    DailyCitations,
    DiscoveryRecall,
)
from citeweave.streaming.papers import ReferenceArrivals, TitleMatches, WordStatistics

MAX_DISPLAY_ROWS = 40

# Job name -> (job class, catalog tables read as streams, catalog tables read as static inputs).
STREAMS = {
    "word-statistics": (WordStatistics, ["papers"], ["stop_words"]),
    "title-matches": (TitleMatches, ["paper_changes"], ["papers"]),
    "reference-arrivals": (
        ReferenceArrivals,
        ["paper_changes", "citation_changes"],
        [],
    ),
    "citation-network": (CitationNetwork, ["citation_changes"], ["citations"]),
    "daily-citations": (DailyCitations, ["citation_changes"], []),
    "discovery-recall": (DiscoveryRecall, ["citation_changes"], ["papers"]),
}

_PATH_HELP = {
    "papers": "CSV file of id, year, title, authors, journal, abstract",
    "train": "file of 'source target label' lines",
    "test": "file of 'source target' lines",
    "citations": "tab-separated file of the true citations",
    "data": "folder of the catalog's Parquet tables",
    "model": "folder of a saved model",
    "output": "folder to create for the result",
    "store": "folder of the stored tables, which may exist already",
}


def catalog_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`citeweave.plans`, keyed by name."""
    return {
        name: function
        for module in (
            delivery,
            text,
            pairs,
            discovery,
            classification,
            network,
            subjects,
            updates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _input_files(options: Namespace) -> text_files.Delivery:
    return text_files.Delivery(
        options.papers, options.train, options.test, options.citations
    )


def _classify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a random forest on labelled pairs, classify the test pairs and report F1."""
    files = _input_files(options)
    scores = classify.classify_links(
        spark, files, options.output, buckets=options.buckets, model_path=options.model
    )
    return unpivot_metrics(scores)


def _predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Classify test pairs with a saved model."""
    candidates = text_files.read_candidate_pairs(spark, options.test).select(
        "src", "dst"
    )
    model = LinkModel.load(spark, options.model)
    profiles = PaperProfiles.under(
        model.weights, text_files.read_papers(spark, options.papers)
    )
    predictions = classify.write_predictions(
        model.predict(candidates, profiles), options.output
    )
    return predictions.groupBy("prediction").count()


def _discover(spark: SparkSession, options: Namespace) -> DataFrame:
    """Predict links from titles and years alone and report F1."""
    scores = discover.discover_links(
        spark,
        options.papers,
        options.citations,
        options.output,
        clusters=options.clusters,
        max_distance=options.max_distance,
        buckets=options.buckets,
        skip_blank=options.skip_blank,
    )
    return unpivot_metrics(scores)


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate the four raw files, load the valid rows and quarantine the rest."""
    counts = ingest.ingest_delivery(
        spark, _input_files(options), options.store, options.delivery
    )
    return counts.orderBy("source_table", "outcome")


def _challenge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build balanced training and test files from a complete network."""
    papers = (
        text_files.read_papers(spark, options.papers)
        .select("paper_id")
        .dropna()
        .distinct()
    )
    citations = text_files.read_citations(spark, options.citations)
    sampled_pairs = challenge.build_challenge_sets(
        papers, citations, options.output, options.test_share, options.seed
    )
    return sampled_pairs.groupBy("fold", "label").count().orderBy("fold", "label")


def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the paper changes into a stored catalog and refresh its weights and discovered links."""
    catalog = Catalog(spark, options.data)
    paper_store = maintenance.PaperStore(spark, f"{options.store}/catalog")
    paper_store.load(catalog.papers)
    paper_store.merge(catalog.paper_changes)
    hasher = TermHasher(catalog.stop_words, options.buckets)
    maintenance.WeightStore(
        paper_store, f"{options.store}/weights", hasher, TEXT_FIELDS
    ).refresh()
    link_store = maintenance.LinkStore(
        paper_store, f"{options.store}/discovered", buckets=options.buckets
    )
    return link_store.refresh().groupBy("status").count()


def _follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a stored table from the catalog's streams, resuming where the last run stopped."""
    job_class, stream_tables, static_tables = STREAMS[options.job]
    catalog = Catalog(spark, options.data)
    job = job_class(spark, f"{options.store}/{options.job}")
    streams = [catalog.stream(name, options.files_per_batch) for name in stream_tables]
    job.start(
        *streams,
        *(getattr(catalog, name) for name in static_tables),
        every=options.every,
    ).awaitTermination()
    return job.read()


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score the catalog's test pairs with a saved model as they arrive, resuming where the last run stopped."""
    catalog = Catalog(spark, options.data)
    job = CandidateScores(spark, f"{options.store}/candidate-scores")
    model = LinkModel.load(spark, options.model)
    candidates = catalog.stream("test_pairs", options.files_per_batch)
    profiles = PaperProfiles.under(model.weights, catalog.papers)
    job.start(candidates, profiles, model, options.every).awaitTermination()
    return job.read().groupBy("status", "prediction").count()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a catalog."""
    query = catalog_queries()[options.name]
    accepts_store = "store" in inspect.signature(query).parameters
    result = (
        query(spark, options.data, store=options.store)
        if accepts_store
        else query(spark, options.data)
    )
    if not options.output:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="citeweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, func: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for path_arg in (*required, *optional):
            subparser.add_argument(
                f"--{path_arg}",
                required=path_arg in required,
                metavar="PATH",
                help=_PATH_HELP[path_arg],
            )
        return subparser

    raw_files = ("papers", "train", "test", "citations")
    classify_cmd = add_command("classify", _classify, [*raw_files, "output"], ["model"])
    add_command("predict", _predict, ["model", "papers", "test", "output"])

    discover_cmd = add_command(
        "discover", _discover, ["papers", "citations"], ["output"]
    )
    discover_cmd.add_argument(
        "--clusters", type=int, default=ERA_COUNT, help="number of year clusters"
    )
    discover_cmd.add_argument(
        "--max-distance",
        type=float,
        default=MAX_DISTANCE,
        help="bound on the Jaccard distance",
    )
    discover_cmd.add_argument(
        "--skip-blank", action="store_true", help="do not link papers that lack a title"
    )

    ingest_cmd = add_command("ingest", _ingest, [*raw_files, "store"])
    ingest_cmd.add_argument(
        "--delivery",
        required=True,
        help="name of this delivery; each name is loaded only once",
    )

    challenge_cmd = add_command(
        "challenge", _challenge, ["papers", "citations", "output"]
    )
    challenge_cmd.add_argument(
        "--test-share",
        type=float,
        default=HELD_OUT_SHARE,
        help="share of links to hold out",
    )
    challenge_cmd.add_argument(
        "--seed", type=int, default=SEED, help="seed of all random choices"
    )

    update_cmd = add_command("update", _update, ["data", "store"])
    for command in (classify_cmd, discover_cmd, update_cmd):
        command.add_argument(
            "--buckets",
            type=int,
            default=BUCKETS,
            help="size of the hashed text vectors",
        )

    follow_cmd = add_command("follow", _follow, ["data", "store"])
    follow_cmd.add_argument("job", choices=STREAMS)
    for command in (
        follow_cmd,
        add_command("score", _score, ["model", "data", "store"]),
    ):
        command.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            help="work a backlog off in batches of this many files",
        )

    query_cmd = add_command("query", _query, ["data"], ["output", "store"])
    query_cmd.add_argument("name", help="a name that the 'list' command shows")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(catalog_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    elif options.command == "query" and options.name not in catalog_queries():
        parser.error(f"there is no query {options.name!r}; see 'citeweave list'")
    else:
        options.run(build_session(), options).show(MAX_DISPLAY_ROWS, truncate=60)
