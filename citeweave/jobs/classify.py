"""Classification job: read the four raw files, train a model, classify the test pairs and compute F1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from citeweave.functions.pairs import pair_key
from citeweave.operators.classifier import (
    LinkModel,
    pair_count,
    train,
    training_examples,
)
from citeweave.operators.comparison import PaperProfiles
from citeweave.operators.evaluation import evaluate_predictions
from citeweave.operators.links import label_from_truth
from citeweave.operators.tfidf import BUCKETS
from citeweave.sources import text_files
from citeweave.sources.text_files import Delivery


def train_model(
    profiles: PaperProfiles, labeled_pairs: DataFrame, path: str
) -> LinkModel:
    """Train a random forest and save it with its text weights to a new directory.

    The returned model is reloaded from that directory, so it matches what downstream jobs will load.
    """
    spark = labeled_pairs.sparkSession
    LinkModel(profiles.weights, train(training_examples(labeled_pairs, profiles))).save(
        spark, path
    )
    return LinkModel.load(spark, path)


def write_predictions(scored_pairs: DataFrame, path: str) -> DataFrame:
    """Write ``src, dst, pair_id, probability, prediction`` to a new Parquet directory and read it back."""
    predictions = scored_pairs.select(
        "src", "dst", pair_key().alias("pair_id"), "probability", "prediction"
    )
    predictions.write.parquet(path)
    return scored_pairs.sparkSession.read.schema(predictions.schema).parquet(path)


def classify_links(
    spark: SparkSession,
    files: Delivery,
    output_path: str,
    stop_words: Sequence[str] | None = None,
    buckets: int = BUCKETS,
    model_path: str | None = None,
) -> DataFrame:
    """Train a random forest on the training file, write predictions for the test file, and evaluate them.

    Stop words default to MLlib's English list. The citation file is read only after the predictions
    are written. The result is one row with ``train_rows``, confusion counts and metrics.
    """
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    profiles = PaperProfiles.fit(
        text_files.read_papers(spark, files.papers), stop_words, buckets
    )
    examples = training_examples(
        text_files.read_labeled_pairs(spark, files.train), profiles
    )
    model = LinkModel(profiles.weights, train(examples))
    if model_path:
        model.save(spark, model_path)

    candidates = text_files.read_candidate_pairs(spark, files.test).select("src", "dst")
    predictions = write_predictions(model.predict(candidates, profiles), output_path)

    metrics = evaluate_predictions(
        label_from_truth(predictions, text_files.read_citations(spark, files.citations))
    )
    return metrics.withColumn("train_rows", pair_count(examples))
