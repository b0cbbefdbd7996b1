"""Evaluate binary predictions, probabilities and individual features against labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.columns import constant_array, flag
from citeweave.functions.metrics import (
    classification_scores,
    confusion_counts,
    retrieval_scores,
)
from citeweave.operators.joins import fill_missing_keys
from citeweave.operators.ordering import with_running_aggregates
from citeweave.runtime import materialize

AUC_DECIMALS = 6
BUCKETS_PER_LOG_UNIT = 256
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def evaluate_predictions(
    predictions: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Compute confusion counts and classification metrics, per ``by`` group or overall.

    ``copies`` optionally names a weight column with the number of pairs each row represents.
    """
    return (
        predictions.groupBy(*by)
        .agg(*confusion_counts(copies))
        .withColumns(classification_scores())
    )


def evaluate_rules(
    labeled: DataFrame, rules: Mapping[object, Column], rule_col: str
) -> DataFrame:
    """Like :func:`evaluate_predictions` for several rules in one pass, with one row each, keyed by ``rule_col``."""
    predictions = [
        F.struct(F.lit(rule).alias(rule_col), flag(condition).alias("prediction"))
        for rule, condition in rules.items()
    ]
    counts = (
        labeled.select("label", F.inline(F.array(*predictions)))
        .groupBy(rule_col)
        .agg(*confusion_counts())
    )
    return fill_missing_keys(counts, **{rule_col: rules}).withColumns(
        classification_scores()
    )


def baseline_rules() -> dict[str, Column]:
    """Return heuristic rules over the pair features to use as classifier baselines."""
    title = F.col("title_dot") > 0
    author = F.col("same_author") == 1
    journal = F.col("same_journal") == 1
    return {
        "title": title,
        "author": author,
        "journal": journal,
        "any": title | author | journal,
        "always": F.lit(True),
    }


def threshold_curve(scored: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Compute precision, recall and F1 at each probability threshold (``threshold_pct``, inclusive)."""
    rules = {
        percent: F.col("probability") >= percent / 100 for percent in threshold_pcts
    }
    return (
        evaluate_rules(scored, rules, "threshold_pct")
        .select("threshold_pct", "test_rows", "actual_links", "tp", "fp")
        .withColumns(
            retrieval_scores(
                hits="tp", predicted=F.col("tp") + F.col("fp"), truth="actual_links"
            )
        )
    )


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the row count, mean probability and observed positive rate per equal-width probability ``bin``."""
    bin_index = F.least(
        F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return scored.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("test_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("linked_share"),
    )


def hit_rates(suggestions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute hits and precision@k of labelled suggestions per ``by`` group and rank (``place``)."""
    counts = suggestions.groupBy(*by, "place").agg(
        F.count("*").alias("suggestions"), F.sum("label").alias("hits")
    )
    window = Window.partitionBy(*by).orderBy("place")
    return counts.withColumn(
        "precision_so_far",
        F.sum("hits").over(window) / F.sum("suggestions").over(window),
    )


def unpivot_metrics(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric metric columns into ``keys, metric, value`` rows."""
    metric_cols = [name for name in metrics.columns if name not in keys]
    double_metrics = metrics.select(
        *keys, *(F.col(name).cast("double") for name in metric_cols)
    )
    return double_metrics.unpivot(list(keys), metric_cols, "metric", "value")


def feature_auc(labeled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact ROC AUC, with linked rows as the positive class; ties count as 0.5."""
    return _compute_auc(_value_counts(labeled, features))


def feature_separation(labeled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's per-class count, mean and population standard deviation, plus :func:`feature_auc`."""
    labeled = materialize(labeled.select("label", *features))
    statistics = {"rows": F.count, "mean": F.avg, "stddev": F.stddev_pop}
    classes = {
        "linked": F.expr("if(label = 1, value, NULL)"),
        "unlinked": F.expr("if(label = 0, value, NULL)"),
    }
    agg_exprs = [
        statistic(values).alias(f"{class_name}_{statistic_name}")
        for statistic_name, statistic in statistics.items()
        for class_name, values in classes.items()
    ]
    feature_stats = (
        _unpivot_features(labeled, features).groupBy("feature").agg(*agg_exprs)
    )
    report = feature_stats.join(feature_auc(labeled, features), "feature")
    return fill_missing_keys(report, ["linked_rows", "unlinked_rows"], feature=features)


def feature_quantiles(
    labeled: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per feature and label using mergeable sketches."""
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        _unpivot_features(labeled, features)
        .groupBy("feature", "label")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            "*",
            F.inline(F.arrays_zip(constant_array(percentiles), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("feature", "label", "pct", "row_count", "estimate")
    )


def _unpivot_features(labeled: DataFrame, features: Sequence[str]) -> DataFrame:
    values = labeled.select("label", *(F.col(name).cast("double") for name in features))
    return values.unpivot("label", list(features), "feature", "value")


def _value_counts(labeled: DataFrame, features: Sequence[str]) -> DataFrame:
    return materialize(
        _unpivot_features(labeled, features)
        .groupBy("feature", F.round("value", AUC_DECIMALS).alias("value"))
        .agg(
            F.expr("count_if(label = 1) AS linked"),
            F.expr("count_if(label = 0) AS unlinked"),
        )
    )


def _compute_auc(value_counts: DataFrame) -> DataFrame:
    """Compute AUC from cumulative counts, using log-scale buckets so no task sorts an entire feature."""
    bucket = F.floor(F.signum("value") * F.log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT)
    ranked = with_running_aggregates(
        value_counts, {"unlinked": F.sum}, ["value"], bucket, by=["feature"]
    )
    u_statistic = F.sum(
        F.col("linked") * (F.col("unlinked_so_far") - F.col("unlinked") / 2)
    )
    num_pairs = F.sum("linked").cast("double") * F.sum("unlinked")
    return ranked.groupBy("feature").agg(
        F.try_divide(u_statistic, num_pairs).alias("auc")
    )
