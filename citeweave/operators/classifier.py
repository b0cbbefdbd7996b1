"""Link classifier training, scoring and persistence.

Pair features are computed once and materialized as a narrow table of distinct rows with counts.
The counts are expanded before fitting, which is equivalent to training on the original pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.columns import flag, total
from citeweave.operators.comparison import FEATURES, PaperProfiles
from citeweave.operators.tfidf import TextWeights
from citeweave.runtime import materialize, compute_aggregates

TREES = 30
DEPTH = 5
# MLlib's default random forest seed on the JVM; PySpark's default varies between processes.
FOREST_SEED = 207336481
DECISION_THRESHOLD = 0.5

# Training uses sqrt(pairs / TASK_SCALE_PAIRS) partitions to balance task count against task size.
TASK_SCALE_PAIRS = 3000

# Declaring both classes lets MLlib skip a pass over the labels and allows training on single-class data.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def create_random_forest(
    num_trees: int = TREES, max_depth: int = DEPTH, seed: int = FOREST_SEED
) -> RandomForestClassifier:
    """Create the default estimator, a random forest using Gini impurity."""
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, impurity="gini", seed=seed
    )


def filter_valid_labels(labeled_pairs: DataFrame) -> DataFrame:
    """Keep rows labelled 0 or 1, including duplicates."""
    return labeled_pairs.filter("label IN (0, 1)")


def assemble(pair_features: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble feature columns into the ``features`` vector column. Null values raise an error."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        pair_features
    )


def aggregate_examples(
    pair_features: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Group pairs by ``by``, ``label`` and exact feature values, and materialize the counts as ``copies``."""
    return materialize(
        pair_features.groupBy(*by, "label", *features).agg(F.count("*").alias("copies"))
    )


def training_examples(labeled_pairs: DataFrame, profiles: PaperProfiles) -> DataFrame:
    """Compute features for validly labelled pairs of known papers and apply :func:`aggregate_examples`."""
    return aggregate_examples(profiles.compare(filter_valid_labels(labeled_pairs)))


def pair_count(examples: DataFrame) -> Column:
    """Return the number of pairs in :func:`aggregate_examples` output as a literal column for reports."""
    return F.lit(compute_aggregates(examples, pairs=total("copies"))["pairs"]).cast(
        "long"
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted probabilistic MLlib model and its input feature columns."""

    model: Model
    features: Sequence[str] = FEATURES

    def score(self, pair_features: DataFrame) -> DataFrame:
        """Add link ``probability`` and 0/1 ``prediction`` to batch pairs, streaming pairs or aggregated examples."""
        scored = self.model.transform(assemble(pair_features, self.features))
        scored = scored.select(
            *pair_features.columns,
            vector_to_array("probability")[1].alias("probability"),
        )
        return scored.withColumn(
            "prediction", flag(F.col("probability") > DECISION_THRESHOLD)
        )

    def importances(self) -> dict[str, float]:
        """Return a tree model's normalised impurity-based feature importances, keyed by feature name."""
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )


def train(
    examples: DataFrame,
    estimator: Estimator | None = None,
    features: Sequence[str] = FEATURES,
) -> Classifier:
    """Expand aggregated examples with :func:`training_rows` and fit an estimator (a random forest by default)."""
    with training_rows(examples, features) as training_data:
        return fit_classifier(training_data, estimator, features)


def fit_classifier(
    training_data: DataFrame,
    estimator: Estimator | None = None,
    features: Sequence[str] = FEATURES,
) -> Classifier:
    """Fit an estimator on :func:`training_rows` output, which can be reused across estimators.

    The estimator defaults to :func:`create_random_forest`.
    """
    return Classifier(
        (estimator or create_random_forest()).fit(training_data), features
    )


@contextmanager
def training_rows(
    examples: DataFrame, features: Sequence[str] = FEATURES
) -> Iterator[DataFrame]:
    """Expand :func:`aggregate_examples` output to one row per pair, cached for the duration of the context.

    Caching avoids recomputation on each training pass. Rows are ordered deterministically, so the same
    pairs produce the same model regardless of input layout. Copies of a frequent row are distributed
    across all partitions.
    """
    num_pairs = compute_aggregates(examples, pairs=total("copies"))["pairs"]
    if not num_pairs:
        raise ValueError("There is no labelled pair of known papers to train on.")

    columns = ["label", *features]
    num_partitions = math.ceil(math.sqrt(num_pairs / TASK_SCALE_PAIRS))
    # Duplicate label and feature values can only occur if the examples were grouped by additional columns.
    if set(examples.columns) != {*columns, "copies"}:
        examples = examples.groupBy(columns).agg(F.sum("copies").alias("copies"))
    shards = examples.selectExpr(
        "*", f"explode(sequence(0, int(least(copies, {num_partitions})) - 1)) AS share"
    ).selectExpr(
        *columns,
        f"int(pmod(bigint(hash({', '.join(columns)})) + share, {num_partitions})) AS task",
        f"int((copies - share - 1) div {num_partitions} + 1) AS copies",
    )
    training_data = (
        shards.repartitionById(num_partitions, "task")
        .sortWithinPartitions(columns)
        .select(
            *features,
            F.explode(F.array_repeat(F.col("label").cast("double"), "copies")).alias(
                "label"
            ),
        )
        .withMetadata("label", _TWO_CLASSES)
        .persist()
    )
    try:
        training_data.count()
        yield assemble(training_data, features)
    finally:
        training_data.unpersist()


@dataclass(frozen=True)
class LinkModel:
    """A random forest trained on the four pair features, with the text weights used to compute them."""

    weights: TextWeights
    classifier: Classifier

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinkModel:
        """Load a model written by :meth:`save`."""
        forest_model = RandomForestClassificationModel.load(f"{path}/forest")
        return cls(TextWeights.load(spark, f"{path}/weights"), Classifier(forest_model))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the text weights and the random forest to a new directory."""
        self.weights.save(spark, f"{path}/weights")
        self.classifier.model.save(f"{path}/forest")

    def predict(
        self,
        pairs: DataFrame,
        profiles: PaperProfiles,
        how: str = "inner",
        **extra_columns: Column,
    ) -> DataFrame:
        """Compute features with :meth:`PaperProfiles.compare` using the model's weights, then score the pairs."""
        return self.classifier.score(
            profiles.reweighted(self.weights).compare(pairs, how, **extra_columns)
        )
