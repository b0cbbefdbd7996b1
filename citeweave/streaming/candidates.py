"""Streaming scoring of candidate citation pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeweave.operators.classifier import LinkModel
from citeweave.operators.comparison import FEATURES, PaperProfiles
from citeweave.sources.stored import StoredTable
from citeweave.streaming.running import start_foreach_batch


class CandidateScores:
    """A stored table of scores with one row per streamed candidate pair.

    The query is stateless. Each micro-batch filters the profiles to those it needs, which avoids shuffling
    the catalog, and distributes a hot paper's pairs across many tasks to limit skew.
    """

    SCHEMA = (
        "src string, dst string, status string, abstract_dot double, title_dot double, "
        "same_author int, same_journal int, probability double, prediction int"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/scores", self.SCHEMA)

    def start(
        self,
        pairs: DataFrame,
        profiles: PaperProfiles,
        model: LinkModel,
        every: str | None = None,
    ) -> StreamingQuery:
        """Score a stream of ``src, dst`` against a static catalog. Pairs with an unknown paper get null scores."""

        def score_batch(batch_df: DataFrame, batch_label: str) -> None:
            both_known = F.col("src_title").isNotNull() & F.col("dst_title").isNotNull()
            scored_df = model.predict(
                batch_df, profiles.needed_by(batch_df), "left", known=both_known
            )
            status = (
                F.when(F.col("known"), "scored")
                .otherwise("unknown_paper")
                .alias("status")
            )
            score_columns = (*FEATURES, "probability", "prediction")
            score_exprs = (
                F.when(F.col("known"), F.col(name)).alias(name)
                for name in score_columns
            )
            self.table.append(
                scored_df.select("src", "dst", status, *score_exprs), batch_label
            )

        return start_foreach_batch(
            pairs.select("src", "dst"), score_batch, self.folder, every
        )

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self.table.read()
