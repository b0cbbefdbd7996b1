"""Hashed TF-IDF vectors of text fields.

For a text column ``title``, :class:`TermHasher` produces ``title_counts`` and :class:`TextWeights`
adds ``title_weights``. Both are MLlib sparse vectors. The fitted state is one document frequency per bucket,
so its size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions import text, vectors
from citeweave.runtime import materialize, repartition_if_small

TEXT_FIELDS = ("title", "abstract")
BUCKETS = 1000
MAX_BUCKETS = 1 << 20

# Storage schema for fitted weights: one row per field, with one document frequency per bucket.
STORED_WEIGHTS_SCHEMA = (
    "field string, doc_freq array<bigint>, paper_count bigint, stop_words array<string>"
)


@dataclass(frozen=True)
class TermHasher:
    """Converts text to term counts by tokenising, removing stop words and hashing with MurmurHash3."""

    stop_words: tuple[str, ...] = ()
    buckets: int = BUCKETS

    def __post_init__(self) -> None:
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"buckets must lie between 1 and {MAX_BUCKETS}, not {self.buckets}"
            )

    def count(self, papers: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Replace each text field with ``<field>_counts``. Counts are summed on hash collisions."""
        filtered_tokens = {
            field: text.remove_stop_words(text.tokens(field), self.stop_words)
            for field in fields
        }
        df = repartition_if_small(papers).withColumns(filtered_tokens)
        for field in fields:
            hashing_tf = HashingTF(
                inputCol=field, outputCol=f"{field}_counts", numFeatures=self.buckets
            )
            df = hashing_tf.transform(df)
        return df.drop(*fields)


@dataclass(frozen=True, eq=False)
class TextWeights:
    """A fitted IDF model holding the document frequency of each hash bucket, per field."""

    hasher: TermHasher
    paper_count: int
    doc_freq: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls, papers: DataFrame, hasher: TermHasher, fields: Sequence[str] = TEXT_FIELDS
    ) -> TextWeights:
        """Fit all fields in a single pass over the corpus."""
        return cls.from_counts(
            hasher.count(papers.select(*fields), fields), hasher, fields
        )

    @classmethod
    def from_counts(
        cls, term_counts: DataFrame, hasher: TermHasher, fields: Sequence[str]
    ) -> TextWeights:
        """Fit from the output of :meth:`TermHasher.count`."""
        return cls.from_buckets(
            term_counts,
            hasher,
            {field: vectors.indices(f"{field}_counts") for field in fields},
        )

    @classmethod
    def from_buckets(
        cls, papers: DataFrame, hasher: TermHasher, bucket_cols: Mapping[str, Column]
    ) -> TextWeights:
        """Fit from one array expression per field containing each paper's distinct buckets."""
        # Add a dummy field with a constant bucket to count the papers in the same pass.
        bucket_arrays = F.array(*bucket_cols.values(), F.array(F.lit(0)))
        frequencies = (
            papers.select(F.posexplode(bucket_arrays).alias("field", "buckets"))
            .select("field", F.explode("buckets").alias("bucket"))
            .groupBy("field", "bucket")
            .count()
            .toArrow()
        )
        counts = np.zeros((len(bucket_cols) + 1, hasher.buckets), np.int64)
        counts[frequencies["field"].to_numpy(), frequencies["bucket"].to_numpy()] = (
            frequencies["count"].to_numpy()
        )
        return cls(hasher, int(counts[-1, 0]), dict(zip(bucket_cols, counts)))

    @classmethod
    def from_stored(cls, df: DataFrame) -> TextWeights:
        """Deserialise weights from the output of :meth:`to_stored`."""
        rows = df.collect()
        hasher = TermHasher(tuple(rows[0].stop_words), len(rows[0].doc_freq))
        return cls(
            hasher,
            rows[0].paper_count,
            {row.field: np.array(row.doc_freq) for row in rows},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextWeights:
        """Load weights written by :meth:`save`."""
        return cls.from_stored(spark.read.schema(STORED_WEIGHTS_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new Parquet directory."""
        self.to_stored(spark).write.parquet(path)

    def to_stored(self, spark: SparkSession) -> DataFrame:
        """Serialise the weights and their stop words to a DataFrame with ``STORED_WEIGHTS_SCHEMA``."""
        metadata = {
            "paper_count": self.paper_count,
            "stop_words": self.hasher.stop_words,
        }
        rows = [
            {"field": field, "doc_freq": counts, **metadata}
            for field, counts in self.doc_freq.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows), STORED_WEIGHTS_SCHEMA)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one ``field, bucket, doc_freq, idf`` row per field and bucket, including unused buckets."""
        buckets = self.hasher.buckets
        columns = {
            "field": np.repeat(self.fields, buckets),
            "bucket": np.tile(np.arange(buckets, dtype=np.int32), len(self.fields)),
            "doc_freq": np.concatenate([self.doc_freq[field] for field in self.fields]),
            "idf": np.concatenate([self.idf(field) for field in self.fields]),
        }
        return spark.createDataFrame(pa.table(columns))

    @property
    def fields(self) -> list[str]:
        """The names of the fitted fields."""
        return list(self.doc_freq)

    def idf(self, field: str) -> np.ndarray:
        """Return the smoothed IDF of each bucket: ``ln((paper_count + 1) / (doc_freq + 1))``."""
        return np.log((self.paper_count + 1) / (self.doc_freq[field] + 1))

    def updated(self, removed: TextWeights, added: TextWeights) -> TextWeights:
        """Return new weights, incrementally updated for papers removed from and added to the corpus."""
        doc_freq = {
            field: counts - removed.doc_freq[field] + added.doc_freq[field]
            for field, counts in self.doc_freq.items()
        }
        return TextWeights(
            self.hasher,
            self.paper_count - removed.paper_count + added.paper_count,
            doc_freq,
        )

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add ``<field>_weights``: term counts multiplied by IDF, without normalisation."""
        for field in self.fields:
            scaler = ElementwiseProduct(
                inputCol=f"{field}_counts", outputCol=f"{field}_weights"
            )
            df = scaler.setScalingVec(self.idf(field)).transform(df)
        return df

    def vectorize(self, papers: DataFrame) -> DataFrame:
        """Compute term counts and TF-IDF vectors for a batch or streaming DataFrame without refitting."""
        return self.weigh(self.hasher.count(papers, self.fields))


def fit_text_weights(
    papers: DataFrame, hasher: TermHasher, fields: Sequence[str] = TEXT_FIELDS
) -> tuple[DataFrame, TextWeights]:
    """Return materialised term counts and the weights fitted on them, tokenising each text only once."""
    term_counts = materialize(hasher.count(papers, fields))
    return term_counts, TextWeights.from_counts(term_counts, hasher, fields)


def tfidf(
    papers: DataFrame, hasher: TermHasher, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Replace each text field with its term counts and TF-IDF weights, fitted on the input papers."""
    term_counts, weights = fit_text_weights(papers, hasher, fields)
    return weights.weigh(term_counts)


def explode_vectors(
    vectorized: DataFrame, keys: Sequence[str], fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return one row per non-empty bucket: ``keys``, ``field, bucket, term_count`` and, if available, ``weight``."""

    def build_entries(field: str) -> Column:
        columns = [
            vectors.indices(f"{field}_counts").alias("bucket"),
            vectors.values(f"{field}_counts").cast("array<long>").alias("term_count"),
        ]
        if f"{field}_weights" in vectorized.columns:
            columns.append(vectors.values(f"{field}_weights").alias("weight"))
        return F.struct(
            F.lit(field).alias("field"), F.arrays_zip(*columns).alias("entries")
        )

    by_field = vectorized.select(*keys, F.inline(F.array(*map(build_entries, fields))))
    return by_field.select(*keys, "field", F.inline("entries"))
