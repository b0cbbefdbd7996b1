"""Pairwise paper features based on text, authors, journal and year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions import vectors
from citeweave.functions.authors import (
    author_entries,
    author_names,
    count_matching_entries,
    same_author,
)
from citeweave.functions.columns import ratio_or_zero
from citeweave.functions.packed import CountVectorCodec
from citeweave.functions.pairs import cited_paper, citing_paper, same_journal, year_gap
from citeweave.operators.joins import attach_endpoints, attach_endpoints_salted
from citeweave.operators.tfidf import BUCKETS, TEXT_FIELDS, TermHasher, TextWeights
from citeweave.runtime import materialize

FEATURES = ("abstract_dot", "title_dot", "same_author", "same_journal")

_VECTOR_CODEC = CountVectorCodec()


def normalize_papers(papers: DataFrame) -> DataFrame:
    """Lowercase title, authors and journal without trimming whitespace."""
    return papers.withColumns(
        {name: F.lower(name) for name in ("title", "authors", "journal")}
    )


@dataclass(frozen=True)
class PaperProfiles:
    """Precomputed per-paper features that avoid reprocessing text for every pair.

    The materialized ``table`` has ``paper_id, pub_year, authors, journal`` and the packed term counts of
    ``title`` and ``abstract``. Counts are more compact than weights and independent of the fit, so
    ``weights`` are applied only at comparison time. A profile is shuffled once per pair, so ``authors``
    is stored as a single comma-separated string, or null if there are no entries.
    """

    table: DataFrame
    weights: TextWeights

    @classmethod
    def fit(
        cls, papers: DataFrame, stop_words: Sequence[str], num_buckets: int = BUCKETS
    ) -> PaperProfiles:
        """Build profiles and fit title and abstract weights on the same papers."""
        hasher = TermHasher(tuple(stop_words), num_buckets)
        table = _store_profiles(papers, hasher)
        bucket_indices = {field: _VECTOR_CODEC.indices(field) for field in TEXT_FIELDS}
        return cls(table, TextWeights.from_buckets(table, hasher, bucket_indices))

    @classmethod
    def under(cls, weights: TextWeights, papers: DataFrame) -> PaperProfiles:
        """Build profiles using previously fitted weights, such as those of a saved model."""
        return cls(_store_profiles(papers, weights.hasher), weights)

    def reweighted(self, weights: TextWeights) -> PaperProfiles:
        """Return the same profiles with different weights, without reprocessing text."""
        if weights.hasher != self.weights.hasher:
            raise ValueError(
                "These profiles were counted with other stop words or buckets than the weights."
            )
        return PaperProfiles(self.table, weights)

    def needed_by(self, pairs: DataFrame) -> PaperProfiles:
        """Filter the profiles to papers referenced by ``pairs``."""
        paper_ids = pairs.select(
            F.explode(F.array("src", "dst")).alias("paper_id")
        ).distinct()
        return PaperProfiles(
            materialize(
                self.table.join(materialize(paper_ids), "paper_id", "left_semi")
            ),
            self.weights,
        )

    def compare(
        self, pairs: DataFrame, how: str = "inner", **extra_columns: Column
    ) -> DataFrame:
        """Add the four symmetric ``FEATURES`` to each ``src, dst`` row.

        The dot products are not normalised. With ``how="left"``, pairs with an unknown paper are kept
        and their features are 0. ``extra_columns`` may reference the profiles' ``src_*`` and ``dst_*`` columns.
        """
        features = {
            "abstract_dot": self._dot("abstract", "src_abstract", "dst_abstract"),
            "title_dot": self._dot("title", "src_title", "dst_title"),
            "same_author": same_author(
                F.split("src_authors", ","), F.split("dst_authors", ",")
            ),
            "same_journal": same_journal("src_journal", "dst_journal"),
            **extra_columns,
        }
        joined = attach_endpoints_salted(pairs, self.table, how)
        return joined.select(
            *pairs.columns, *(value.alias(name) for name, value in features.items())
        )

    def cosines(self, pairs: DataFrame) -> DataFrame:
        """Add ``title_cosine`` and ``abstract_cosine``, which are 0 if either vector has zero norm."""

        def cosine_similarity(field: str) -> Column:
            norm_product = F.col(f"src_{field}_length") * F.col(f"dst_{field}_length")
            return ratio_or_zero(
                self._dot(field, f"src_{field}", f"dst_{field}"), norm_product
            ).alias(f"{field}_cosine")

        profiles_with_norms = self.table.withColumns(
            {
                f"{field}_length": F.sqrt(self._dot(field, field, field))
                for field in TEXT_FIELDS
            }
        )
        return attach_endpoints_salted(pairs, profiles_with_norms).select(
            *pairs.columns, *map(cosine_similarity, TEXT_FIELDS)
        )

    def _dot(self, field: str, counts_a: str, counts_b: str) -> Column:
        return _VECTOR_CODEC.dot(counts_a, counts_b, scale=self.weights.idf(field) ** 2)


def _store_profiles(papers: DataFrame, hasher: TermHasher) -> DataFrame:
    def pack_counts(field: str) -> Column:
        counts_column = f"{field}_counts"
        return _VECTOR_CODEC.pack(
            vectors.indices(counts_column), vectors.values(counts_column)
        ).alias(field)

    term_counts = hasher.count(normalize_papers(papers), TEXT_FIELDS)
    entries = author_entries("authors")
    authors = F.when(F.size(entries) > 0, F.array_join(entries, ",")).alias("authors")
    return materialize(
        term_counts.select(
            "paper_id", "pub_year", authors, "journal", *map(pack_counts, TEXT_FIELDS)
        )
    )


def with_shared_authors(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Add counts of matching raw author entries (``shared_raw``) and shared cleaned names (``shared_clean``)."""
    author_lists = papers.select(
        "paper_id",
        author_entries("authors").alias("entries"),
        author_names("authors").alias("names"),
    )
    return attach_endpoints_salted(pairs, author_lists).select(
        *pairs.columns,
        count_matching_entries("src_entries", "dst_entries").alias("shared_raw"),
        F.size(F.array_intersect("src_names", "dst_names"))
        .cast("long")
        .alias("shared_clean"),
    )


def with_citation_direction(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Add both publication years, their gap, and the inferred ``citing`` and ``cited`` paper ids."""
    pairs_with_years = attach_endpoints(
        pairs, papers.selectExpr("paper_id", "pub_year AS year")
    )
    year_columns = ("src_year", "dst_year")
    return pairs_with_years.select(
        *pairs.columns,
        *year_columns,
        year_gap(*year_columns).alias("year_gap"),
        citing_paper(*year_columns, "src", "dst").alias("citing"),
        cited_paper(*year_columns, "src", "dst").alias("cited"),
    )
