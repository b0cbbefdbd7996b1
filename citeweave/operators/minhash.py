"""MinHash signatures and a MinHash-based approximate similarity join (Broder, 1997)."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.ml.feature import MinHashLSH
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions import vectors
from citeweave.functions.columns import constant_array
from citeweave.functions.sets import similarity_bound
from citeweave.operators.set_join import (
    SetGroups,
    exact_prefix_length,
    prefix_filter_join,
)

# The modulus of MLlib's MinHashLSH and its default seed on the JVM; PySpark's own default changes per process.
PRIME = 2038074743
SEED = 328749633
SIGNATURE_LENGTH = 45

FALSE_NEGATIVE_RATE = 0.05
# Larger sets all use the asymptotic sketch size, which is sufficient for any set size.
MAX_TABULATED_SET_SIZE = 100


def compute_signatures(
    papers: DataFrame,
    vector_col: str,
    num_hashes: int = SIGNATURE_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Compute MinHash signatures over the positive entries of a sparse ``vector_col``, skipping papers with none.

    The result has one row per ``paper_id`` and ``slot``, with the slot's ``coef_a`` and ``coef_b`` and
    the minimum of ``((1 + index) * coef_a + coef_b) % PRIME`` as ``min_hash``. The fraction of slots in
    which two papers match estimates their Jaccard similarity.
    """
    # MLlib's coefficients are private, so recover them from the hashes of the sets {0} and {1}.
    unit_vectors = papers.sparkSession.sql(
        "VALUES (0, array(1, 0)), (1, array(0, 1)) AS units(index, entries)"
    )
    unit_vectors = unit_vectors.withColumn(vector_col, array_to_vector("entries"))
    model = MinHashLSH(
        inputCol=vector_col, outputCol="hashes", numHashTables=num_hashes, seed=seed
    ).fit(unit_vectors)
    hashes = F.transform(
        "hashes", lambda hash_vector: vectors.values(hash_vector)[0].cast("long")
    )
    unit_hashes = {
        index: np.array(values)
        for index, values in model.transform(unit_vectors)
        .select("index", hashes)
        .collect()
    }
    coef_a = (unit_hashes[1] - unit_hashes[0]) % PRIME
    coef_b = (unit_hashes[0] - coef_a) % PRIME

    hashed_papers = model.transform(
        papers.filter(F.array_max(vectors.values(vector_col)) > 0)
    )
    return hashed_papers.select(
        "paper_id", F.posexplode(hashes).alias("slot", "min_hash")
    ).select(
        "paper_id",
        "slot",
        constant_array(coef_a, "bigint")[F.col("slot")].alias("coef_a"),
        constant_array(coef_b, "bigint")[F.col("slot")].alias("coef_b"),
        "min_hash",
    )


def sketch_size(set_size: int, threshold: Fraction, max_miss_rate: float) -> int:
    """Return the smallest k for which a bottom-k sketch misses a similar set with probability at most ``max_miss_rate``."""
    max_unshared = set_size - math.floor(set_size * threshold) - 1
    return next(
        k
        for k in range(1, set_size + 1)
        if math.comb(max_unshared, k) <= max_miss_rate * math.comb(set_size, k)
    )


def likely_similar_groups(
    groups: SetGroups,
    max_distance: float,
    miss_rate: float = FALSE_NEGATIVE_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Approximate :func:`~citeweave.operators.set_join.similar_groups` using bottom-k sketches.

    Each set is indexed by its smallest hashes, by default at most ten regardless of its size.
    Candidate pairs are verified on the full sets, so there are no false positives. A similar pair is
    missed with probability at most ``miss_rate``, and a highly similar one far less often. Sets with
    duplicates use the exact join's prefix length, since one miss there would lose many pairs.
    """
    threshold = similarity_bound(max_distance)
    if not threshold:
        raise ValueError("MinHash needs a distance bound below 1.")
    # The smaller set of a pair shares a larger fraction of its terms, so it needs less of the error budget.
    error_budgets = [
        (threshold, 0.8 * miss_rate),
        (2 * threshold / (1 + threshold), 0.2 * miss_rate),
    ]
    set_sizes = range(1, MAX_TABULATED_SET_SIZE + 1)
    k_by_set_size = constant_array(
        max(sketch_size(size, *budget) for budget in error_budgets)
        for size in set_sizes
    )
    asymptotic_k = max(
        math.ceil(math.log(rate) / math.log(1 - overlap))
        for overlap, rate in error_budgets
    )
    num_hashes = F.coalesce(
        F.try_element_at(k_by_set_size, F.size("terms")), F.lit(asymptotic_k)
    )
    prefix_length = F.when(F.col("copies") == 1, num_hashes).otherwise(
        exact_prefix_length(threshold)
    )

    # The hash is a bijection on a single 32-bit integer, so it permutes the terms without collisions.
    hashes = F.sort_array(F.transform("terms", lambda term: F.hash(F.lit(seed), term)))
    return prefix_filter_join(groups, threshold, hashes, prefix_length)
