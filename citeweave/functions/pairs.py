"""Column expressions for paper pairs: keys, deterministic sampling, journals, years and citation direction."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.columns import ColumnOrName, as_column, flag, floor_divide

# Centres of the three default year clusters: up to 1995, 1996 to 1999, and from 2000.
ERA_CENTRES = (1994.0, 1997.5, 2001.5)


def pair_key(src: ColumnOrName = "src", dst: ColumnOrName = "dst") -> Column:
    """Build the ordered key ``"src dst"``, skipping null ids."""
    return F.concat_ws(" ", src, dst)


def unordered_pair(src: ColumnOrName = "src", dst: ColumnOrName = "dst") -> Column:
    """Build an order-independent, null-safe key for a pair."""
    return F.sort_array(F.array(src, dst))


def deterministic_uniform(salt: str, seed: int, *keys: ColumnOrName) -> Column:
    """Hash the arguments to a uniform value in [0, 1) that is unaffected by row order and task retries.

    Different salts give independent values, even with the same seed.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}/{seed}"), *keys), 11) / float(
        1 << 53
    )


def count_unordered_pairs(count: ColumnOrName) -> Column:
    """Return the number of unordered pairs among ``count`` items."""
    count = as_column(count)
    return floor_divide(count * (count - 1), 2)


def same_journal(journal_a: ColumnOrName, journal_b: ColumnOrName) -> Column:
    """Return 1 if both journals are non-null and equal, otherwise 0."""
    return flag(as_column(journal_a) == as_column(journal_b))


def same_cluster(cluster_a: ColumnOrName, cluster_b: ColumnOrName) -> Column:
    """Return 1 if both year clusters are non-null and equal, otherwise 0."""
    return flag(as_column(cluster_a) == as_column(cluster_b))


def nearest_centre(
    year: ColumnOrName, centres: Sequence[float] = ERA_CENTRES
) -> Column:
    """Return the zero-based index of a year's nearest centre in ascending order. Ties go to the earlier centre."""
    year = as_column(year)
    cluster = F.when(year.isNotNull(), 0)
    for earlier, later in pairwise(sorted(centres)):
        cluster += flag(year > (earlier + later) / 2)
    return cluster


def year_gap(year_a: ColumnOrName, year_b: ColumnOrName) -> Column:
    """Return the absolute difference between two years."""
    return F.abs(as_column(year_a).cast("long") - as_column(year_b))


def citing_paper(
    year_a: ColumnOrName, year_b: ColumnOrName, id_a: ColumnOrName, id_b: ColumnOrName
) -> Column:
    """Return the id of the newer paper: ``id_a`` on a tie, null if either year is null."""
    a_is_older = as_column(year_a) < as_column(year_b)
    return F.when(a_is_older, as_column(id_b)).when(~a_is_older, as_column(id_a))


def cited_paper(
    year_a: ColumnOrName, year_b: ColumnOrName, id_a: ColumnOrName, id_b: ColumnOrName
) -> Column:
    """Return the id of the older paper: ``id_b`` on a tie, null if either year is null."""
    return citing_paper(year_a, year_b, id_b, id_a)
