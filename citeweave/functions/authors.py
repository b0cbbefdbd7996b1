"""Column expressions for parsing and comparing comma-separated author lists."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.columns import ColumnOrName, as_column, flag
from citeweave.functions.text import fill_missing, split_drop_trailing_empty

# Maps each accented Latin letter to its ASCII base letter.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def author_entries(authors: ColumnOrName) -> Column:
    """Split an author list, preserving case and spaces and dropping trailing empty entries. Null stays null."""
    return split_drop_trailing_empty(as_column(authors), ",")


def author_names(authors: ColumnOrName) -> Column:
    """Return the distinct non-empty names, lower-cased and trimmed. Null input yields an empty array."""
    names = F.transform(
        F.split(F.lower(fill_missing(authors)), ","), lambda name: F.trim(name)
    )
    return F.array_except(names, F.array(F.lit("")))


def name_form(name: ColumnOrName) -> Column:
    """Normalize a lower-case name to words and initials separated by single spaces.

    Accents and punctuation are removed, except for apostrophes and hyphens within or after a word.
    A name without any letter or digit is returned unchanged.
    """
    unaccented = F.translate(
        name, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    parts = F.regexp_extract_all(
        unaccented, F.lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}'-]*"), 0
    )
    return F.coalesce(F.nullif(F.array_join(parts, " "), F.lit("")), name)


def shortened_forms(form: ColumnOrName) -> Column:
    """Return the abbreviated variants of a :func:`name_form`, excluding the input itself.

    Each variant is the surname preceded by the first given name, its initial, or all initials.
    """
    parts = F.split(form, " ")
    initials = F.transform(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: F.substring(part, 1, 1)
    )
    given_name_variants = F.array(
        parts[0], F.substring(parts[0], 1, 1), F.array_join(initials, " ")
    )
    variants = F.transform(
        given_name_variants,
        lambda name: F.concat_ws(" ", name, F.element_at(parts, -1)),
    )
    return F.when(F.size(parts) > 1, F.array_except(variants, F.array(form)))


def same_author(entries_a: ColumnOrName, entries_b: ColumnOrName) -> Column:
    """Return 1 if two author arrays overlap, or 0 if they do not or either is null."""
    return flag(F.arrays_overlap(entries_a, entries_b))


def count_matching_entries(entries_a: ColumnOrName, entries_b: ColumnOrName) -> Column:
    """Count the pairs of equal entries across two arrays, including duplicates. Return 0 if either is null."""

    def count_occurrences(entries: ColumnOrName, entry: Column) -> Column:
        return (F.size(entries) - F.size(F.array_remove(entries, entry))).cast("long")

    zero = F.lit(0).cast("long")
    match_count = F.aggregate(
        F.array_intersect(entries_a, entries_b),
        zero,
        lambda acc, entry: acc
        + count_occurrences(entries_a, entry) * count_occurrences(entries_b, entry),
    )
    return F.coalesce(match_count, zero)
