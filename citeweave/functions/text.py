"""Tokenization and stop word removal for titles and abstracts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.columns import ColumnOrName, as_column

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def fill_missing(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only ASCII whitespace."""
    return ~fill_missing(text).rlike(r"\S")


def split_drop_trailing_empty(
    text: Column, separators: str, lower: bool = False
) -> Column:
    """Split on each separator character and drop trailing empty strings.

    Leading and interior empty strings are kept. Empty text yields ``[""]``; separator-only text yields ``[]``.
    """
    pattern = (
        "[" + "".join(f"\\x{ord(character):02x}" for character in separators) + "]"
    )
    trimmed = F.rtrim(text, F.lit(separators))
    parts = F.split(F.lower(trimmed) if lower else trimmed, pattern)
    return F.when(
        text.rlike(rf"\A{pattern}+\z"), F.array().cast("array<string>")
    ).otherwise(parts)


def tokens(text: ColumnOrName) -> Column:
    """Split text into lower-case tokens like MLlib's ``Tokenizer``, treating null as an empty string."""
    return split_drop_trailing_empty(fill_missing(text), WHITE_SPACE, lower=True)


def is_in_word_list(token: Column, word_list: Collection[str]) -> Column:
    """Check whether a token is in ``word_list``."""
    return token.isin(list(word_list))


def remove_stop_words(token_list: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Drop stop words from a token array, preserving order and duplicates."""
    if not stop_words:
        return as_column(token_list)
    return F.filter(token_list, lambda token: ~is_in_word_list(token, stop_words))


def words(text: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Return lower-case tokens, excluding empty tokens and stop words. Null input yields an empty array."""
    return remove_stop_words(
        F.split(F.lower(fill_missing(text)), r"\s"), ("", *stop_words)
    )


def needs_cleaning(text: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Check whether text contains upper-case letters or stop words. Null input yields false."""
    text = fill_missing(text)
    return (text != F.lower(text)) | F.exists(
        F.split(text, r"\s"), lambda token: is_in_word_list(token, stop_words)
    )
