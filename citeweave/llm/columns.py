"""Column expressions and aliasing helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class PassthroughColumns:
    """Passes input columns through an operator under temporary aliases to avoid name collisions.

    ``rows`` contains those ``aliases`` and the operator's ``working_columns``. The aliases remain
    top-level columns, so the optimizer can prune any that the caller does not use.
    """

    def __init__(self, df: DataFrame, /, **working_columns: Column) -> None:
        self.aliases = {
            f"_carried_{index}": name for index, name in enumerate(df.columns)
        }
        self.rows = df.select("*", *working_columns.values()).toDF(
            *self.aliases, *working_columns
        )

    def leave_behind(self, column: str) -> None:
        """Exclude an input column from the passthrough, matching its name case-insensitively."""
        self.aliases = {
            alias: name
            for alias, name in self.aliases.items()
            if name.lower() != column.lower()
        }

    def restore(self, df: DataFrame, /, *outputs: str) -> DataFrame:
        """Restore the original column names and append ``outputs``, which replace input columns of the same name."""
        output_names = {name.lower() for name in outputs}
        restored = [
            F.col(alias).alias(name)
            for alias, name in self.aliases.items()
            if name.lower() not in output_names
        ]
        return df.select(*restored, *outputs)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the :func:`words` in ``text``."""
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    A plain alias gives no such guarantee: the optimizer may inline its expression into a filter or
    into a lambda, where it would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def exclusive_running_sum(
    column: Column | str, partition_by: Sequence[str], order: Sequence[str]
) -> Column:
    """Return the running sum of ``column`` within each window partition, excluding the current row."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))
