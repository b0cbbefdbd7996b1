"""Heuristic quality filters based on Rae et al. (2021), defined as a table of thresholds.

The rules compile to a single projection of built-in expressions, with no shuffle or UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.columns import ratio_or_zero
from citeweave.llm.columns import (
    WORD_PATTERN,
    PassthroughColumns,
    let,
    named,
    text_of,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦]"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*\z"
REPEAT_WINDOW_WORDS = 3

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A range check on the statistic named by ``count``, optionally divided by the one named by ``per``.

    Both bounds are inclusive. A ratio with a zero denominator evaluates to 0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def passes(self, stats: Column) -> Column:
        """Return whether a struct of text statistics satisfies the rule."""
        value = (
            ratio_or_zero(stats[self.count], stats[self.per])
            if self.per
            else stats[self.count]
        )
        return value.between(self.at_least, self.at_most)


PROSE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("odd_word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("many_symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_list", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def assess_quality(
    documents: DataFrame,
    *,
    text_column: str = "text",
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``failed_rules`` (names, in rule order), ``kept`` (all rules passed) and the statistics available to rules:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``) and
      ``n_stop_words`` (words whose lowercase form is in ``stop_words``);
    * ``n_repeat_words``: words covered by a three-word window that occurs more than once in the text;
    * ``n_lines`` (non-blank lines), and among those ``n_dup_lines`` (duplicates of an earlier line),
      ``n_bullet_lines`` and ``n_ellipsis_lines``.

    All counts are 0 for a null or empty text. Each row is evaluated independently on its full text.
    """

    def apply_rules(stats: Column) -> Column:
        failures = F.array(
            *(F.when(~rule.passes(stats), rule.name) for rule in rules)
        ).cast("array<string>")
        return stats.withField("failed_rules", F.array_compact(failures))

    passthrough = PassthroughColumns(
        documents,
        verdict=let(_compute_text_stats(text_of(text_column), stop_words), apply_rules),
    )
    assessed = passthrough.rows.select(*passthrough.aliases, "verdict.*").withColumn(
        "kept", F.size("failed_rules") == 0
    )
    return passthrough.restore(assessed, *assessed.columns[len(passthrough.aliases) :])


def drop_low_quality(
    documents: DataFrame, *, text_column: str = "text", **options: Any
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality` with the given ``options``, unmodified."""
    passthrough = PassthroughColumns(documents, text=named(text_column))
    return passthrough.restore(
        assess_quality(passthrough.rows, **options).filter("kept")
    )


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    def build_stats(parsed_text: Column) -> Column:
        all_words = parsed_text["words"]
        lines = parsed_text["lines"]
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(all_words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _repeated_word_count(all_words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                _filter_matching_lines(lines, BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": F.size(
                _filter_matching_lines(lines, ELLIPSIS_LINE_PATTERN)
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = _filter_matching_lines(F.split(text, "\n"), WORD_PATTERN)
    return let(
        F.struct(words(text).alias("words"), non_blank_lines.alias("lines")),
        build_stats,
    )


def _filter_matching_lines(lines: Column, pattern: str) -> Column:
    return F.filter(lines, lambda line: line.rlike(pattern))


def _repeated_word_count(all_words: Column) -> Column:
    """Count words in repeated windows in O(n log n). Only windows with duplicate hashes are compared as strings."""
    shifts = range(REPEAT_WINDOW_WORDS)

    def pack_hash_and_start(start: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*(all_words[start + shift] for shift in shifts)), 32)
            + start
        )

    def extract_window(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(0x7FFFFFFF).cast("int")
        window_text = F.concat_ws(" ", *(all_words[start + shift] for shift in shifts))
        return F.struct(window_text.alias("words"), start.alias("start"))

    starts = F.sequence(F.lit(0), F.size(all_words) - REPEAT_WINDOW_WORDS)
    candidates = _filter_duplicates_by_key(
        F.transform(starts, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, extract_window), lambda window: window["words"]
    )
    word_positions = F.flatten(
        F.transform(
            duplicates,
            lambda window: F.array(*(window["start"] + shift for shift in shifts)),
        )
    )
    return F.when(
        F.size(all_words) > REPEAT_WINDOW_WORDS,
        F.size(F.array_distinct(word_positions)),
    ).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Equal keys must be adjacent once the items are sorted."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: key(item).isin(
                [key(F.get(sorted_items, index + offset)) for offset in (-1, 1)]
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
