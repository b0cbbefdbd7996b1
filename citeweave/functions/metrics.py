"""Precision, recall and F1 as expressions over counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.columns import ColumnOrName, as_column, ratio_or_zero, total

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(weight_col: ColumnOrName | None = None) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over the 0/1 columns ``label`` and ``prediction``.

    Rows are weighted by ``weight_col`` if given; otherwise each row counts once.
    """
    weight = F.lit(1) if weight_col is None else as_column(weight_col)
    return [
        total(
            F.when(F.expr(f"label = {actual} AND prediction = {predicted}"), weight)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def f1_score(
    hits: ColumnOrName, predicted: ColumnOrName, truth: ColumnOrName
) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if there are no true positives."""
    return ratio_or_zero(2 * as_column(hits), as_column(predicted) + as_column(truth))


def retrieval_scores(
    hits: ColumnOrName = "hits",
    predicted: ColumnOrName = "predicted",
    truth: ColumnOrName = "truth",
) -> dict[str, Column]:
    """Return expressions for ``precision``, ``recall`` (each null on a zero divisor) and ``f1``."""
    return {
        "precision": F.try_divide(hits, predicted),
        "recall": F.try_divide(hits, truth),
        "f1": f1_score(hits, predicted, truth),
    }


def classification_scores() -> dict[str, Column]:
    """Return the classification metrics derived from the :func:`confusion_counts` columns.

    ``binary_f1`` is the F1 of the positive (linked) class. ``weighted_f1`` averages both classes' F1,
    weighted by support, and is null for empty input.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    positives, negatives = tp + fn, tn + fp
    positive_f1 = f1_score(tp, tp + fp, positives)
    negative_f1 = f1_score(tn, tn + fn, negatives)
    return {
        "test_rows": positives + negatives,
        "actual_links": positives,
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, positives),
        "binary_f1": positive_f1,
        "weighted_f1": F.try_divide(
            positives * positive_f1 + negatives * negative_f1, positives + negatives
        ),
    }
