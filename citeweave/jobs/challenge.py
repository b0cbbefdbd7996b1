"""Build the classification job's training and test files from a complete citation network."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citeweave.functions.pairs import deterministic_uniform
from citeweave.operators.sampling import HELD_OUT_SHARE, SEED, challenge_pairs
from citeweave.runtime import materialize
from citeweave.sources.text_files import write_pairs


def build_challenge_sets(
    papers: DataFrame,
    citations: DataFrame,
    output_path: str,
    test_fraction: float = HELD_OUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write labelled pairs to ``output_path/train`` and unlabelled pairs to ``output_path/test``.

    Row order is randomized first, so line position in the test file does not leak the label.
    Return all pairs with their fold and label.
    """
    pairs = challenge_pairs(papers, citations, test_fraction, seed)
    pairs = materialize(
        pairs.repartition("src", "dst").sortWithinPartitions(
            deterministic_uniform("line", seed, "src", "dst")
        )
    )
    write_pairs(
        pairs.filter("fold = 'train'").select("src", "dst", "label"),
        f"{output_path}/train",
    )
    write_pairs(
        pairs.filter("fold = 'test'").select("src", "dst"), f"{output_path}/test"
    )
    return pairs
