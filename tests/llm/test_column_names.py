"""Tests that operators accept arbitrary column names and preserve passthrough columns."""

from __future__ import annotations

import pytest

from citeweave.llm.decontamination import find_contamination
from citeweave.llm.language_model import SuffixTreeModel
from citeweave.llm.line_dedup import remove_repeated_lines
from citeweave.llm.mixing import plan_mix
from citeweave.llm.quality import assess_quality
from citeweave.llm.sharding import assign_shards
from citeweave.llm.simhash import near_duplicate_classes
from citeweave.llm.substring_dedup import remove_repeated_passages
from citeweave.llm.token_store import TokenStore
from citeweave.runtime import scratch_path
from tests.helpers import settings
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_store import definition


def contamination(table, id_column, text_column):
    benchmark = make_df(table.sparkSession, [(1, generate_text(1, 12))], "benchmark")
    return find_contamination(table, benchmark, text_column=text_column)


def language_model(table, id_column, text_column):
    return (
        SuffixTreeModel.fit(table, text_column=text_column)
        .score(table, text_column)
        .drop("base_score", "score")
    )


def mix(table, **columns):
    return plan_mix(table, {"web": 1}, **columns)


def quality(table, id_column, text_column):
    return assess_quality(table, text_column=text_column)


def shards(table, **columns):
    return assign_shards(table, 2, **columns)


def token_ids(table, **columns):
    return TokenStore.write(
        table, scratch_path(table.sparkSession, "tokens"), definition(), 2, **columns
    ).documents()


PASSTHROUGH_TRANSFORMS = [
    contamination,
    language_model,
    mix,
    quality,
    shards,
    remove_repeated_lines,
    remove_repeated_passages,
]


@pytest.mark.parametrize(
    "operator", [*PASSTHROUGH_TRANSFORMS, near_duplicate_classes, token_ids]
)
def test_column_name_conflicts_and_shuffle_joins_do_not_change_results(spark, operator):
    documents = make_df(
        spark,
        [
            (doc_id, generate_text(doc_id % 2, 40 + doc_id // 3), "web")
            for doc_id in range(5)
        ],
    )
    baseline_df = operator(documents, id_column="doc_id", text_column="text")
    output_columns = [
        name for name in baseline_df.columns if name not in documents.columns
    ]
    renamed_df = with_conflicting_columns(
        documents.toDF("my.id", "my text", "source"),
        "text",
        *map(str.upper, output_columns),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = sorted(
            operator(renamed_df, id_column="my.id", text_column="my text").collect()
        )
    for row, expected in zip(actual, sorted(baseline_df.collect()), strict=True):
        assert [row[name] for name in output_columns] == [
            expected[name] for name in output_columns
        ]
        assert not any(name.upper() in row for name in output_columns)
        assert (
            operator not in PASSTHROUGH_TRANSFORMS
            or [row[name] for name in CONFLICTING_COLUMN_NAMES]
            == CONFLICTING_COLUMN_NAMES
        )
