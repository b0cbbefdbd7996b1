"""Tests for column expressions and text features, checked against hand-computed values and MLlib stages."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from citeweave.functions import authors, columns, pairs, sets, text, vectors
from citeweave.functions.packed import SparseVectorCodec
from citeweave.operators.comparison import PaperProfiles
from citeweave.operators.evaluation import evaluate_predictions
from citeweave.operators.tfidf import TermHasher, TextWeights, fit_text_weights
from citeweave.sources.catalog import PAPER_SCHEMA, Catalog
from tests.awkward import EDGE_CASE_TEXTS
from tests.helpers import make_timestamp, settings


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn("value")).collect()]

    return apply_to_values


def test_tokens_match_mllib_tokenizer(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A  b ",
        "ΟΔΟΣ İstanbul",
        "ends in a line separator  ",
        "no break",
    ]
    df = spark.createDataFrame([(value,) for value in texts], "value string")
    tokenizer = Tokenizer(inputCol="filled", outputCol="theirs")
    tokenized_df = tokenizer.transform(
        df.withColumn("filled", text.fill_missing("value"))
    )
    for actual, expected in tokenized_df.select(
        text.tokens("value"), "theirs"
    ).collect():
        assert actual == expected


def test_parses_author_lists(evaluate):
    author_lists = ["a,b,", "", ",", ",a", None, "A, a ,B"]
    assert evaluate(authors.author_entries, author_lists) == [
        ["a", "b"],
        [""],
        [],
        ["", "a"],
        None,
        ["A", " a ", "B"],
    ]
    assert evaluate(authors.author_names, author_lists) == [
        ["a", "b"],
        [],
        [],
        ["a"],
        [],
        ["a", "b"],
    ]


def test_normalizes_and_abbreviates_author_names(evaluate):
    # All names are made up for the test.
    assert evaluate(authors.name_form, ["é.å.o'neil-roy", "???"]) == [
        "e a o'neil-roy",
        "???",
    ]
    abbreviations = evaluate(
        authors.shortened_forms, ["jo anna vorn", "j vorn", "vorn"]
    )
    assert abbreviations == [["jo vorn", "j vorn", "j a vorn"], [], None]


def test_parse_int_accepts_only_decimal_32_bit_integers(evaluate):
    assert evaluate(columns.parse_int, [" 1999 ", "-1", "+7", "007", "2147483647"]) == [
        1999,
        -1,
        7,
        7,
        2147483647,
    ]
    assert set(
        evaluate(
            columns.parse_int,
            ["199x", "1.0", "1e3", "", "2147483648", "1 2", "١٢", None],
        )
    ) == {None}


def test_nearest_centre(evaluate):
    assert evaluate(
        pairs.nearest_centre, [-5, 1995, 1996, 1999, 2000, None], "int"
    ) == [0, 0, 1, 1, 2, None]


def test_utc_date_ignores_session_time_zone(spark, evaluate):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = evaluate(
            columns.utc_date,
            [make_timestamp(23.9), make_timestamp(24), make_timestamp(-300_000.5)],
            "timestamp",
        )
    assert dates == [
        date(2003, 10, 1),
        date(2003, 10, 2),
        make_timestamp(-300_000.5).date(),
    ]


def test_jaccard_distance_threshold_is_exclusive(spark):
    df = spark.sql("SELECT sequence(0, 5) AS a, sequence(3, 9) AS b")
    assert df.select(
        sets.is_within_jaccard_distance("a", "b", 0.7),
        sets.is_within_jaccard_distance("a", "b", 0.71),
    ).first() == (False, True)
    with pytest.raises(ValueError, match="max_distance"):
        sets.similarity_bound(1.5)


def test_metrics_match_mllib_evaluator(spark):
    outcomes = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    predictions = spark.createDataFrame(outcomes, "label double, prediction double")
    metrics = evaluate_predictions(predictions).first()
    assert metrics.weighted_f1 == pytest.approx(
        MulticlassClassificationEvaluator().evaluate(predictions)
    )
    assert (metrics.weighted_f1, metrics.binary_f1) == pytest.approx(
        (0.703030, 0.666667), abs=1e-6
    )
    empty_metrics = evaluate_predictions(predictions.limit(0)).first()
    assert (
        empty_metrics.precision,
        empty_metrics.binary_f1,
        empty_metrics.weighted_f1,
    ) == (None, 0, None)


def test_vectors_and_dot_products_match_mllib_pipeline(spark, awkward_catalog):
    papers = Catalog(spark, awkward_catalog).papers.select("paper_id", "abstract")
    remover = StopWordsRemover(inputCol="tokens", outputCol="kept")
    stages = [
        Tokenizer(inputCol="abstract", outputCol="tokens"),
        remover,
        HashingTF(inputCol="kept", outputCol="counts", numFeatures=1000),
        IDF(inputCol="counts", outputCol="vector"),
    ]
    filled_df = papers.fillna("")
    expected = dict(
        Pipeline(stages=stages)
        .fit(filled_df)
        .transform(filled_df)
        .select("paper_id", "vector")
        .collect()
    )

    term_counts_df, weights = fit_text_weights(
        papers, TermHasher(tuple(remover.getStopWords())), ["abstract"]
    )
    for paper, vector in (
        weights.weigh(term_counts_df).select("paper_id", "abstract_weights").collect()
    ):
        assert vector.toArray() == pytest.approx(expected[paper].toArray())

    codec = SparseVectorCodec("uint16", "uint32")
    squared_idf = weights.idf("abstract") ** 2
    packed = codec.pack(
        vectors.indices("abstract_counts"), vectors.values("abstract_counts")
    )
    packed_df = term_counts_df.select("paper_id", packed)
    pairs_df = packed_df.toDF("a", "x").join(
        packed_df.toDF("b", "y"), F.col("a") <= F.col("b")
    )
    for a, b, product in pairs_df.select(
        "a", "b", codec.dot("x", "y", squared_idf)
    ).collect():
        assert product == pytest.approx(expected[a].dot(expected[b]))


def test_packed_vectors_support_large_indices_empty_lists_and_nulls(spark):
    codec = SparseVectorCodec("int64", "float64")
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "slice(array(id, shiftleft(1L, 52) + id % 7), 1, int(id % 3)) AS indices"
    )
    vector = codec.pack("indices", F.array_repeat(F.col("id") / 2, F.size("indices")))
    df = df.withColumn("a", vector).withColumn(
        "b", F.when(F.col("id") % 5 > 0, F.col("a"))
    )
    result_df = df.select("id", "indices", codec.indices("a"), codec.dot("a", "b"))
    for row_id, indices, unpacked, product in result_df.collect():
        assert unpacked == indices
        assert product == (len(indices) * row_id**2 / 4 if row_id % 5 else 0)


@pytest.mark.parametrize("buckets", [1000, 1 << 20])
def test_long_text_is_compared_without_truncation(spark, buckets):
    abstracts = {"1": "gauge " * 70_000 + "torus", "2": "torus gauge", "3": "other"}
    papers = spark.createDataFrame(
        [(key, 2000, None, None, None, abstracts[key]) for key in abstracts],
        PAPER_SCHEMA,
    )
    features_df = PaperProfiles.fit(papers, [], buckets).compare(
        spark.sql("SELECT '1' AS src, '2' AS dst")
    )
    assert features_df.first().abstract_dot == pytest.approx(
        70_001 * math.log(4 / 3) ** 2, rel=1e-12
    )


@pytest.mark.parametrize("stop_words", [(), ("the", "it's")])
def test_text_weights_save_load_round_trip(
    spark, awkward_catalog, tmp_path, stop_words
):
    weights = TextWeights.fit(
        Catalog(spark, awkward_catalog).papers, TermHasher(stop_words, 37)
    )
    weights.save(spark, str(tmp_path / "weights"))
    loaded = TextWeights.load(spark, str(tmp_path / "weights"))
    assert (loaded.hasher, loaded.paper_count) == (weights.hasher, weights.paper_count)
    assert all(
        (loaded.idf(field) == weights.idf(field)).all() for field in weights.fields
    )
