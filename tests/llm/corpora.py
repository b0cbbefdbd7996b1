"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = "ba ché do fu gri ho ju ka lö mi no pe ra si tu".split()
# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "id row digest position count group unit slab rank found head verdict _route _carried_0 a.`b".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random pseudo-words interleaved with English stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if index % 4 == 0
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for index in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


EDGE_CASE_DOCUMENTS = [
    (901, None, "web"),
    (902, "", None),
    (903, " \t\n\x0b\x0c\r", "web"),
    (904, "one", "books"),
    (905, "İSTANBUL Ärger ÉTÉ x \x1c\x00 😀 KK", "books"),
    (906, "ha " * 90, "web"),
    (907, generate_text(907, 40_000), "books"),
    (908, generate_text(908, 70), "web"),
    (908, generate_text(908, 70), "web"),
    (908, generate_text(909, 75), None),
    (None, generate_text(910, 70), "web"),
    (None, None, None),
    (-5, "\n\n" + generate_text(910, 70).replace("\n", "\r\n") + "\n", "Web"),
]


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus table's schema. Missing trailing fields are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    """Build a DataFrame from rows using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables and return the corpus path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str = "documents") -> list[tuple]:
    """Read a corpus table as tuples."""
    table = pq.read_table(f"{folder}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a literal column for each conflicting or extra name, using the name as its value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER if lower else {})
    )


def get_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length ``n``."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
