"""Near-duplicate detection by SimHash (Charikar, STOC 2002) and multi-index hashing (Norouzi et al., CVPR 2012).

Two fingerprints within Hamming distance r differ in at most r // 2 bits of their lower half, or in at
most (r - 1) // 2 bits of their upper half. Each distinct fingerprint is therefore indexed by both halves
and probes those two small Hamming balls, and candidates are verified on all 64 bits. Oversized buckets are
never compared pairwise: they are recursively re-indexed on the bits that are not yet part of the bucket key.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from citeweave.llm.batches import iter_utf8_bytes
from citeweave.llm.columns import PassthroughColumns, named, text_of
from citeweave.operators.graph.components import label_components
from citeweave.operators.joins import lookup, union_all
from citeweave.operators.ordering import top_k
from citeweave.runtime import (
    drop_scratch_tables,
    materialize,
    materialize_and_count,
    materialize_with_cleanup,
)

HASH_SEED = 42
SEGMENT_WIDTHS = (32, 16, 8, 4, 2, 1)
BUCKET_KEY_COLUMNS = ["open_from", "key"]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle is counted. A text shorter than
    ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 64), bool)
        for row, text in enumerate(iter_utf8_bytes(texts)):
            words = text.lower().split()
            shingles = map(
                b" ".join,
                zip(
                    *(words[shift:] for shift in range(min(shingle_words, len(words))))
                ),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            bits[row] = bit_counts > len(hashes) // 2
        return pa.array(np.packbits(bits).view("<i8"))

    return simhash(text)


def near_duplicate_classes(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the id, ``fingerprint`` (a long) and ``component_id`` of each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Texts with no words and rows with null or duplicate ids
    are handled like any others; ``component_id`` is null only if every id in the component is null.
    """
    signed = _compute_fingerprints(documents, id_column, text_column, shingle_words)
    components = lookup(
        signed,
        materialize_with_cleanup(_find_representatives, signed, max_distance).drop(
            "row"
        ),
        "fingerprint",
    )
    return components.select(
        F.col("row.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, unmodified, per :func:`near_duplicate_classes` component: the one with the smallest id.

    Null ids sort last, and ties on id are broken by content hashes.
    """
    signed = _compute_fingerprints(documents, id_column, text_column, shingle_words)
    representatives = (
        materialize_with_cleanup(_find_representatives, signed, max_distance)
        .filter("row = leader")
        .select("row")
    )
    drop_scratch_tables(signed)
    content_hash = F.xxhash64(F.struct("*").cast("string"))
    # Cast to the exact type of the stored keys so that the ranking and the join share one shuffle of the texts.
    row_key = _row_key(id_column, text_column).cast(
        representatives.schema["row"].dataType
    )
    passthrough = PassthroughColumns(documents, row=row_key, contents=content_hash)
    deduplicated = top_k(passthrough.rows, ["row"], ["contents"], 1)
    return passthrough.restore(deduplicated.join(representatives, "row", "left_semi"))


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 128
) -> DataFrame:
    """Return all pairs ``src < dst`` of the distinct longs in ``fingerprint`` within Hamming distance ``max_distance``.

    ``max_bucket_size`` caps the number of fingerprints compared with each probe; it does not affect the result.
    """
    if max_distance < 0 or max_bucket_size < 2:
        raise ValueError(
            "The distance must not be negative, and a bucket must hold at least two fingerprints."
        )
    index = fingerprints.selectExpr("fingerprint AS other", "0 AS open_from")
    probes = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS target", "0 AS open_from"
    )
    candidates = []
    for width in SEGMENT_WIDTHS:
        index, probes = _expand_index(index, width), _expand_probes(
            probes, width, max_distance
        )
        bucket_sizes = index.groupBy(BUCKET_KEY_COLUMNS).count()
        oversized, oversized_count = materialize_and_count(
            bucket_sizes.filter(F.col("count") > max_bucket_size).select(
                BUCKET_KEY_COLUMNS
            )
        )
        candidates.append(
            probes.join(
                lookup(index, oversized, BUCKET_KEY_COLUMNS, "left_anti"),
                BUCKET_KEY_COLUMNS,
            )
        )
        if not oversized_count:
            break
        index, probes = (
            materialize(lookup(df, oversized, BUCKET_KEY_COLUMNS, "left_semi"))
            for df in (index, probes)
        )
    return (
        union_all(candidates)
        .filter(
            f"bit_count(fingerprint ^ other) <= {max_distance} AND (target <> fingerprint OR fingerprint < other)"
        )
        .selectExpr(
            "least(fingerprint, other) AS src", "greatest(fingerprint, other) AS dst"
        )
        .distinct()
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash that sorts by id, nulls last."""
    doc_id = named(id_column)
    digest = F.xxhash64(text_of(text_column))
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("id"), digest.alias("digest")
    )


def _compute_fingerprints(
    documents: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    signature = fingerprint(text_of(text_column), shingle_words)
    return materialize(
        documents.select(_row_key(id_column, text_column), signature).toDF(
            "row", "fingerprint"
        )
    )


def _find_representatives(signed: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum row key (``row``) and that of its component (``leader``)."""
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("row").alias("row")))
    nodes = distinct.withColumn("node", F.col("fingerprint"))
    labeled = materialize(
        label_components(nodes, hamming_links(distinct, max_distance))
    )
    representatives = labeled.groupBy("label").agg(F.min("row").alias("leader"))
    return lookup(labeled, representatives, "label").select(
        "fingerprint", "row", "leader"
    )


def _extend_bucket_key(
    df: DataFrame, bits_column: str, width: int, *extra_columns: str
) -> DataFrame:
    """Add the selected ``half`` of each row's unindexed bits to its bucket key, leaving ``width`` bits unindexed."""
    narrowed = df.selectExpr(
        bits_column, *extra_columns, f"open_from + (1 - half) * {width} AS open_from"
    )
    return narrowed.selectExpr(
        "*", f"{bits_column} & ~shiftleft({(1 << width) - 1}L, open_from) AS key"
    )


def _expand_index(index: DataFrame, width: int) -> DataFrame:
    return _extend_bucket_key(
        index.selectExpr("other", "open_from", "explode(array(0, 1)) AS half"),
        "other",
        width,
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe's ``target`` with the bit flips in either half needed to cover its remaining distance budget."""
    flips = [
        f"struct({half}, {sum(1 << bit for bit in bits)}L, {2 * radius + half})"
        for half in (0, 1)
        for radius in range((max_distance - half) // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    flipped = (
        probes.selectExpr(
            "*", f"inline(array({', '.join(flips)})) AS (half, flip, need)"
        )
        .filter(f"need <= {max_distance} - bit_count(fingerprint ^ target)")
        .withColumn(
            "flipped", F.expr(f"target ^ shiftleft(flip, open_from + half * {width})")
        )
        # Flips are symmetric, so probe each pair only from the side whose value the first flip decreases.
        .filter("target <> fingerprint OR flipped <= fingerprint")
        .withColumn("target", F.col("flipped"))
    )
    return _extend_bucket_key(flipped, "target", width, "fingerprint")
