"""Tests that token IDs round-trip through the compressed store and match the tokenizer's output."""

from __future__ import annotations

import os
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citeweave.llm.grammar import Grammar
from citeweave.llm.queries import stored_token_ids
from citeweave.llm.token_store import TokenStore
from citeweave.llm.tokenizing import Encoder
from tests import helpers
from tests.llm.corpora import to_multiset, make_df, generate_text, read_rows

FRAGMENTS = [
    *"aZ7.,'s!é😀 \n\t\r\x00\x1c\x85\xa0   　",
    "  ",
    "'ll",
    "...",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()


@cache
def definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def both_encoders(name="byte_bpe_50k.json"):
    return Tokenizer.from_str(definition(name)), Encoder(definition(name))


def encode_with_reference_tokenizer(text):
    return [*both_encoders()[0].encode(text or "", add_special_tokens=False).ids, 2]


def test_documents_round_trip_in_doc_id_order(spark, corpus):
    stored = sorted(
        stored_token_ids(spark, corpus).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, np.array(encode_with_reference_tokenizer(text), "<u4"))
        for doc_id, text, _ in read_rows(corpus)
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored
    ) == to_multiset((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in expected)
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored), initial=0)
    )[:-1]
    assert stored == sorted(stored, key=lambda row: (row.doc_id is None, row.doc_id))


def test_reads_token_ranges_across_shards_and_parts(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 7, 50)) for doc_id in range(60)]
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = TokenStore.write(
            make_df(spark, rows[::-1]),
            str(tmp_path / "store"),
            definition(),
            2,
            shard_bytes=1000,
        )
    expected_ids = [
        token for _, text in rows for token in encode_with_reference_tokenizer(text)
    ]
    for start, stop in [
        (0, 1),
        (123, 4567),
        (len(expected_ids) - 5, len(expected_ids) + 9),
        (70, 70),
    ]:
        chunks = sorted(TokenStore(spark, store.path).between(start, stop).collect())
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
            == expected_ids[start:stop]
        )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        TokenStore.write(make_df(spark, rows), store.path, definition(), 2)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_cached_encoder_matches_reference_tokenizer(name, texts):
    reference_tokenizer, cached_encoder = both_encoders(name)
    ids, offsets = cached_encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([[0], [7], [0, 0, 0], [7, 70_000, 0]]), min_size=1, max_size=200
    ),
    st.data(),
)
def test_grammar_decompresses_arbitrary_ranges(phrases, data):
    ids = np.concatenate(phrases * data.draw(st.integers(1, 9)))
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_compresses_repeats_into_nested_rules_with_symbols_over_16_bits():
    ids = np.tile(np.random.default_rng(0).permutation(70_000), 8)
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert len(grammar.sequence) < 50 and grammar.lengths.max() >= 35_000
    assert (
        grammar.lengths[len(grammar.terminals) :]
        == grammar.lengths[grammar.rules].sum(axis=1)
    ).all()
    assert (grammar.expand(0, len(ids)) == ids).all()
    assert len(Grammar.compress(np.zeros(100_000, int)).to_bytes()) < 200
    assert len(Grammar.compress(np.tile(np.arange(1000), 8)).sequence) < 50
