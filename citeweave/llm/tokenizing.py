"""Encoding batches of texts with a ``tokenizers`` definition, inside a task."""

from __future__ import annotations

import json
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from citeweave.llm.batches import iter_utf8_bytes, offsets

MAX_CACHED_PIECES = 1_300_000
PIECES_PER_CALL = 256

# Classes of bytes. Every white-space character outside ASCII starts with one of the doubtful bytes.
OTHER, ALPHANUMERIC, STOP, BLANK, CONTROL, DOUBTFUL = range(6)
BYTE_CLASSES = {
    **dict.fromkeys(range(0x20), CONTROL),
    **dict.fromkeys((string.ascii_letters + string.digits).encode(), ALPHANUMERIC),
    **dict.fromkeys(b".,", STOP),
    **dict.fromkeys(b" \n", BLANK),
    **dict.fromkeys(b"\xc2\xe1\xe2\xe3", DOUBTFUL),
}
CLASS_OF_BYTE = bytes(BYTE_CLASSES.get(byte, OTHER) for byte in range(256))


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE tokenizer never merges across the end of a word. For such a definition, texts are cut
    at those places and the library encodes each distinct piece once, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._piecewise = _splits_at_word_ends(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.min_scalar_type(len(self._token_bytes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all non-null ``texts`` end to end, and the offsets that bound each text's ids."""
        if not self._piecewise:
            strings = [text.decode(errors="replace") for text in iter_utf8_bytes(texts)]
            each = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            return np.fromiter(chain.from_iterable(each), self._id_type), offsets(
                np.array(list(map(len, each)))
            )

        data = b"".join(iter_utf8_bytes(texts))
        text_bounds = offsets(pc.binary_length(texts).to_numpy())
        cuts = _piece_bounds(data, text_bounds)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(cuts) - 1,
            [None, pa.py_buffer(cuts), pa.py_buffer(data)],
        )
        distinct = pieces.dictionary_encode()
        packed = pa.array(
            self._packed_ids(distinct.dictionary), pa.large_binary()
        ).take(distinct.indices)
        piece_bounds = (
            np.frombuffer(packed.buffers()[1], np.int64, len(cuts))
            // self._id_type.itemsize
        )
        ids = np.frombuffer(packed.buffers()[2], self._id_type, piece_bounds[-1])
        return ids, piece_bounds[np.searchsorted(cuts, text_bounds)]

    def _packed_ids(self, distinct: pa.Array) -> list[bytes]:
        if len(self._known) > MAX_CACHED_PIECES:
            self._known.clear()
        pieces = distinct.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, pieces))
        unknown = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            unknown, self._encode_pieces([pieces[index] for index in unknown])
        ):
            packed[index] = self._known[pieces[index]] = ids
        return packed

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode many pieces in each call, then tell their ids apart by the bytes that the tokens stand for."""
        strings = [piece.decode(errors="replace") for piece in pieces]
        flat = []
        for first in range(0, len(strings), PIECES_PER_CALL):
            call = [strings[first : first + PIECES_PER_CALL]]
            flat += self._tokenizer.encode_batch_fast(
                call, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(flat, self._id_type)
        piece_bounds = offsets(
            pc.binary_length(pa.array(strings, pa.large_string())).to_numpy()
        )
        bounds = (
            np.searchsorted(offsets(self._token_bytes[ids]), piece_bounds)
            * ids.itemsize
        )
        data = ids.tobytes()
        return [data[start:end] for start, end in pairwise(bounds.tolist())]


def _splits_at_word_ends(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= splitter.items()
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_one_piece, definition["added_tokens"]))
    )


def _is_one_piece(added_token: dict) -> bool:
    content = added_token["content"].encode()
    plain = not any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    return (
        plain
        and content.isascii()
        and set(content.translate(CLASS_OF_BYTE)) <= {OTHER, ALPHANUMERIC}
    )


def _piece_bounds(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Offsets at which the byte-level split pattern is sure to cut, whatever comes before or after."""
    classes = np.frombuffer(
        bytes([CONTROL] * 3) + data.translate(CLASS_OF_BYTE) + bytes([CONTROL]),
        np.uint8,
    )
    here = classes[3:]
    last = classes[2:-1]
    second_last = classes[1:-2]
    third_last = classes[:-3]
    after_visible = (
        (last < BLANK) & (second_last != DOUBTFUL) & (third_last != DOUBTFUL)
    )
    cuts = ((here == BLANK) & after_visible) | ((here == STOP) & (last == ALPHANUMERIC))
    cuts[text_bounds] = True
    return np.flatnonzero(cuts)
