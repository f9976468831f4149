"""Token ids of many texts at once.

A byte-level vocabulary never joins a space and the letter after it with what stands before the
space, so texts can be cut there and every distinct piece is encoded once per batch. The result is
the same as encoding each text whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.columns import ranges, slices, text_bytes

#: Bytes that surely don't begin white space: C2 and E1 to E3 begin some Unicode spaces.
SOLID = np.ones(256, bool)
SOLID[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


#: How byte-level vocabularies split a text before joining bytes into tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else the next letter from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: White space as the pattern above has it, in runs that its engine can't be trusted with.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


class TextEncoder:
    """Encodes columns of text by a byte-level vocabulary, given as the content of its tokenizer JSON file.

    The content travels with the task, so executors need not see the file. Special tokens written in
    a text become their own ids, as the tokenizer itself has it.
    """

    def __init__(self, tokenizer_json: str):
        spec, letters = json.loads(tokenizer_json), byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def ids(self, text: str) -> list[int]:
        """Ids of one text."""
        found, at = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # A run is one piece, but for its last letter if a word follows, which may belong to that.
            end = space.end() - (space.end() < len(text))
            found += self.short_ids(text[at : space.start()]) + self.encoding._encode_single_piece(text[space.start() : end])
            at = end
        return found + self.short_ids(text[at:]) if at else self.short_ids(text)

    def short_ids(self, text: str) -> list[int]:
        """Ids of a text without very long white space."""
        if any(token in text for token in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of all texts start, in bytes, and the first piece of each text."""
        data, starts = text_bytes(column)
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[1 : len(data) - 1] = (data[1:-1] == 0x20) & SOLID[data[2:]]
            lasts = starts[1:][np.diff(starts) > 0] - 1
            cut[lasts] = False  # the letter after this space belongs to the next text
            cut[starts[:-1][np.diff(starts) > 0]] = True
        places = np.flatnonzero(cut)
        return places, np.searchsorted(places, starts)

    def encode(self, column: pa.Array, want_ids: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, ids per piece, where each piece starts in bytes, and the first piece of each text."""
        data, starts = text_bytes(column)
        places, first = self.pieces(column)
        if not len(places):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64), places, first
        ends = np.append(places, len(data)).astype(np.int64)
        coded = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        which = coded.indices.to_numpy()
        found = [self.ids(piece) for piece in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        counts = sizes[which]
        if not want_ids:
            return np.zeros(0, np.uint32), counts, places, first
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        return flat[ranges((np.cumsum(sizes) - sizes)[which], counts)], counts, places, first


def count_tokens(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of each text; null counts as empty."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer_json)
        for texts in batches:
            done = []
            for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 0, 16 << 20):
                _, counts, _, first = encoder.encode(part.column(0), want_ids=False)
                done.append(np.diff(np.append(0, np.cumsum(counts))[first]))
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *done]), pa.int64())

    return count(text)
