"""Arrow text columns as byte arrays: slices of bounded size, word positions and word hashes, all vectorised."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES, SLICE_ROWS = 4 << 20, 50_000
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def random_words(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, n, np.uint64) | np.uint64(1)


BYTE_VALUES, PLACE_FACTORS = random_words(1, 256), random_words(2, 4096)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text starts (one entry more than texts)."""
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts whose texts (column number ``text``) hold about ``most`` bytes, of at most ``SLICE_ROWS`` rows; one longer text stands alone."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(text))[1])
        part, block = (np.cumsum(sizes) - sizes) // most, np.arange(len(sizes)) // SLICE_ROWS
        cuts = [0, *(np.flatnonzero(np.diff(part) | np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def words_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of bytes other than ASCII white space), and the first word number of each text."""
    inside = ~SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    edges = starts[:-1][np.diff(starts) > 0]
    before[edges] = False
    first = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges[1:] - 1] = False
    last = np.flatnonzero(inside & ~after) + 1
    return first, last, np.searchsorted(first, starts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; the words are those of :func:`words_of` over the same bytes."""
    if not len(first):
        return np.zeros(0, np.uint64)
    lengths = last - first
    begin = np.cumsum(lengths) - lengths
    letters = data[~SPACE[data]]
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(begin.astype(np.int32), lengths)
    place &= len(PLACE_FACTORS) - 1
    return mix(np.add.reduceat(BYTE_VALUES[letters] * PLACE_FACTORS[place], begin) + lengths.astype(np.uint64))


def gram_hashes(words: np.ndarray, n: int, seed: int = 3) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` neighbouring words; runs across texts are for the caller to leave out."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for j, factor in enumerate(random_words(seed, n)):
        total += words[j : j + count] * factor
    return mix(total)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, start + length), one range after another."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all rows of one key (column 0) are in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
