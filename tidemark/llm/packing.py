"""Packing of tokenised documents into sequences of one length.

Only the histogram of piece lengths reaches the driver, which has one entry per length whatever the
number of documents. There, patterns of two or three lengths that fill a sequence exactly are
enumerated, non-negative least squares fits how often each should be used, the counts are rounded,
and the pieces left over are packed best-fit, longest first. The tasks then look up each piece's
place in that plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import slices
from tidemark.llm.tokens import TextEncoder
from tidemark.session import shared_dir

PIECES = "id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, which ends with ``end_id``.

    Only documents longer than ``capacity`` are cut; the first piece takes what doesn't fill a whole
    one. ``nth`` numbers the pieces of one length within their task. A null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = TextEncoder(tokenizer_json), TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches, 1, 16 << 20):
            ids, counts, _, first = encoder.encode(batch.column(1))
            bounds = np.append(0, np.cumsum(counts))[first]
            rows = []
            for key, a, b in zip(batch.column(0).to_pylist(), bounds, bounds[1:]):
                whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(whole) % capacity or min(capacity, len(whole)), len(whole), capacity), len(whole)]
                for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((key, k, i, j - i, zlib.crc32(whole[i:j].tobytes()), task, seen[j - i]))
                    seen[j - i] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))], PIECES.replace(",", "").split()[::2])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(run, PIECES)


def filling_patterns(lengths: np.ndarray, capacity: int, step: int = 8) -> np.ndarray:
    """Rows of three ascending lengths (0: none) that add up to ``capacity``; in triples, the shortest is every ``step``-th length."""
    has = np.zeros(capacity + 1, bool)
    has[lengths] = True
    has[0] = True
    short = np.append(0, lengths[::step])
    a, b = (x.ravel() for x in np.meshgrid(short, lengths, indexing="ij"))
    c = capacity - a - b
    right = (a <= b) & (b <= c)
    a, b, c = a[right], b[right], c[right]
    return np.stack([a, b, c], 1)[has[c]]


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each pattern: least squares against the histogram with counts of zero or more, by accelerated projected gradients."""
    x = y = np.zeros(len(patterns))
    use = lambda v: np.bincount(patterns.ravel(), np.repeat(v, 3), len(histogram)) * (np.arange(len(histogram)) > 0)
    probe = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe = use(probe)[patterns].sum(1)
        size = np.linalg.norm(probe)
        probe /= size
    for k in range(rounds):
        gradient = (use(y) - histogram)[patterns] * (patterns > 0)
        new = np.maximum(0, y - gradient.sum(1) / (1.05 * size))
        y = new + k / (k + 3) * (new - x)
        x = new
    return x


def packing_plan(histogram: np.ndarray, capacity: int) -> pd.DataFrame:
    """Slots for all pieces: rows (length, first, count, sequence, offset).

    The pieces of ``length`` numbered from ``first`` on go to the sequences numbered from
    ``sequence`` on, one each, at ``offset``. ``histogram[n]`` counts the pieces of length n.
    """
    left = histogram.astype(np.int64).copy()
    used: list[tuple[tuple[int, ...], int]] = [((capacity,), int(left[capacity]))]
    left[capacity] = 0
    lengths = np.flatnonzero(left)
    patterns = filling_patterns(lengths, capacity) if len(lengths) else np.zeros((0, 3), int)
    if len(patterns):
        wanted = np.diff(np.floor(np.append(0, np.cumsum(fit_counts(patterns, left))) + 0.5)).astype(int)
        for i in np.flatnonzero(wanted):
            parts = tuple(int(n) for n in patterns[i][::-1] if n)
            n = min(int(wanted[i]), *(int(left[p]) // parts.count(p) for p in parts))
            if n > 0:
                used.append((parts, n))
                for p in parts:
                    left[p] -= n
    space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # open sequences by free room
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            room = next((r for r in range(length, capacity) if space[r]), None)
            parts, n = space[room].pop() if room is not None else ((), int(left[length]) // (capacity // length) or 1)
            fits = 1 if parts else min(capacity // length, int(left[length]))
            m = min(n, int(left[length]) // fits)
            if m < n and parts:
                space[room].append((parts, n - m))
            left[length] -= m * fits
            parts += (length,) * fits
            space[capacity - sum(parts)].append((parts, m))
    used += [x for group in space.values() for x in group]
    rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for parts, n in used:
        offset = 0
        for p in parts:
            rows.append((p, taken[p], n, sequence, offset))
            taken[p] += n
            offset += p
        sequence += n
    plan = pd.DataFrame(rows, columns=["length", "first", "count", "sequence", "offset"]).astype("int64")
    return plan[plan["count"] > 0].sort_values(["length", "first"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`; an empty table gives an empty result."""
    shared_dir(pieces.sparkSession)
    kept = pieces.checkpoint()
    per_task = kept.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        histogram[length] = n
    plan = packing_plan(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = kept.join(per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), ["length", "task"])
    base = np.append(0, np.cumsum(histogram))  # pieces of shorter lengths
    begins = base[plan["length"]] + plan["first"].to_numpy()
    sequences, offsets = plan["sequence"].to_numpy(), plan["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = base[length] + number.to_numpy()
        slot = np.searchsorted(begins, at, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + at - begins[slot], "offset": offsets[slot]})

    return numbered.select("id", "piece", "start", "length", "ids_crc32", place("length", F.col("nth") + F.col("before")).alias("place")).select("id", "piece", "start", "length", "ids_crc32", "place.*")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens in as few sequences of ``capacity`` tokens as the plan finds.

    One row per piece: id, piece, start (tokens of the document before it), length, checksum of the
    ids, sequence and offset there. Repeated rows are packed each.
    """
    return pack_pieces(token_pieces(docs, tokenizer_json, capacity, id_col=id_col, text_col=text_col), capacity).withColumnRenamed("id", id_col)
