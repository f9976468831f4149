"""Token counts that survive edits: each document keeps a tree of counts over its stretches of text.

A leaf holds the tokens of about 64 neighbouring pieces of text, and every node the sum of its two
children. An edit re-encodes only the leaves it touches, and the one before where the edit reaches
their shared boundary; then the sums above are brought up to date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import slices
from tidemark.llm.tokens import TextEncoder

LEAF_PIECES = 64
TREE = "id long, starts array<int>, sums array<int>"
EDITED = f"{TREE}, tokens_before long, tokens_after long, bytes_encoded long"


def build_sums(leaves: np.ndarray) -> np.ndarray:
    """A heap of sums: node 1 is the root, the children of node i are 2i and 2i + 1, the leaves stand last."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    sums = np.zeros(2 * width, np.int64)
    sums[width : width + len(leaves)] = leaves
    while width > 1:
        sums[width // 2 : width] = sums[width : 2 * width].reshape(-1, 2).sum(1)
        width //= 2
    return sums


def segment_trees(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tree of every document: ``starts`` of its leaves in bytes and ``sums``, whose entry 1 is the token count. A null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in slices(batches, 1, 16 << 20):
            _, counts, places, first = encoder.encode(batch.column(1), want_ids=False)
            starts, sums = [], []
            for a, b in zip(first, first[1:]):
                leaf = np.arange(a, b, LEAF_PIECES)
                starts.append((places[leaf] - places[a]).astype(np.int32) if len(leaf) else np.zeros(1, np.int32))
                sums.append(build_sums(np.add.reduceat(counts[a:b], leaf - a) if len(leaf) else np.zeros(1, np.int64)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.list_(pa.int32())), pa.array(sums, pa.list_(pa.int32()))], ["id", "starts", "sums"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(run, TREE)


def touched_leaves(starts: np.ndarray, edits: list[tuple[int, int, bytes]]) -> list[tuple[int, int]]:
    """Ranges of leaves to encode anew, first and last, for ascending edits (start, end, new bytes)."""
    found: list[tuple[int, int]] = []
    for a, b, _ in edits:
        low = int(np.searchsorted(starts, a, "right")) - 1
        if a <= starts[low] + 1:  # the space and letter that make the boundary safe may change
            while low and starts[low - 1] == starts[low]:
                low -= 1
            low = max(0, low - 1)
        high = max(low, int(np.searchsorted(starts, max(a, b - 1), "right")) - 1)
        if found and low <= found[-1][1]:
            low, high = found[-1][0], max(high, found[-1][1])
            found.pop()
        found.append((low, high))
    return found


def edited_regions(text: bytes, starts: np.ndarray, edits: list[tuple[int, int, bytes]]) -> tuple[list[tuple[int, int]], list[bytes], np.ndarray]:
    """The touched ranges of leaves, their new text, and the leaf starts after the edits."""
    ranges, regions, moved, shift = touched_leaves(starts, edits), [], starts.copy(), 0
    for low, high in ranges:
        begin, end = int(starts[low]), int(starts[high + 1]) if high + 1 < len(starts) else len(text)
        at, parts = begin, []
        for a, b, new in edits:
            if begin <= a and b <= end and (a < end or high + 1 == len(starts)):
                parts += [text[at:a], new]
                at = b
        region = b"".join([*parts, text[at:end]])
        moved[low] = begin + shift
        shift += len(region) - (end - begin)
        moved[low + 1 : high + 1] = end + shift  # emptied leaves stand before the next one
        moved[high + 1 :] = starts[high + 1 :] + shift
        regions.append(region)
    return ranges, regions, moved


def set_leaves(sums: np.ndarray, low: int, high: int, count: int) -> None:
    """Give leaf ``low`` the count of the whole range, empty the others, and update the sums above."""
    width = len(sums) // 2
    a, b = width + low, width + high
    sums[a], sums[a + 1 : b + 1] = count, 0
    while a > 1:
        a, b = a // 2, b // 2
        sums[a : b + 1] = sums[2 * a : 2 * b + 2].reshape(-1, 2).sum(1)


def apply_edits(trees: DataFrame, edited: DataFrame, tokenizer_json: str) -> DataFrame:
    """Trees and counts after edits, for the documents in ``edited`` (id, text, edits).

    ``text`` is the text before the edits, ``edits`` an array of (start, end, replacement) in code
    points, ascending and apart. ``bytes_encoded`` tells how much text was encoded again. Ids must
    be unique in ``trees``; ids without a tree are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in slices(batches, 3):
            work, regions = [], []
            for row in batch.to_pylist():
                text = row["text"] or ""
                edits = [(len(text[: e["start"]].encode()), len(text[: e["end"]].encode()), (e["replacement"] or "").encode()) for e in row["edits"] or []]
                ranges, new, starts = edited_regions(text.encode(), np.array(row["starts"]), edits)
                work.append((row["id"], starts, np.array(row["sums"]), ranges, sum(map(len, new))))
                regions += new
            _, counts, _, first = encoder.encode(pa.array([r.decode() for r in regions], pa.string()), want_ids=False)
            totals = np.diff(np.append(0, np.cumsum(counts))[first]).tolist()
            rows = []
            for key, starts, sums, ranges, encoded in work:
                before = int(sums[1])
                for low, high in ranges:
                    set_leaves(sums, low, high, totals.pop(0))
                rows.append({"id": key, "starts": starts.tolist(), "sums": sums.tolist(), "tokens_before": before, "tokens_after": int(sums[1]), "bytes_encoded": encoded})
            kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(("id", "starts", "sums", "tokens_before", "tokens_after", "bytes_encoded"), kinds))))

    return trees.join(edited.select("id", "text", "edits"), "id").select("id", "starts", "sums", "text", "edits").mapInArrow(run, EDITED)
