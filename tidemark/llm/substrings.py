"""Removal of long passages that occurred before, in the same document or an earlier one.

Every window of words is sent to the shard of its anchor, the smallest hash among its short word
runs, so equal windows meet and neighbouring windows mostly travel as one fragment. Anchors seen once
end there, and fragments that are equal as a whole are settled by their order. For the others each
shard builds a compressed full-text index of bounded size and searches every window in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import gram_hashes, mix, ranges, slices, text_bytes, whole_keys, word_hashes, words_of
from tidemark.llm.fm_index import FMIndex
from tidemark.session import shared_dir

ANCHOR_WORDS = 6
INDEX_WORDS = 1 << 19


def anchored_runs(column: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same anchor: anchor, content, text number, first word, windows."""
    data, starts = text_bytes(column)
    first, last, bounds = words_of(data, starts)
    words = word_hashes(data, first, last)
    n = max(0, len(words) - window + 1)
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))
    grams, whole = gram_hashes(words, ANCHOR_WORDS), gram_hashes(words, window)
    least, place = grams[:n].copy(), np.arange(n)
    for j in range(1, window - ANCHOR_WORDS + 1):
        lower = grams[j : j + n] <= least  # the last of equal ones
        least[lower], place[lower] = grams[j : j + n][lower], np.flatnonzero(lower) + j
    inside = np.flatnonzero(owner[:n] == owner[window - 1 :]) if n else np.zeros(0, np.int64)
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (owner[inside[1:]] != owner[inside[:-1]])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(inside)))
    at = inside[head]
    # The first and the last window overlap, so together they fix every word of the run.
    content = mix(whole[at] ^ mix(whole[at + count - 1] + count.astype(np.uint64)))
    return least[at].view(np.int64), content.view(np.int64), owner[at], at - bounds[owner[at]], count


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Rows (id, start, n): windows ``start`` to ``start + n - 1`` of a document whose words start earlier elsewhere."""
    found = "anchor long, content long, id long, start long, n long"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            anchor, content, owner, start, n = anchored_runs(batch.column(1), window)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), batch.column(0).take(pa.array(owner)), pa.array(start), pa.array(n)], ["anchor", "content", "id", "start", "n"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies of a fragment are repeats; the first stays, and is searched where its anchor has other fragments."""
        for table in whole_keys(batches):
            anchor, content = table.column("anchor").to_numpy(), table.column("content").to_numpy()
            same = np.append(False, anchor[1:] == anchor[:-1])
            copy = same & np.append(False, content[1:] == content[:-1])
            group = np.cumsum(~same) - 1
            rivals = np.bincount(group[~copy])[group] > 1
            for part in table.append_column("copy", pa.array(copy)).filter(pa.array(copy | rivals)).to_batches():
                yield part

    runs = docs.mapInArrow(anchors, found).repartition("anchor").sortWithinPartitions("anchor", "content", "id", "start").mapInArrow(settle, f"{found}, copy boolean").checkpoint()

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, starts = text_bytes(batch.column(1))
            first, last, bounds = words_of(data, starts)
            words, rows = word_hashes(data, first, last), []
            for key, begin, wanted in zip(batch.column(0).to_pylist(), bounds, batch.column(2).to_pylist()):
                rows += [(r["anchor"], key, r["start"], words[begin + r["start"] : begin + r["start"] + r["n"] + window - 1].tobytes()) for r in wanted]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["anchor", "id", "start", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def index() -> pa.RecordBatch:
            table = pa.concat_tables(waiting)
            parts = [np.frombuffer(w, np.uint64) for w in table.column("words").to_pylist()]
            lengths = np.array([len(p) for p in parts])
            begin = np.cumsum(lengths + 1) - lengths - 1
            text = np.zeros(int(lengths.sum()) + len(parts), np.int64)
            text[ranges(begin, lengths)] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
            count = lengths - window + 1
            ids, starts = np.repeat(table.column("id").to_numpy(), count), ranges(table.column("start").to_numpy(), count)
            hit, label = FMIndex(text, window).repeats(ranges(begin, count), window)
            order = np.lexsort((starts[hit], ids[hit], label))
            later = order[1:][label[order[1:]] == label[order[:-1]]]
            return pa.RecordBatch.from_arrays([pa.array(ids[hit[later]]), pa.array(starts[hit[later]]), pa.array(np.ones(len(later), np.int64))], ["id", "start", "n"])

        for table in whole_keys(batches):
            waiting.append(table)
            size += table.nbytes // 8
            if size >= INDEX_WORDS:
                yield index()
                waiting, size = [], 0
        if waiting:
            yield index()

    wanted = runs.where("not copy").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))
    pieces = docs.join(wanted, "id").select("id", "text", "runs").mapInArrow(fragments, "anchor long, id long, start long, words binary")
    searched = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "id long, start long, n long")
    return runs.where("copy").select("id", "start", "n").union(searched)


def drop_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_text``, its other words joined by spaces.

    A word goes if it lies in a window of ``window`` words that also starts earlier, in a document of
    smaller id or further up in the same one. ``window`` is 12 to 20. Ids must be unique. Null texts have no words.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    repeats = repeated_windows(docs, window).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = []
            for key, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.encode().split()
                steps = np.zeros(len(words) + 1, np.int64)
                for r in found or []:
                    steps[r["start"]] += 1
                    steps[r["start"] + r["n"] + window - 1] -= 1
                kept = [w for w, gone in zip(words, np.cumsum(steps[:-1]).tolist()) if not gone] if found else words
                rows.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["id", "n_words", "n_removed", "kept_text"])

    return docs.join(repeats, "id", "left").mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
