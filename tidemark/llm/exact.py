"""Removal of exact copies by sorting the texts themselves.

Sampled splitters cut the normalised texts into ranges, each range is sorted (spilling to disk where
needed), and equal texts then stand next to each other, where each is compared in full with the one
before it. The identifier is the last sort key, so a text with very many copies spreads over several
ranges; the runs at the edges of ranges are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

SORT_PREFIX_BYTES = 32


def lower_ascii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-case A-Z only and give the text as bytes; null becomes empty."""
    for batch in batches:
        texts = [(t or "").encode().lower() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["id", "norm"])


def _equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row of one sorted range: its run's digest, largest and smallest id and length; ``edge`` marks the first and last run."""
    names = ["id", "text_sha256", "low", "high", "size", "edge"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    done: list[list] = [[] for _ in names]
    run: list[int] = []
    text, first = None, True

    def close(edge: bool) -> None:
        n = len(run)
        for column, values in zip(done, (run, [hashlib.sha256(text).hexdigest()] * n, [run[0]] * n, [run[-1]] * n, [n] * n, [edge] * n)):
            column.extend(values)

    for batch in batches:
        for key, norm in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if norm != text:
                if run:
                    close(first)
                    first = False
                text, run = norm, []
            run.append(key)
        if len(done[0]) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(done, kinds)], names)
            done = [[] for _ in names]
    if run:
        close(True)
    if done[0]:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(done, kinds)], names)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty one. Of equal
    texts the row with the smallest (or ``keep="largest"``) id stays. Rows that repeat an id with
    equal text count in ``group_size`` and are returned each. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(lower_ascii, "id long, norm binary")
    order = [F.substring("norm", 1, SORT_PREFIX_BYTES), F.xxhash64("norm"), F.col("id")]
    runs = (
        texts.repartitionByRange(*order)
        .sortWithinPartitions(*order[:2], "norm", "id")
        .mapInArrow(_equal_runs, "id long, text_sha256 string, low long, high long, size long, edge boolean")
        .checkpoint()
    )
    # At most two runs of a range touch its edges, so this table has two rows per partition at most.
    split = runs.where("edge").groupBy("text_sha256").agg(F.min("low").alias("all_low"), F.max("high").alias("all_high"), F.count("*").alias("all_size"))
    whole = lambda name: F.coalesce(f"all_{name}", name)
    keep_id = whole("high" if keep == "largest" else "low")
    return runs.join(F.broadcast(split), "text_sha256", "left").select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), whole("size").alias("group_size"), (F.col("id") == keep_id).alias("kept"), "text_sha256"
    )
