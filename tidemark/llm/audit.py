"""How quality filters overlap: what each removes, alone and behind the others, in every possible order.

Every document gets a mask with one bit per filter that it fails. All figures of all orders then follow
from the number of documents per mask, so the texts are read once whatever the number of orders.

The last filter fails copies of an earlier text. Texts meet in tries: first those of one batch, which
settles most copies where they are read, then the first ones of all batches, dealt out by ranges of
their beginnings. A beginning that very many texts share is split further by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import slices
from tidemark.llm.tries import TextTrie

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 100
#: In percent: distinct words of all words at least, capitals of all characters at most.
LEAST_DISTINCT, MOST_CAPITALS = 80, 10
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Bytes of text that a trie holds before it is read out.
TRIE_BYTES = 32 << 20
BEGINNING_BYTES = 64


def text_mask(text: bytes, characters: int) -> int:
    """Filters that a text fails by itself: A too few words, B repeated words, C capitals, D symbols."""
    words = text.split()
    failed = len(words) < LEAST_WORDS
    failed |= (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
    failed |= (100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * characters) << 2
    return failed | (len(text) != len(text.translate(None, SYMBOLS))) << 3


def _batch_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of all documents (id, part, text); the text stays only with those that may be copies of another batch's."""
    for batch in slices(batches, 2, TRIE_BYTES):
        ids, parts, texts = batch.column(0).to_pylist(), batch.column(1), batch.column(2).fill_null("")
        raw, trie = texts.cast(pa.binary()).to_pylist(), TextTrie()
        ends = [None if key is None else trie.insert(text, key) for key, text in zip(ids, raw)]
        first = [end is not None and end[2] == key for end, key in zip(ends, ids)]
        masks = [text_mask(text, n) | (COPY if end and not one else 0) for text, n, end, one in zip(raw, pc.utf8_length(texts).to_pylist(), ends, first)]
        open_texts = pa.array([text if one else None for text, one in zip(raw, first)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), parts, pa.array(masks, pa.int32()), open_texts], ["id", "part", "mask", "text"])


def _settle_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give the copy bit to texts that a smaller id has too; rows (id, part, mask, text, spread) are sorted so that equal texts follow each other."""
    trie, waiting, last = TextTrie(), [], None

    def settled() -> pa.RecordBatch:
        masks = [mask | (COPY if end[2] < key else 0) for key, _, mask, end in waiting]
        return pa.RecordBatch.from_arrays([pa.array([w[1] for w in waiting], pa.string()), pa.array(masks, pa.int32()), pa.array([w[0] for w in waiting], pa.int64())], ["part", "mask", "id"])

    for batch in batches:
        texts = batch.column(3)
        done = batch.filter(pc.is_null(texts))
        yield pa.RecordBatch.from_arrays([done.column(1), done.column(2), done.column(0)], ["part", "mask", "id"])
        for key, part, mask, text, spread in zip(*[c.to_pylist() for c in batch.filter(pc.is_valid(texts)).columns]):
            if spread != last and (trie.size > TRIE_BYTES or len(waiting) > 100_000):
                yield settled()
                trie, waiting = TextTrie(), []
            last = spread
            waiting.append((key, part, mask, trie.insert(text, key)))
    if waiting:
        yield settled()


def filter_masks(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The failed filters of every document, as (part, mask, id).

    A null text is empty and a null part an empty one. A document without an id is no copy and has
    none; rows that repeat an id are no copies of each other.
    """
    read = docs.select(F.col(f"`{id_col}`").cast("long"), F.coalesce(F.col(f"`{part_col}`"), F.lit("")), F.col(f"`{text_col}`"))
    masks = read.mapInArrow(_batch_masks, "id long, part string, mask int, text binary")
    # Equal texts share both keys; documents already settled have no text and go anywhere.
    spread = F.when(F.col("text").isNull(), F.xxhash64("id")).otherwise(F.xxhash64("text"))
    beginning = F.coalesce(F.substring("text", 1, BEGINNING_BYTES), F.hex(spread).cast("binary"))
    dealt = masks.withColumn("spread", spread).repartitionByRange(beginning, "spread").sortWithinPartitions(beginning, "spread")
    return dealt.mapInArrow(_settle_copies, "part string, mask int, id long")


def filter_audit(masks: DataFrame, labels: Sequence[str] = (), filters: str = FILTERS) -> DataFrame:
    """Figures for every part, order of ``filters`` and step.

    ``masks`` has a row per document with ``part``, ``mask`` and boolean ``labels``; each label adds a
    column ``<label>_lost``, the labelled documents that the step removes. Without documents there are no rows.
    """
    orders = ["".join(p) for p in permutations(filters)]
    steps = ", ".join(f"('{order}', {i + 1}, {1 << filters.index(f)}, {sum(1 << filters.index(e) for e in order[:i])})" for order in orders for i, f in enumerate(order))
    counts = masks.groupBy("part", "mask").agg(F.count("*").alias("n"), *[F.count_if(F.col(name)).alias(name) for name in labels])
    every = counts.select("*", F.expr(f"inline(array({steps})) AS (filter_order, step, bit, before)"))
    mask, bit = F.col("mask"), F.col("bit")
    fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(F.col("before")) != 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0))
    # Of all orders, an equal share puts each of the filters that a document fails first.
    share = F.sum(F.when(fails, F.col("n") * F.expr(f"{len(orders)} div bit_count(mask)")).otherwise(0))
    return every.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(mask == bit).alias("unique_fails"),
        *[total(fails & ~gone, name).alias(f"{name}_lost") for name in labels],
        share.alias("shapley"),
    )
