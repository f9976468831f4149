"""Near copies by SimHash fingerprints, found by multi-index hashing.

A fingerprint has four segments. Two fingerprints that differ in at most two bits agree, apart from one
segment, in all bits but one at most, and that bit lies in an earlier segment. So every fingerprint
is stored once for each segment left open, and looks there for itself and for all values that one
flipped bit in an earlier segment gives. Fingerprints that share a table key differ only in the open
segment, which bounds every group of candidates however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.session import shared_dir

SHINGLE_WORDS = 3
SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
MOST_BITS = 2
#: Documents that share a fingerprint are spread over so many keys when they learn their group.
SALTS = 1024


def fingerprint(text: bytes) -> int:
    """SimHash of a text's 3-word shingles, as a signed number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - SHINGLE_WORDS + 1)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[SHINGLE_WORDS:] if len(words) >= SHINGLE_WORDS else starts[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column) -> Column:
    """:func:`fingerprint` of every text; null counts as empty."""

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint((t.as_py() or "").encode()) for t in texts], pa.int64())

    return compute(text)


def _table_key(value: Column, open_segment: int) -> Column:
    """Key of a fingerprint without its open segment; a clash of keys only adds a candidate."""
    low = SEGMENT_BITS * open_segment
    above = F.shiftright(value, low + SEGMENT_BITS) if open_segment < SEGMENTS - 1 else F.lit(0).cast("long")
    return F.xxhash64(F.lit(open_segment), above, value.bitwiseAND(F.lit((1 << low) - 1)))


def _lookups(value: Column, open_segment: int) -> Column:
    """Keys to look up: the value's own, and those with one 0 bit of an earlier segment set (the partner looks for none there)."""
    ball = [F.when(value.bitwiseAND(F.lit(1 << i)) == 0, _table_key(value.bitwiseOR(F.lit(1 << i)), open_segment)) for i in range(SEGMENT_BITS * open_segment)]
    return F.array_compact(F.array(_table_key(value, open_segment), *ball))


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """All pairs of rows (``print``, ``first``) whose prints differ in 1 or 2 bits, as (a, b) of their ``first``."""
    value = F.col("print")
    table = distinct.select(F.explode(F.array(*[_table_key(value, s) for s in range(SEGMENTS)])).alias("key"), F.col("print").alias("other"), F.col("first").alias("b"))
    asked = distinct.select(F.explode(F.flatten(F.array(*[_lookups(value, s) for s in range(SEGMENTS)]))).alias("key"), "print", F.col("first").alias("a"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))).between(1, MOST_BITS)
    return asked.join(table, (asked["key"] == table["key"]) & near).select("a", "b")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` in hex, and ``component_id``, the smallest id that links reach.

    Documents link when their fingerprints differ in at most two bits. Null and empty texts have
    fingerprint 0 and link like any other. Rows that repeat an id count as one document; a row without
    an id gets the group of its fingerprint but links nothing by itself.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), fingerprints(F.col(f"`{text_col}`")).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    labels = components(close_fingerprints(distinct.where("first is not null"))).withColumnRenamed("id", "first")
    groups = distinct.join(labels, "first", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    salted = prints.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    cells = salted.select("print", "salt").distinct().join(groups, "print")
    return salted.join(cells, ["print", "salt"]).select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
