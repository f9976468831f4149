"""Documents that share most of their word sequences, joined through signature trees.

A document's set holds its distinct runs of five words. Two sets of high Jaccard similarity must
share one of their rarest members, so documents are grouped by these. In each group a tree is built
whose nodes hold the combined bitmaps and the size range of the documents below; two nodes are
compared further only if their largest possible overlap could reach the threshold. Pairs that remain
are compared in full, on their whole texts.

Documents with equal sets count as one from the start. Every set first meets only the first one of
each of its groups, which joins most copies into components. The trees then look for links between
different components: in large groups first for the likeliest ones that would connect them, and once
these are settled for all others. So a group of thousands of copies never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import gram_hashes, mix, slices, text_bytes, whole_keys, word_hashes, words_of
from tidemark.llm.components import components
from tidemark.session import shared_dir

SHINGLE_WORDS = 5
#: Bits of a bitmap per member of its set, at least; widths are powers of two, so a wide bitmap folds onto a narrow one.
BITS_PER_MEMBER = 2
#: The same in large groups, where a bitmap has to tell a similarity of 0.73 from one of 0.75.
WIDE_BITS_PER_MEMBER = 8
FAN_OUT = 8
#: 64-bit numbers of bitmaps that are compared in one step.
STEP_WORDS = 1 << 19
COUNT_BITS = 22
#: Bits of a shingle's hash; the other 16 number the texts of a slice, which has fewer rows than that.
MEMBER_BITS = 48

#: A shingle's place in its set takes one byte beside its hash: 255 stand for the whole set.
PLACE_BITS = 8

#: Bits of the bitmap that marks wanted ids.
MARKS = 1 << 24


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words of every text, and where each text's begin.

    A-Z count as a-z. A text of fewer words has one member, its whole sequence; one without words has none.
    """
    data, starts = text_bytes(column)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    first, last, bounds = words_of(data, starts)
    words = word_hashes(data, first, last)
    per_text = np.diff(bounds)
    owner = np.repeat(np.arange(len(per_text)), per_text)
    grams = gram_hashes(words, SHINGLE_WORDS)
    inside = owner[SHINGLE_WORDS - 1 :] == owner[: len(grams)] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((per_text > 0) & (per_text < SHINGLE_WORDS))
    few = np.array([mix(np.array([int(np.sum(words[bounds[i] : bounds[i + 1]] * np.arange(3, 3 + 2 * per_text[i], 2, dtype=np.uint64)))], np.uint64))[0] for i in short], np.uint64)
    owner, grams = np.append(owner[: len(grams)][inside], short), np.append(grams[inside], few)
    # One number holds the text above and the shingle below, so a plain sort orders both.
    packed = np.sort((owner.astype(np.uint64) << np.uint64(MEMBER_BITS)) | (grams >> np.uint64(64 - MEMBER_BITS)))
    packed = packed[np.append(True, packed[1:] != packed[:-1])[: len(packed)]]
    return packed & np.uint64((1 << MEMBER_BITS) - 1), np.searchsorted(packed >> np.uint64(MEMBER_BITS), np.arange(len(per_text) + 1, dtype=np.uint64))


def signature(members: np.ndarray, per_member: int = BITS_PER_MEMBER) -> bytes:
    """A bitmap with one bit set by each member, at least ``per_member`` times as wide as the set is large."""
    width = max(64, 1 << int(per_member * len(members) - 1).bit_length()) if len(members) else 64
    bits = np.zeros(width, np.uint8)
    bits[(members & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def measured_sets(docs: DataFrame) -> DataFrame:
    """Rows of two kinds: (id, n_shingles, set, bits, wide) for every document, and (place, seen) for places of common shingles.

    Equal sets have the same number ``set``; a text without words has one of its own. Places are 4
    million parts of the hash range. Each task counts all its documents' shingles and reports places
    far above its average. Both kinds come from one reading of the texts.
    """
    names = ["id", "n_shingles", "set", "bits", "wide", "place", "seen"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int64()]

    def rows(*columns: pa.Array | None) -> pa.RecordBatch:
        n = next(len(c) for c in columns if c is not None)
        return pa.RecordBatch.from_arrays([pa.nulls(n, k) if c is None else c for c, k in zip(columns, kinds)], names)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNT_BITS, np.int32)
        for batch in slices(batches, 1):
            members, bounds = shingles(batch.column(1))
            seen += np.bincount((members >> np.uint64(MEMBER_BITS - COUNT_BITS)).astype(np.int64), minlength=len(seen)).astype(np.int32)
            bits, wide = ([signature(members[a:b], n) for a, b in zip(bounds, bounds[1:])] for n in (BITS_PER_MEMBER, WIDE_BITS_PER_MEMBER))
            yield rows(batch.column(0), pa.array(np.diff(bounds)), pa.array(set_numbers(members, bounds, batch.column(0))), pa.array(bits, pa.binary()), pa.array(wide, pa.binary()), None, None)
        high = np.flatnonzero(seen > 3 + 4 * seen.mean())
        yield rows(None, None, None, None, None, pa.array(high, pa.int32()), pa.array(seen[high], pa.int64()))

    return docs.mapInArrow(measure, "id long, n_shingles long, set long, bits binary, wide binary, place int, seen long")


def set_numbers(members: np.ndarray, bounds: np.ndarray, ids: pa.Array) -> np.ndarray:
    """A 64-bit number for each set, equal for equal sets; empty sets take theirs from the id."""
    sums = np.append(np.uint64(0), np.cumsum(mix(members), dtype=np.uint64))
    sizes = np.diff(bounds)
    own = mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + np.uint64(1))
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)), own).view(np.int64)


def rare_members(docs: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Rows (key, set, size, head, head_size): sets that may be similar as they share a rare shingle and have like sizes.

    The keys of a set are its rarest shingles, of which similar sets share one or more. The place of their
    rarest common shingle in each set bounds what they can share, and so the size that the other set may
    have: its reach. The sets of a shingle, in order of size, fall into chains: a set joins the chain before
    it if one there reaches its size, and starts one if it reaches its own size itself. Each chain is a group
    with a key of its own, and ``head`` is its first set. A set that doesn't reach down to the head's size is
    left out. Most sets that share a shingle by chance are in no chain.

    ``places`` only orders the shingles, so its errors cost time, not links; it has a fixed size.
    """
    found = places.groupBy("place").agg(F.sum("seen").alias("n")).toPandas()
    known = np.zeros(1 << COUNT_BITS, np.uint8)
    known[found["place"]] = np.log2(found["n"].to_numpy(float) + 1).astype(np.uint8)
    classes = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, met = classes.value, np.zeros(0, np.int64)
        for batch in slices(batches, 1):
            members, bounds = shingles(batch.column(1))
            sets, sizes = set_numbers(members, bounds, batch.column(0)), np.diff(bounds)
            fresh = np.zeros(len(sets), bool)  # copies in one task send their keys once
            fresh[np.unique(sets, return_index=True)[1]] = True
            fresh &= ~np.isin(sets, met)
            met = np.append(met, sets[fresh])
            owner = np.repeat(np.arange(len(sizes)), sizes)
            mine = fresh[owner]
            members, owner, rank = members[mine], owner[mine], (np.arange(len(members)) - bounds[:-1][owner])[mine]
            rareness = common[(members >> np.uint64(MEMBER_BITS - COUNT_BITS)).astype(np.int64)]
            order = np.argsort((owner.astype(np.uint32) << np.uint32(8)) | rareness, kind="stable")
            taken = rank < (sizes - (percent * sizes + 99) // 100 + 1)[owner]
            owner, place = owner[taken], (rank[taken] * 255 // sizes[owner[taken]]).astype(np.uint64)
            keys = (members[order][taken] << np.uint64(PLACE_BITS)) | place
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sets[owner]), pa.array(sizes[owner].astype(np.int32))], ["key", "set", "size"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the chain that was open last: its key, head, the head's size and the largest size it reaches
        last_key = last_set = None
        for batch in batches:
            keys, sets, sizes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(keys):
                continue
            sizes, places, keys = sizes.astype(np.int64), keys & ((1 << PLACE_BITS) - 1), keys >> PLACE_BITS
            again = (keys == np.append(last_key or 0, keys[:-1])) & (sets == np.append(last_set or 0, sets[:-1]))
            again[0] &= last_key is not None
            last_key, last_set = keys[-1], sets[-1]
            reach = (sizes + (-places * sizes // 255)) * (100 + percent) // percent - sizes
            upto = np.where(reach >= sizes, np.minimum(reach, 100 * sizes // percent), 0)
            if held:
                keys, sets, sizes, upto, reach, again = (np.append(np.array([h], c.dtype), c) for h, c in zip((*held, held[3], True), (keys, sets, sizes, upto, reach, again)))
            # Numbers of keys in the upper half let one running maximum serve all keys.
            nth = np.cumsum(np.append(False, keys[1:] != keys[:-1])).astype(np.int64) << 32
            widest = np.maximum.accumulate(nth | upto)
            near = np.append(-1, widest[:-1]) >= (nth | sizes)
            start = np.maximum.accumulate(np.where((upto > 0) & ~near, np.arange(len(keys)), -1))
            heads, head_sizes = sets[start], sizes[start]
            held = (keys[-1], heads[-1], head_sizes[-1], widest[-1] - nth[-1]) if widest[-1] > nth[-1] else None
            kept = near & (sets != heads) & (reach >= head_sizes) & ~again
            chains = mix(keys.view(np.uint64) ^ heads.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (chains, sets, sizes.astype(np.int32), heads, head_sizes.astype(np.int32))], ["key", "set", "size", "head", "head_size"])

    rows, shingle = docs.mapInArrow(run, "key long, set long, size int"), F.shiftright("key", PLACE_BITS)
    return rows.repartition(shingle).sortWithinPartitions(shingle, "size", "set").mapInArrow(follow, "key long, set long, size int, head long, head_size int")


def folded(bits: pa.Array, words: int) -> np.ndarray:
    """Bitmaps of one width as rows of ``words`` 64-bit numbers, where parts of wider ones are combined by OR."""
    rows = np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(len(bits), -1, words)
    return np.bitwise_or.reduce(rows, axis=1)


def may_reach(sizes: tuple[np.ndarray, np.ndarray], bits: tuple[pa.Array, pa.Array], percent: int) -> np.ndarray:
    """Pairs whose bitmaps leave room for the wanted similarity."""
    widths = [pc.binary_length(b).to_numpy(zero_copy_only=False) // 8 for b in bits]
    fits = np.zeros(len(sizes[0]), bool)
    for a, b in np.unique(np.stack(widths, 1), axis=0):
        at = np.flatnonzero((widths[0] == a) & (widths[1] == b))
        x, y = (folded(side.take(pa.array(at)), min(a, b)) for side in bits)
        n, m = sizes[0][at], sizes[1][at]
        overlap = np.minimum(n - np.bitwise_count(x & ~y).sum(1, dtype=np.int64), m - np.bitwise_count(y & ~x).sum(1, dtype=np.int64))
        fits[at] = 100 * overlap >= percent * (n + m - overlap)
    return fits


def tree_pairs(sizes: np.ndarray, bits: np.ndarray, parts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Pairs of rows of different ``parts`` that may reach the threshold, and the greatest similarity each may have.

    They are found by walking a signature tree against itself.

    Rows are leaves in order of size. A node keeps the union and the intersection of its bitmaps, its
    sizes and its parts. Members that a document surely has and the other node surely lacks bound the
    overlap from above.
    """
    order = np.argsort(sizes, kind="stable")
    levels = [(bits[order], bits[order], sizes[order], sizes[order], parts[order], parts[order])]
    while len(levels[-1][2]) > 1:
        cuts = np.arange(0, len(levels[-1][2]), FAN_OUT)
        some, every, low, high, first, last = levels[-1]
        levels.append((np.bitwise_or.reduceat(some, cuts), np.bitwise_and.reduceat(every, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.minimum.reduceat(first, cuts), np.maximum.reduceat(last, cuts)))
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        some, every, low, high, first, last = levels[depth]
        if depth < len(levels) - 1:
            step = np.arange(FAN_OUT)
            a, b = (x.ravel() for x in np.broadcast_arrays(a[:, None, None] * FAN_OUT + step[:, None], b[:, None, None] * FAN_OUT + step))
            real = (a < len(low)) & (b < len(low)) & (a <= b)
            a, b = a[real], b[real]
        apart = (first[a] != last[a]) | (first[b] != last[b]) | (first[a] != first[b])
        a, b = a[apart], b[apart]
        best, step = [np.zeros(0)], max(1, STEP_WORDS // bits.shape[1])
        for i in range(0, len(a), step):
            x, y = a[i : i + step], b[i : i + step]
            only_x, only_y = (np.bitwise_count(every[p] & ~some[q]).sum(1, dtype=np.int64) for p, q in ((x, y), (y, x)))
            overlap = np.minimum(high[x] - only_x, high[y] - only_y)
            best.append(np.where(100 * overlap >= percent * (union := np.maximum(low[y], low[x] + only_y)), overlap / union, -1))
        most = np.concatenate(best)
        a, b, most = a[most >= 0], b[most >= 0], most[most >= 0]
    return order[a], order[b], most


def spanning_pairs(x: np.ndarray, y: np.ndarray, most: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Numbers of pairs that connect all parts which any pair connects: each part's most similar one, then again for the joined parts."""
    order = np.argsort(-most, kind="stable")
    ends = np.unique(parts[np.stack([x[order], y[order]], 1)], return_inverse=True)[1].reshape(-1, 2)
    root, taken = np.arange(ends.max(initial=-1) + 1), []
    while len(ends):
        nearest = np.unique(np.unique(ends, return_index=True)[1] // 2)
        taken.append(order[nearest])
        for a, b in ends[nearest].tolist():
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
        ends = root[ends]
        apart = ends[:, 0] != ends[:, 1]
        ends, order = ends[apart], order[apart]
    return np.concatenate(taken) if taken else np.zeros(0, np.int64)


def group_pairs(sizes: np.ndarray, bits: pa.Array, parts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Pairs of rows of one group that may reach the threshold, and their greatest similarity: one tree per width of bitmap, with all rows not too large for it."""
    widths = pc.binary_length(bits).to_numpy(zero_copy_only=False) // 8
    found = []
    for width in np.unique(widths):
        at = np.flatnonzero((widths >= width) & (percent * sizes <= 100 * sizes[widths == width].max()))
        rows = np.zeros((len(at), width), np.uint64)
        for w in np.unique(widths[at]):
            rows[widths[at] == w] = folded(bits.take(pa.array(at[widths[at] == w])), width)
        x, y, most = tree_pairs(sizes[at], rows, parts[at], percent)
        x, y = at[x], at[y]
        here = np.minimum(widths[x], widths[y]) == width  # wider bitmaps have a tree of their own, which tells more
        found.append((x[here], y[here], most[here]))
    return tuple(np.concatenate(side) for side in zip(*found))


def merged_groups(groups: DataFrame) -> DataFrame:
    """Groups (key, set, size, part) that still hold several parts, where those of the same first and last set are one.

    Sets that have much in common share many keys, whose groups differ by a few sets only. As one group they
    are sent and compared once. No pair is lost, since a merged group holds all sets of its groups.
    """
    ends = groups.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min("set").alias("first"), F.max("set").alias("last"))
    merged = ends.where("low < high").select("key", F.xxhash64("first", "last").alias("merged"))
    return groups.join(merged, "key").select(F.col("merged").alias("key"), "set", "size", "part").distinct()


def walk_groups(groups: DataFrame, percent: int, depth: str) -> DataFrame:
    """Pairs (a, b) of sets of different parts that meet in a group (key, set, size, part, bits) and may reach the threshold.

    A large group gives no pairs at ``depth`` "look", only as many as connect its parts at "span", and all
    at "all". If a group has more pairs than it gave, their sets are reported as (key, set, size), to be walked again.
    """

    def rows(*columns: pa.Array | None) -> pa.RecordBatch:
        n, kinds = next(len(c) for c in columns if c is not None), [pa.int64()] * 4 + [pa.int32()]
        return pa.RecordBatch.from_arrays([pa.nulls(n, k) if c is None else c for c, k in zip(columns, kinds)], ["a", "b", "key", "set", "size"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            keys, sets, parts = (table.column(c).to_numpy() for c in ("key", "set", "part"))
            sizes, bits = table.column("size").to_numpy().astype(np.int64), table.column("bits").combine_chunks()
            bits = bits.combine_chunks() if isinstance(bits, pa.ChunkedArray) else bits
            begin = np.append(True, keys[1:] != keys[:-1])
            length = np.diff(np.append(np.flatnonzero(begin), len(keys)))
            # A group that fits into one node has no tree above it: its pairs are compared at once with those of other such groups.
            small = np.repeat(length <= FAN_OUT, length)
            pairs, unsettled = [], [np.zeros(0, np.int64)]
            for step in range(1, FAN_OUT):
                x = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:] & (parts[step:] != parts[:-step]))
                y = x + step
                x, y = (side[100 * np.minimum(sizes[x], sizes[y]) >= percent * np.maximum(sizes[x], sizes[y])] for side in (x, y))
                fits = may_reach((sizes[x], sizes[y]), (bits.take(pa.array(x)), bits.take(pa.array(y))), percent)
                pairs.append((x[fits], y[fits]))
            for i, n in zip(np.flatnonzero(begin)[length > FAN_OUT], length[length > FAN_OUT]):
                x, y, most = group_pairs(sizes[i : i + n], bits.slice(i, n), parts[i : i + n], percent)
                if depth != "all" and len(x):
                    some = spanning_pairs(x, y, most, parts[i : i + n]) if depth == "span" else np.zeros(0, np.int64)
                    if len(some) < len(x):
                        unsettled.append(i + np.union1d(x, y))
                    x, y = x[some], y[some]
                pairs.append((i + x, i + y))
            x, y = (np.concatenate(side) for side in zip(*pairs))
            found = np.unique(np.sort(np.stack([sets[x], sets[y]], 1), axis=1), axis=0)
            yield rows(pa.array(found[:, 0]), pa.array(found[:, 1]), None, None, None)
            again = np.concatenate(unsettled)
            yield rows(None, None, pa.array(keys[again]), pa.array(sets[again]), pa.array(sizes[again].astype(np.int32)))

    return groups.repartition("key").sortWithinPartitions("key").mapInArrow(walk, "a long, b long, key long, set long, size int").distinct()


def close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose bitmaps leave room for the wanted similarity."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = tuple(batch.column(i).to_numpy() for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array(may_reach(sizes, (batch.column(4), batch.column(5)), percent)))

    named = lambda side: sets.select(F.col("set").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(look, "a long, b long")


def likely_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``id`` may be in ``wanted``, so that a join with it moves few others.

    The ids are marked in a bitmap by their hashes. It has ``MARKS`` bits (2 MB) however many ids there are.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1
    part, bit = F.bitmap_bucket_number(spot), F.bitmap_bit_position(spot)
    marks = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("getbit", byte, (bit % 8).cast("int")) == 1
    return docs.withColumn("part", part).join(F.broadcast(marks), "part").where(marked).select(*docs.columns)


def rows_of_sets(rows: DataFrame, wanted: DataFrame, sets: DataFrame) -> DataFrame:
    """For each ``set`` of ``wanted``, its first document's row of ``rows``, which are told apart by ``id``."""
    ids = wanted.distinct().join(sets.select("set", "id"), "set")
    return likely_rows(rows, ids).join(ids, "id").drop("id")


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose whole texts have the wanted similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            (x, i), (y, j) = shingles(batch.column(2)), shingles(batch.column(3))
            both = [len(np.intersect1d(x[i[k] : i[k + 1]], y[j[k] : j[k + 1]], assume_unique=True)) for k in range(batch.num_rows)]
            both = np.array(both, np.int64)
            yield batch.select([0, 1]).filter(pa.array(100 * both >= percent * (np.diff(i) + np.diff(j) - both)))

    texts = rows_of_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("set")), sets).checkpoint()
    named = lambda side: texts.select(F.col("set").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents are linked when ``100 * shared >= percent * all`` of their distinct runs of five words.
    Texts without words, and nulls, are linked with nothing. Ids must be unique.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = measured_sets(docs).checkpoint()
    documents = measured.where("set is not null").select("id", "n_shingles", "set", "bits", "wide")
    sets = documents.where("n_shingles > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")).checkpoint()
    groups = rare_members(docs, measured.where("place is not null").select("place", "seen"), percent).checkpoint()

    fits = F.least("size", "head_size") * 100 >= F.greatest("size", "head_size") * percent
    stars = groups.where(fits).select(F.least("head", "set").alias("a"), F.greatest("head", "set").alias("b")).distinct()
    tested = close_pairs(stars, sets, percent).checkpoint()
    found = components(similar_pairs(tested, sets, docs, percent)).withColumnRenamed("id", "set")

    members, looked = groups.select("key", "set", "size"), None  # heads have met all others of their groups by now
    # Most large groups have nothing in common but their key, which narrow bitmaps show. The others are walked again with
    # wide ones: likely links come first, so that parts which belong together are one before all other pairs are looked at.
    for depth in ("look", "span", "all"):
        parted = members.join(found, "set", "left").withColumn("part", F.coalesce("component", "set"))
        bits = sets.select("set", "bits") if depth == "look" else rows_of_sets(documents.select("id", F.col("wide").alias("bits")), members.select("set"), sets)
        rest = merged_groups(parted).join(bits, "set").select("key", "set", "size", "part", "bits")
        walked = walk_groups(rest, percent, depth).checkpoint()
        pairs, members = walked.where("key is null").select("a", "b"), walked.where("key is not null").select("key", "set", "size")
        settled = members.isEmpty()
        if depth == "look" and not settled:
            looked = pairs  # their texts are compared together with those of the next walk
            continue
        across = (pairs.union(looked).distinct() if depth == "span" else pairs).join(tested, ["a", "b"], "left_anti").checkpoint()
        if not across.isEmpty():
            tested = tested.union(across)
            links = similar_pairs(across, sets, docs, percent).checkpoint()
            if not links.isEmpty():  # what was found before stands for the earlier links
                found = components(links.union(found.select("set", "component"))).withColumnRenamed("id", "set")
        if settled:
            break

    parts = sets.select("set", "id").join(found, "set", "left").select("set", "id", F.coalesce("component", "set").alias("part"))
    lowest = parts.groupBy("part").agg(F.min("id").alias("component_id"))
    named = parts.join(lowest, "part").select("set", "component_id")
    return documents.join(named, "set", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
