"""The Merkle manifest, SimHash groups and the filter audit against plain Python on small made-up rows."""

import collections
import hashlib
import itertools
import random
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import audit, jobs, manifest, simhash
from tidemark.llm.tries import TextTrie

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, digest string, item int, mask int, print long, size int"
CLASHING = ("p", "d", 1, 2, 3, 4)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_rows():
    """Rows made up for these tests: copies, near copies, very long, empty and null texts, null fields."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=130)) for _ in range(9)]
    texts = base + base[:4] + [b.replace(" ", "\n", 3) for b in base[:3]] + [b + " more" for b in base] + [b.upper() for b in base[:2]]
    texts += [None, "", "", " \n\t", "one", "One two", "é " * 30, "a # b", "word " * 40_000, "$" + base[0]]
    rows = []
    for i, text in enumerate(texts):
        source = None if i % 9 == 4 else "hot" if i % 3 else f"s{i}"
        rows.append((i * 3, text, None if i % 8 == 5 else ["en", "de", ""][i % 3], source, None if i % 10 == 7 else i, *CLASHING))
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{root}/documents.parquet")
    labels = [(r[0], r[0] % 2, int(r[0] % 5 == 0)) for r in rows if r[0] % 4]
    spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def record(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The top of a tree of digests, and for each leaf the (left, right) siblings of every level."""
    nodes, spans, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for a in runs:
            for i in range(a, min(a + 3, len(nodes))):
                for leaf in spans[i]:
                    proofs[leaf].append((nodes[a:i], nodes[i + 1 : a + 3]))
        spans = [sum(spans[a : a + 3], []) for a in runs]
        nodes = [sha("".join(nodes[a : a + 3])) for a in runs]
    return nodes[0], proofs


def expected_proofs(rows):
    parts = collections.defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in sorted(rows, key=lambda r: r[0]):
        parts[source].append((doc_id, record(doc_id, source, lang, n_chars, text), record(doc_id, source, lang, n_chars, text and text.replace("\n", ""))))
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf, _ in parts[s]]) for s in names}
    root, over = tree([trees[s][0] for s in names])
    found = {}
    for s, above in zip(names, over):
        for (doc_id, leaf, altered), below in zip(parts[s], trees[s][1]):
            steps = below + above
            digest = altered if zlib.crc32(str(doc_id).encode()) % 2 == 0 else leaf
            for left, right in steps:
                digest = sha("".join(left) + digest + "".join(right))
            found[doc_id] = (leaf, trees[s][0], root, sha("".join("".join(left + right) for left, right in steps)), digest, digest == root)
    return found


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_every_proof_equals_that_of_a_plain_tree(spark, folder, rows, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest._leaves, "__defaults__", (levels,))
    got = {r[0]: tuple(r)[1:] for r in jobs.prove_documents(spark, folder).collect()}
    assert got == expected_proofs(rows)
    assert {True, False} == {r[-1] for r in got.values()}


def test_manifest_of_repeated_and_null_ids_does_not_depend_on_storage(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (1, "b", "x"), (None, None, None), (2, "", None)]
    roots = set()
    for parts in (1, 4):
        done = manifest.merkle_manifest(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(parts), ["doc_id", "text"])
        done = done.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
        assert len(done) == 5 and all(r["folded"] == r["root"] for r in done)
        roots.add(done[0]["root"])
    assert len(roots) == 1


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(prints):
    """Smallest id that links of at most two bits reach, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_fingerprint_groups_equal_brute_force(spark, folder, rows):
    got = {r[0]: (r[1], r[2]) for r in jobs.group_by_fingerprint(spark, folder).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    groups = components_of(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_all_close_fingerprints_are_found(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(25)]
    prints = {0, (1 << 64) - 1, *centres}
    for c in centres:
        for flips in (1, 2, 2, 2, 3, 3):
            prints.add(c ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    got = {frozenset(r) for r in simhash.close_fingerprints(spark.createDataFrame(signed, "print long, first long")).collect()}
    unsigned = {i: p % (1 << 64) for p, i in signed}
    assert got == {frozenset((a, b)) for a, b in itertools.combinations(unsigned, 2) if (unsigned[a] ^ unsigned[b]).bit_count() <= 2}


def test_trie_keeps_the_smallest_id_of_each_text():
    rng = random.Random(2)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 7))) for _ in range(600)] + [b"a" * 100_000, b"a" * 100_001]
    trie = TextTrie()
    ends = [trie.insert(text, (7 * i) % 602) for i, text in enumerate(texts)]
    least = {}
    for i, text in enumerate(texts):
        least[text] = min(least.get(text, 10**9), (7 * i) % 602)
    assert [end[2] for end in ends] == [least[text] for text in texts]


def plain_masks(rows):
    first, masks = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = text.encode().split()
        fails = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            any(c in "#$%&*|" for c in text),
            text in first,
        ]
        first.setdefault(text, doc_id)
        masks[doc_id] = fails
    return masks


@pytest.mark.parametrize("trie_bytes", [1, 3000, 32 << 20])
def test_audit_equals_filtering_in_every_order(spark, folder, rows, monkeypatch, trie_bytes):
    monkeypatch.setattr(audit, "TRIE_BYTES", trie_bytes)
    got = {(r["part"], r["filter_order"], r["step"]): r.asDict() for r in jobs.audit_filters(spark, folder).collect()}
    masks, parts = plain_masks(rows), collections.defaultdict(list)
    for r in rows:
        parts[r[2] or ""].append(r[0])
    good = lambda i: bool(i % 4 and i % 2)
    toxic = lambda i: bool(i % 4 and i % 5 == 0)
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    assert len(got) == len(parts) * 600
    for part, ids in parts.items():
        shapley, seen = collections.Counter(), {}
        for order in orders:
            left = set(ids)
            for step, name in enumerate(order, 1):
                fails = {i for i in ids if masks[i]["ABCDE".index(name)]}
                out = fails & left
                left -= out
                shapley[name] += len(out)
                seen[order, step] = dict(
                    part=part, filter_order=order, step=step, kept=len(left), removed=len(out), redundant=len(fails - out),
                    unique_fails=sum(sum(masks[i]) == 1 for i in fails), good_lost=sum(map(good, out)), toxic_lost=sum(map(toxic, out)),
                )
        for (order, step), row in seen.items():
            assert got[part, order, step] == row | {"shapley": shapley[order[step - 1]]}


def test_audit_masks_of_odd_ids(spark):
    rows = [(None, "x", "p"), (None, "x", None), (4, "x", "p"), (4, "x", "p"), (9, "x", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    got = sorted(((r["id"] or 0, r["mask"]) for r in audit.filter_masks(docs).collect()))
    assert got == [(0, 1), (0, 1), (4, 1), (4, 1), (9, 1 | audit.COPY)]


def test_empty_tables_give_no_rows(spark, empty):
    for job in (jobs.prove_documents, jobs.group_by_fingerprint, jobs.audit_filters):
        assert job(spark, empty).collect() == []
