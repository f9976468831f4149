"""Corpus jobs: each takes (spark, folder) and applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.audit import filter_audit, filter_masks
from tidemark.llm.edits import apply_edits, segment_trees
from tidemark.llm.exact import exact_copies
from tidemark.llm.jaccard import near_copies
from tidemark.llm.manifest import fold_proof, merkle_manifest, record_digest
from tidemark.llm.mixing import mix_sources
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import quality_score, train_quality
from tidemark.llm.rules import quality_rules
from tidemark.llm.secrets import find_secrets, match_spans, spans_text
from tidemark.llm.shards import assign_shards
from tidemark.llm.simhash import simhash_groups
from tidemark.llm.substrings import drop_repeated_passages
from tidemark.llm.tokens import count_tokens
from tidemark.session import shared_dir, table_path

#: Scores from here on call a text good.
GOOD_SCORE = 0.3
SEQUENCE_TOKENS = 2048
#: Target weights of the corpus mix among siblings of its tree; 1 where absent.
MIX_WEIGHTS = {"prose": 4.0, "tables": 1.0, "en": 3.0}
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def tokenizer_file(folder: str | None = None) -> str:
    """Content of the byte-level tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def keep_latest_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies of every document; of equal texts the row with the largest id stays."""
    return exact_copies(_documents(spark, folder), keep="largest")


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard by its id, its place there, and its shard after adding one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, folder).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, shards).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the rules of its language and source."""
    return quality_rules(_documents(spark, folder))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per fixed pattern, and all spans as text."""
    found = find_secrets(_documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("base_spans", "random_spans"))).alias("spans"),
    )


def held_out(key: Column) -> Column:
    """True for the fifth of all ids whose labels are kept for testing."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(5)) == 0


def trusted_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled good, without those held out."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).select("doc_id")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from documents labelled good and unlabelled ones."""
    docs = _documents(spark, folder)
    model = train_quality(docs, trusted_texts(spark, folder))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return pack_documents(_documents(spark, folder), tokenizer_file(), SEQUENCE_TOKENS)


def corpus_tree() -> dict[str, Column]:
    """Domain, language and source of a document; texts with table cells are a domain of their own."""
    return {"domain": F.when(F.contains("text", F.lit(" | ")), "tables").otherwise("prose"), "lang": F.col("lang"), "source": F.col("source")}


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a corpus as large as the stored one at the target weights; scarce sources are read twice."""
    shared_dir(spark)
    tree = corpus_tree()
    counted = _documents(spark, folder).select("doc_id", *[c.alias(name) for name, c in tree.items()], count_tokens(F.col("text"), tokenizer_file()).alias("tokens")).checkpoint()
    mixed = mix_sources(counted, {name: F.col(name) for name in tree}, F.col("tokens"), 1.0, MIX_WEIGHTS, max_epochs=2)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def count_redacted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after its e-mail addresses are replaced."""
    docs, tokenizer = _documents(spark, folder), tokenizer_file()
    found = F.transform(match_spans(F.coalesce("text", F.lit("")), EMAIL, 0), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("<email>").alias("replacement")))
    edited = docs.where(F.col("text").rlike(EMAIL)).select(F.col("doc_id").alias("id"), "text", found.alias("edits"))
    shared_dir(spark)
    trees = segment_trees(docs, tokenizer).checkpoint()
    after = apply_edits(trees, edited, tokenizer).select("id", "tokens_after", "bytes_encoded")
    before = F.get("sums", F.lit(1)).cast("long")
    return trees.join(after, "id", "left").select(
        F.col("id").alias("doc_id"), before.alias("tokens_before"), F.coalesce("tokens_after", before).alias("tokens_after"), F.coalesce("bytes_encoded", F.lit(0)).alias("bytes_encoded")
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(_documents(spark, folder))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document without passages of 20 words or more that occurred before, and a digest of what stays."""
    return drop_repeated_passages(_documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it still leads to the root once half of all texts lose their line breaks."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    found = record_digest(*[F.col(c) for c in fields[:-1]], F.replace("text", F.lit("\n"), F.lit("")))
    docs = _documents(spark, folder).select(*fields, F.when(altered, found).alias("altered_leaf"))
    proven = merkle_manifest(docs, fields, carry=["altered_leaf"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    folded = fold_proof(F.coalesce("altered_leaf", "leaf"), F.col("proof"))
    result = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that close fingerprints link it to."""
    return simhash_groups(_documents(spark, folder))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, in all orders, and how many good and toxic texts go with it."""
    labels = spark.read.parquet(table_path(folder, "labels")).groupBy(F.col("doc_id").alias("id"))
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit(filter_masks(_documents(spark, folder)).join(labels, "id", "left"), ["good", "toxic"])
