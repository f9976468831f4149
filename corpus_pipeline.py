"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on what the stage before it kept. The folder holds
the tables, of which the first stage reads ``labels`` to learn from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jobs
from tidemark.llm.exact import exact_copies
from tidemark.llm.jaccard import near_copies
from tidemark.llm.mixing import mix_sources
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import quality_score, train_quality
from tidemark.llm.tokens import count_tokens
from tidemark.session import run_dir, table_path

#: Share of all tokens that the mix keeps.
MIX_SHARE = 0.9


def _keep(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` whose id ``find`` returns for those with an id.

    Rows without an id can't be told apart by it and all stay; rows that repeat an id stay or go together.
    """
    named = docs.where("doc_id IS NOT NULL")
    return named.join(find(named).select("doc_id"), "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id IS NULL"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, jobs.trusted_texts(spark, folder))
    return docs.where(quality_score(F.col("text"), model) >= jobs.GOOD_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, that with the smallest id."""
    return _keep(docs, lambda named: exact_copies(named).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return _keep(docs, lambda named: near_copies(named).where("doc_id = component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the corpus mix; none is repeated."""
    tokens = count_tokens(F.col("text"), jobs.tokenizer_file())
    return mix_sources(docs, jobs.corpus_tree(), tokens, MIX_SHARE, jobs.MIX_WEIGHTS).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(docs, jobs.tokenizer_file(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; each result is written and read again."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
