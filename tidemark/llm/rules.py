"""Quality rules whose thresholds follow the data: quantile sketches per language and source set the limits.

Each text is measured once. Mergeable quantile sketches of the measures are kept per language and
source and merged per language; the fewer texts a source has, the more its limits are those of its
language. The limits are then joined to the measures. All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import compute_once
from tidemark.session import shared_dir

WINDOW_WORDS = 8
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Measures with adaptive limits: a high quantile of the group, and how many times its distance to the median is added to it.
#: Junk fills the far tail of some measures, so their quantile lies below it; repeats are rare in any text and show only there.
LIMITS = {"symbol_rate": (0.8, 8.0), "repeat_rate": (0.99, 1.0), "dup_line_rate": (0.99, 1.0), "upper_rate": (0.8, 8.0), "word_length": (0.8, 8.0)}
#: What the rates of single characters and words are shares of.
WHOLES = {"symbol_rate": "word_chars", "repeat_rate": "n_words", "upper_rate": "word_chars"}


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word and line counts of every whole text; a null text counts as empty.

    ``n_repeat_words`` counts the words that lie in an eight-word window found twice or more in the
    text. Equal windows become neighbours by sorting their hashes, and only texts that have equal
    windows are sorted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_upper", "n_repeat_words")
    base = docs.drop(*names, "__words", "__hashes", "__sorted")
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    only = lambda kind: F.length(F.regexp_replace(text, f"[^{kind}]+", ""))
    split = compute_once(base, words.alias("__words"), lines.alias("__lines"))
    n = F.size("__words")
    windows = F.transform(F.sequence(F.lit(1), n - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice("__words", i, WINDOW_WORDS)))
    counted = compute_once(
        split,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        only(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.size("__lines").cast("long").alias("n_lines"),
        only("A-Z").cast("long").alias("n_upper"),
        F.when(n >= WINDOW_WORDS, windows).alias("__hashes"),
    ).drop("__words", "__lines")
    repeats = F.size(F.array_distinct("__hashes")) < F.size("__hashes")
    placed = F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ranked = compute_once(counted, F.when(repeats, F.sort_array(placed)).alias("__sorted")).drop("__hashes")
    beside = lambda h, i, step: F.coalesce(F.when(i + step >= 0, F.get("__sorted", i + step)["h"]) == h, F.lit(False))
    twice = F.filter("__sorted", lambda x, i: beside(x["h"], i, -1) | beside(x["h"], i, 1))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    covered = F.aggregate(starts, nothing, lambda s, i: F.struct((s["words"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).alias("words"), i.alias("last")), lambda s: s["words"])
    return ranked.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__sorted")


def _rates() -> dict[str, Column]:
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbol_rate": per("n_symbols", "word_chars"), "repeat_rate": per("n_repeat_words", "n_words"), "dup_line_rate": per("n_dup_lines", "n_lines"),
        "upper_rate": per("n_upper", "word_chars"), "word_length": per("word_chars", "n_words"),
    }


def adaptive_limits(rates: DataFrame, full_rows: int = 200) -> DataFrame:
    """Upper limit of every measure per ``lang`` and ``source``, from the group's own upper tail as ``LIMITS`` says.

    Below ``full_rows`` rows a group's limits count in proportion to its rows, and its language's for the
    rest, so they move steadily as a table grows. Nulls are a group of their own.
    """
    sketches = rates.groupBy("lang", "source").agg(F.count("*").alias("rows"), *[F.kll_sketch_agg_double(m).alias(m) for m in LIMITS])
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in LIMITS])

    def limit(measure: str) -> Column:
        share, times = LIMITS[measure]
        at = lambda sketch, share: F.kll_sketch_get_quantile_double(sketch, F.lit(share))
        upper = lambda sketch: at(sketch, share) + times * (at(sketch, share) - at(sketch, 0.5))
        own = F.least(F.col("rows") / full_rows, F.lit(1.0))
        return (own * upper(measure) + (1 - own) * upper(f"all_{measure}")).alias(f"max_{measure}")

    langs = merged.withColumnRenamed("lang", "__lang")
    return sketches.join(langs, F.col("lang").eqNullSafe(F.col("__lang"))).select("lang", "source", *[limit(m) for m in LIMITS])


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    The base rule fails texts of fewer than 20 words or with more than 30 % of their words in
    repeated windows; the others are kept when no measure exceeds its group's limit. A rate has to
    exceed it by more than chance, two standard deviations of its count, so a few symbols fail no
    text. Empty and null texts fail the base rule.
    """
    shared_dir(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    measured = text_measures(narrow).drop("text").withColumns(_rates()).checkpoint()
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    limits = adaptive_limits(measured.where(~base_failed)).withColumnsRenamed({"lang": "__lang", "source": "__source"})
    within = F.lit(True)
    for m in LIMITS:
        chance = 2 * F.sqrt(F.col(m) / F.greatest(F.col(WHOLES[m]), F.lit(1))) if m in WHOLES else F.lit(0.0)
        within = within & F.coalesce(F.col(m) - chance <= F.col(f"max_{m}"), F.lit(True))
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    return measured.join(limits, same, "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), (~base_failed & within).alias("kept"), *LIMITS
    )
