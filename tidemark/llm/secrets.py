"""Secrets in texts: fixed patterns, and a pair of character models that tell random strings from names.

Two first-order Markov models over characters are compared by their log-likelihood ratio: one of
random strings, trained on the values that the fixed patterns found, and one of ordinary
identifiers, trained on long names outside those values. A string that the first explains better is
reported too.
All steps are built-in Spark expressions; only the bounded table of transitions reaches the driver.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import compute_once

#: kind, pattern, group that holds the secret, its least length; in the order in which spans of one start are listed.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
LONG_HEX = "[0-9a-f]{24}"
TOKEN = "[A-Za-z0-9+/_=-]"
#: Strings that may be random: all of 16 characters or more.
CANDIDATE = f"(?<!{TOKEN}){TOKEN}{{16,}}"
#: Strings that people write: long words and names, also with digits and joined by underscores.
ORDINARY = "(?<![A-Za-z0-9_])[A-Za-z_][A-Za-z0-9_]{11,}"
#: Weight of evenly likely transitions beside a character's counted ones, in random and in ordinary strings. It is high for
#: random ones: the keys found use few alphabets, others may use any.
EVEN = {True: 0.5, False: 0.05}
ALPHABET = string.ascii_letters + string.digits + "+/_=-."
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def match_spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 1, present: str | None = None) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, value), counted in code points, end exclusive.

    Start positions follow from the lengths of the pieces between matches. ``present`` is a cheaper
    pattern that holds wherever a wanted match does. Matches whose ``group`` is shorter than
    ``least`` are dropped after matching, so they still use up their characters.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")
    )
    wanted = F.when(text.rlike(present or pattern), found)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    return F.coalesce(F.aggregate(wanted, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"]), none)


def _transitions(value: Column) -> Column:
    """Each pair of neighbouring characters as a number; characters outside the alphabet share one place."""
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.zip_with(places, F.slice(places, F.lit(2), F.length(value)), lambda a, b: a * (len(ALPHABET) + 1) + b)
    return F.when(F.length(value) > 1, F.slice(pairs, F.lit(1), F.length(value) - 1))


def _capital(place: int) -> int:
    """The place of a small letter's capital; other characters keep theirs."""
    return place + 26 if 1 <= place <= 26 else place


def random_string_model(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of every transition, random over ordinary, from rows (value, is_random).

    The result has one entry per pair of characters, whatever the number of rows. Unseen pairs get a
    share of their first character's count, so the ratios don't drift as a table grows. That is one at
    least: without rows of a kind its transitions count as equally likely. Ordinary strings count once
    more in capitals, in which names are written too.
    """
    width = len(ALPHABET) + 1
    seen = labelled.select("is_random", F.explode(_transitions(F.col("value"))).alias("pair")).groupBy("is_random", "pair").count().collect()
    logs = []
    for kind in (True, False):
        counts = [0.0] * width**2
        for row in seen:
            if row["is_random"] == kind:
                counts[row["pair"]] += row["count"]
                if not kind:
                    counts[_capital(row["pair"] // width) * width + _capital(row["pair"] % width)] += row["count"]
        for first in range(0, width**2, width):
            row = counts[first : first + width]
            start = max(1.0, EVEN[kind] * sum(row) / width)
            counts[first : first + width] = [math.log((n + start) / (sum(row) + start * width)) for n in row]
        logs.append(counts)
    return [a - b for a, b in zip(*logs)]


def find_secrets(docs: DataFrame, text_col: str = "text", margin: float = 0.5) -> DataFrame:
    """Add ``base_spans`` (fixed patterns) and ``random_spans`` (model) to every row.

    ``margin`` is the mean log-likelihood ratio per transition from which a string counts as random.
    A string that overlaps a fixed match isn't reported twice. A null text has no spans. Columns of
    the two names in the input are replaced.
    """
    kept = docs.drop("base_spans", "random_spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    present = (None, None, LONG_HEX)
    base = [match_spans(text, p, k, group, least, present[k]) for k, (_, p, group, least) in enumerate(PATTERNS)]
    fixed = compute_once(kept, F.array_sort(F.concat(*base)).alias("base_spans"))
    random = fixed.select(F.explode("base_spans.value").alias("value"), F.lit(True).alias("is_random"))
    apart = lambda span: ~F.exists("base_spans", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    names = F.when(F.size("base_spans") > 0, F.transform(F.filter(match_spans(text, ORDINARY, 0), apart), lambda s: s["value"])).otherwise(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0)))
    ordinary = fixed.select(F.explode(names).alias("value"), F.lit(False).alias("is_random"))
    model = F.split(F.lit(",".join(f"{x:.6f}" for x in random_string_model(random.unionByName(ordinary)))), ",").cast("array<double>")

    def is_random(span: Column) -> Column:
        ratio = F.aggregate(_transitions(span["value"]), F.lit(0.0), lambda total, pair: total + F.get(model, pair))
        return apart(span) & (ratio > margin * (F.length(span["value"]) - 1))

    return fixed.withColumn("random_spans", F.filter(match_spans(text, CANDIDATE, len(PATTERNS)), is_random))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k, *_ in PATTERNS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
