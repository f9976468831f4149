"""Trade P&L layers and historical value at risk (VaR).

Bronze types the raw text columns, silver adds parsed business times and a load stamp,
and gold picks historical VaR figures from P&L totals. Historical VaR here is the total
at zero-based ascending position ``floor((1 - c) * n)`` among ``n`` per-key totals: no
interpolation and no change of sign, so a figure may be positive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import TRADE_DATE_LAYOUTS, DateLayout, matched_layout, parse_mixed_dates
from tidemark.functions.numbers import is_plain_decimal, is_whole_number, parse_plain_decimal, parse_whole_number
from tidemark.operators.ranking import persist, rank_for_confidence, values_at

PNL_TYPE = "decimal(35,2)"
TOTAL_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class VarSpec:
    """One VaR figure: its label, the key whose totals it ranks, and the confidence level."""

    label: str
    key: str
    confidence: float


# The four figures of the gold layer, in their stored order.
GOLD_VAR_SPECS: tuple[VarSpec, ...] = (
    VarSpec("VaR 95% per trade", "trade_id", 0.95),
    VarSpec("VaR 97.5% per trade", "trade_id", 0.975),
    VarSpec("VaR 95% across all trades", "business_date", 0.95),
    VarSpec("VaR 99% per book", "portfolio_id", 0.99),
)


def bronze_trades(raw: DataFrame) -> DataFrame:
    """Type raw trade text: whole-number book, text date, plain-decimal P&L; keep every row."""
    return raw.select(
        F.col("TradeID").cast("string").alias("trade_id"),
        parse_whole_number(F.col("PortfolioId").cast("string"), "bigint").alias("portfolio_id"),
        F.col("businessDate").cast("string").alias("business_date"),
        parse_plain_decimal(F.col("PnL").cast("string"), PNL_TYPE).alias("pnl"),
    )


def silver_trades(
    bronze: DataFrame,
    run_ts: dt.datetime,
    layouts: Sequence[DateLayout] = TRADE_DATE_LAYOUTS,
) -> DataFrame:
    """Parse the business date with the layout cascade and stamp the run time; drop no row."""
    business_ts = parse_mixed_dates(F.col("business_date"), layouts)
    return bronze.select(
        "trade_id",
        "portfolio_id",
        business_ts.alias("business_ts"),
        F.to_date(business_ts).alias("business_date"),
        "pnl",
        F.lit(run_ts).cast("timestamp_ntz").alias("processed_at"),
    )


def silver_as_text(silver: DataFrame) -> DataFrame:
    """Silver rows for targets without typed timestamps: times as text, P&L as a double."""
    return silver.select(
        "trade_id",
        "portfolio_id",
        F.date_format("business_ts", "yyyy-MM-dd HH:mm:ss").alias("business_ts"),
        F.date_format("business_date", "yyyy-MM-dd").alias("business_date"),
        F.col("pnl").cast("double").alias("pnl"),
        F.date_format("processed_at", "yyyy-MM-dd HH:mm:ss").alias("processed_at"),
    )


def pnl_totals(silver: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Sum P&L per key (nulls skipped, an all-null group totals 0); a null key is one group."""
    keys = [key] if isinstance(key, str) else list(key)
    return silver.groupBy(*keys).agg(F.coalesce(F.sum("pnl"), F.lit(0).cast(TOTAL_TYPE)).alias("total"))


def historical_var(totals: DataFrame, keys: Sequence[str], confidences: Sequence[float], column: str = "total") -> DataFrame:
    """Per group of ``keys``: its number of totals ``n``, and ``var_0``, ``var_1``, ... for each confidence in turn."""
    for c in confidences:
        rank_for_confidence(0, c)  # refuses levels outside [0, 1]
    return values_at(totals, keys, column, {f"var_{i}": lambda n, c=c: F.floor(F.lit(1.0 - c) * n) for i, c in enumerate(confidences)})


def totals_by_sets(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """P&L totals for each key in one aggregation: ``(_set, total)`` with ``_set`` the key's index.

    One shuffle serves every key (grouping sets); a null key value is a group of its own,
    told apart from the rolled-up keys by the grouping id.
    """
    n = len(keys)
    sets = silver.groupingSets([[k] for k in keys], *keys).agg(
        F.coalesce(F.sum("pnl"), F.lit(0).cast(TOTAL_TYPE)).alias("total"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has a 1 bit for each key rolled up; the set of key i leaves only bit n-1-i clear.
    which = F.lit(None).cast("int")
    for i in range(n):
        which = F.when(F.col("_gid") == F.lit(((1 << n) - 1) ^ (1 << (n - 1 - i))), F.lit(i)).otherwise(which)
    return sets.select(which.alias("_set"), "total")


def var_by_key(silver: DataFrame, keys: Sequence[str], confidences: Sequence[float]) -> dict[tuple[str, float], tuple[int, int, float | None]]:
    """For each key and confidence: ``(n, k, value)`` of historical VaR over that key's totals."""
    found = {r["_set"]: r for r in historical_var(totals_by_sets(silver, keys), ["_set"], confidences).collect()}
    out: dict[tuple[str, float], tuple[int, int, float | None]] = {}
    for i, key in enumerate(keys):
        n = found[i]["n"] if i in found else 0
        for j, c in enumerate(confidences):
            value = found[i][f"var_{j}"] if i in found else None
            out[key, c] = (n, rank_for_confidence(n, c), None if value is None else float(value))
    return out


def gold_var(silver: DataFrame, specs: Sequence[VarSpec] = GOLD_VAR_SPECS) -> DataFrame:
    """One row per spec, in order: ``VaR_Type`` label and ``Value`` as a double."""
    result = var_by_key(silver, sorted({spec.key for spec in specs}), sorted({spec.confidence for spec in specs}))
    rows = [(i, spec.label, result[spec.key, spec.confidence][2]) for i, spec in enumerate(specs)]
    return silver.sparkSession.createDataFrame(rows, "ordinal int, VaR_Type string, Value double").orderBy("ordinal").drop("ordinal")


def var_sweep(
    silver: DataFrame,
    groupings: Sequence[tuple[str, str]] = (("trade", "trade_id"), ("business_date", "business_date"), ("portfolio", "portfolio_id")),
    confidences: Sequence[float] = (0.9, 0.95, 0.975, 0.99, 0.995),
) -> DataFrame:
    """Historical VaR for each grouping and confidence, with the group count and chosen rank."""
    result = var_by_key(silver, [key for _, key in groupings], confidences)
    rows = []
    for name, key in groupings:
        for c in confidences:
            n, k, v = result[key, c]
            rows.append((name, float(c), n, k, v))
    return silver.sparkSession.createDataFrame(rows, "grouping string, confidence double, n bigint, k bigint, value double")


def approx_var(
    silver: DataFrame,
    specs: Sequence[VarSpec] = GOLD_VAR_SPECS[:2],
    accuracy: int = 100_000,
) -> DataFrame:
    """Approximate per-key VaR from one quantile sketch pass; rank error about ``n / accuracy``."""
    spark = silver.sparkSession
    rows = []
    for spec in specs:
        totals = pnl_totals(silver, spec.key).select(F.col("total").cast("double").alias("total"))
        kept = persist(totals)
        try:
            n = kept.count()
            if n == 0:
                value = None
            else:
                k = rank_for_confidence(n, spec.confidence)
                p = min(1.0, (min(k, n - 1) + 0.5) / n)
                value = kept.agg(F.percentile_approx("total", p, accuracy)).first()[0]
        finally:
            kept.unpersist()
        rows.append((spec.label, None if value is None else float(value)))
    return spark.createDataFrame(rows, "VaR_Type string, Value double")


def trade_quality_rejects(raw: DataFrame, layouts: Sequence[DateLayout] = TRADE_DATE_LAYOUTS) -> DataFrame:
    """Raw lines failing any typing check, with the failing fields in check order."""
    book = F.col("PortfolioId").cast("string")
    date = F.col("businessDate").cast("string")
    pnl = F.col("PnL").cast("string")
    checks: list[tuple[str, Column]] = [
        ("portfolio_id", ~is_whole_number(book)),
        ("business_date", parse_mixed_dates(date, layouts).isNull()),
        ("pnl", ~is_plain_decimal(pnl) | parse_plain_decimal(pnl).isNull()),
    ]
    reasons = F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in checks])
    return raw.select("TradeID", "PortfolioId", "businessDate", "PnL", reasons.alias("reasons")).where(F.col("reasons") != "")


def date_layout_profile(raw: DataFrame, layouts: Sequence[DateLayout] = TRADE_DATE_LAYOUTS) -> DataFrame:
    """Rows parsed by each layout (0 = none fits), with each layout's share of all rows."""
    spark = raw.sparkSession
    counts = raw.select(matched_layout(F.col("businessDate").cast("string"), layouts).alias("layout")).groupBy("layout").count()
    all_layouts = spark.range(0, len(layouts) + 1).select(F.col("id").cast("int").alias("layout"))
    joined = all_layouts.join(F.broadcast(counts), "layout", "left").select(
        "layout", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count")
    )
    # A window over the handful of layout rows only.
    total = F.sum("row_count").over(Window.partitionBy())
    return joined.select("layout", "row_count", (F.col("row_count") / total).cast("double").alias("share"))
