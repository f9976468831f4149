import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ranking, risk

RUN = dt.datetime(2025, 6, 1, 12)


def _raw(spark, rows):
    return spark.createDataFrame(rows, "TradeID string, PortfolioId string, businessDate string, PnL string")


HAND = [
    ("X1", "1", "3/4/2025 9:05", "120.50"),
    ("X1", "2", "3/4/2025", "-20.25"),
    ("X2", "1", "3/4/2025 09:05:00", "-300"),
    ("X2", "2", "25/4/2025 16:00:00", "75"),
    ("X3", "3", "03-04-2025", "-40.10"),
    ("X3", "1", "25-04-2025 10:30:00", "10"),
    ("X4", "3", "25/4/2025 9:05", "-500"),
    ("X4", "2", "2/30/2025", "450"),
]


def test_bronze_typing(spark):
    rows = [("T1", "101", "d", "-292.24"), ("T2", " 101", "d", "1,250.00"), ("T3", "", "d", "n/a"), ("T4", None, None, None),
            ("T5", "-7", "d", "75.555"), ("T6", "1e3", "d", "1e3"), ("T7", "99999999999999999999", "d", ".5"), ("T8", "12", "d", "5.")]
    got = {r["trade_id"]: (r["portfolio_id"], r["pnl"]) for r in risk.bronze_trades(_raw(spark, rows)).collect()}
    assert got["T1"] == (101, Decimal("-292.24"))
    assert got["T2"] == (None, None)
    assert got["T3"] == (None, None)
    assert got["T4"] == (None, None)
    assert got["T5"] == (-7, Decimal("75.56"))
    assert got["T6"] == (None, None)
    assert got["T7"] == (None, None)
    assert got["T8"] == (12, None)


def test_gold_hand_values(spark):
    silver = risk.silver_trades(risk.bronze_trades(_raw(spark, HAND)), RUN)
    got = [(r[0], r[1]) for r in risk.gold_var(silver).collect()]
    assert got == [
        ("VaR 95% per trade", -225.0),
        ("VaR 97.5% per trade", -225.0),
        ("VaR 95% across all trades", -340.1),
        ("VaR 99% per book", -540.1),
    ]


def test_rank_rule():
    assert ranking.rank_for_confidence(100, 0.95) == 5
    assert ranking.rank_for_confidence(10, 0.9) == 0
    with pytest.raises(ValueError):
        ranking.rank_for_confidence(10, 1.5)


def test_var_of_empty_input_is_null(spark):
    empty = spark.createDataFrame([], "total decimal(38,2)")
    assert risk.historical_var(empty.withColumn("g", F.lit(1)), ["g"], [0.95]).collect() == []
    silver = risk.silver_trades(risk.bronze_trades(_raw(spark, [])), RUN)
    assert [r["Value"] for r in risk.gold_var(silver).collect()] == [None] * 4


def test_values_at_positions_match_sorting(spark):
    rng = random.Random(7)
    values = [round(rng.gauss(0, 1000), 2) for _ in range(5000)] + [0.0] * 300 + [12.5] * 200
    df = spark.createDataFrame([(Decimal(str(v)),) for v in values], "total decimal(38,2)").repartition(7).withColumn("g", F.lit("all"))
    ranks = [0, 1, 249, 250, 2600, 4999, 5499, 5500, -1]
    got = ranking.values_at(df, ["g"], "total", {f"at{i}": lambda n, k=k: F.lit(k) for i, k in enumerate(ranks)}).first()
    ordered = sorted(Decimal(str(v)) for v in values)
    assert tuple(got) == ("all", 5500, *[ordered[k] for k in ranks[:-2]], None, None)


def test_values_at_positions_of_equal_and_counted_values(spark):
    equal = spark.range(20_000).select(F.lit("g").alias("g"), F.lit(7).alias("v"))
    assert tuple(ranking.values_at(equal, ["g"], "v", {"mid": lambda n: n / 2, "last": lambda n: n - 1}).first()) == ("g", 20_000, 7, 7)
    counted = spark.createDataFrame([("a", 1, 3), ("a", 5, 2), (None, 9, 4)], "g string, v int, c int")
    got = ranking.values_at(counted, ["g"], "v", {f"at{i}": lambda n, i=i: F.lit(i) for i in range(5)}, copies="c").collect()
    assert sorted(map(tuple, got), key=repr) == [("a", 5, 1, 1, 1, 5, 5), (None, 4, 9, 9, 9, 9, None)]


def test_grouped_rank_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in [None, 1, 2, 3]:
        size = 4000 if g == 1 else rng.randint(1, 40)
        rows += [(g, Decimal(str(round(rng.uniform(-500, 500), 2)))) for _ in range(size)]
    df = spark.createDataFrame(rows, "g bigint, total decimal(38,2)")
    got = {r["g"]: (r["n"], r["var_0"]) for r in risk.historical_var(df, ["g"], [0.95]).collect()}
    for g in [None, 1, 2, 3]:
        vals = sorted(v for k, v in rows if k == g)
        k = math.floor((1.0 - 0.95) * len(vals))
        assert got[g] == (len(vals), vals[k])


def test_var_never_rises_with_confidence(spark):
    rng = random.Random(3)
    rows = [(f"T{i % 300}", str(rng.randint(1, 9)), "1/2/2025", f"{rng.uniform(-1000, 1000):.2f}") for i in range(1200)]
    silver = risk.silver_trades(risk.bronze_trades(_raw(spark, rows)), RUN)
    sweep = risk.var_sweep(silver).collect()
    for grouping in ("trade", "business_date", "portfolio"):
        vals = [r["value"] for r in sorted((r for r in sweep if r["grouping"] == grouping), key=lambda r: r["confidence"])]
        vals = [v for v in vals if v is not None]
        assert all(a >= b for a, b in zip(vals, vals[1:]))


def test_approx_var_within_rank_error(spark):
    rng = random.Random(5)
    rows = [(f"T{i}", "1", "1/2/2025", f"{rng.uniform(-1000, 1000):.2f}") for i in range(3000)]
    silver = risk.silver_trades(risk.bronze_trades(_raw(spark, rows)), RUN)
    totals = sorted(float(r[0]) for r in risk.pnl_totals(silver, "trade_id").select("total").collect())
    n = len(totals)
    for label, value in risk.approx_var(silver).collect():
        c = 0.95 if label == "VaR 95% per trade" else 0.975
        k = math.floor((1.0 - c) * n)
        err = math.ceil(0.001 * n)
        assert totals[max(0, k - err)] <= value <= totals[min(n - 1, k + err)]


def test_quality_rejects_reasons(spark):
    rows = [("A", "x", "2/30/2025", "#VALUE!"), ("B", "1", "3/4/2025", "5"), ("C", None, "3/4/2025", "1,250.00"), ("D", "2", None, "3")]
    got = {r["TradeID"]: r["reasons"] for r in risk.trade_quality_rejects(_raw(spark, rows)).collect()}
    assert got == {"A": "portfolio_id,business_date,pnl", "C": "portfolio_id,pnl", "D": "business_date"}


def test_layout_profile_has_six_rows(spark):
    rows = [("A", "1", "3/4/2025", "1"), ("B", "1", "nope", "1")]
    got = {r["layout"]: (r["row_count"], r["share"]) for r in risk.date_layout_profile(_raw(spark, rows)).collect()}
    assert got == {0: (1, 0.5), 1: (0, 0.0), 2: (1, 0.5), 3: (0, 0.0), 4: (0, 0.0), 5: (0, 0.0)}


def test_grouped_var_is_exact_for_large_groups(spark):
    rng = random.Random(13)
    rows = []
    for g in [1, 2, 3]:
        size = {1: 6000, 2: 900, 3: 30}[g]
        rows += [(g, Decimal(str(round(rng.gauss(0, 100), 2)))) for _ in range(size)]
    rows += [(1, Decimal("0.00"))] * 500
    df = spark.createDataFrame(rows, "g bigint, total decimal(38,2)").repartition(5)
    for c in (0.95, 0.5, 0.0, 1.0):
        got = {r["g"]: (r["n"], r["var_0"]) for r in risk.historical_var(df, ["g"], [c]).collect()}
        for g in [1, 2, 3]:
            vals = sorted(v for k, v in rows if k == g)
            k = math.floor((1.0 - c) * len(vals))
            assert got[g] == (len(vals), vals[k] if k < len(vals) else None)


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(21)
    rows = [(f"T{rng.randint(0, 400)}", str(rng.randint(100, 110)), "1/2/2025", f"{rng.uniform(-1000, 1000):.2f}") for _ in range(3000)]
    seen = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, splits in ((1, 1), (3, 5), (16, 2)):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            silver = risk.silver_trades(risk.bronze_trades(_raw(spark, rows).repartition(splits)), RUN)
            seen.append((tuple(map(tuple, risk.gold_var(silver).collect())), tuple(map(tuple, risk.var_sweep(silver).collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1] == seen[2]
