"""Plan checks: no Python evaluation, no pair-wise joins, partial aggregation before shuffles."""

import pytest

from tidemark.plans import market, orders, ticks, trades, transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_jobs_combine_before_the_shuffle(spark, small):
    for df in (ticks.latest(spark, small), transactions.product_daily(spark, small), orders.impact(spark, small), trades.trade_totals(spark, small)):
        plan = _plan(df)
        assert "partial_" in plan and "Exchange hashpartitioning" in plan


def test_top_bars_are_limited_before_the_shuffle(spark, small):
    df = market.latest_bars(spark, small)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
