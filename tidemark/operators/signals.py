"""Trading signals on stored bars: a moving-average strategy's backtest, and a forecast of the next return."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import row_ordinal

FEATURES = ("last_return", "return_before", "price_range")


def single_bars(stored: DataFrame) -> DataFrame:
    """Bars with a positive close, one per ticker and time: the one loaded last, then with the larger close, high and low."""
    last = F.max(F.struct("inserted_at", "close", "high", "low")).alias("b")
    return stored.where("close > 0").groupBy("ticker", "datetime").agg(last).select("ticker", "datetime", "b.close", "b.high", "b.low")


def crossover_backtest(bars: DataFrame, fast: Sequence[int], slow: Sequence[int], block: int = 100_000) -> DataFrame:
    """Result per ticker of holding it while the mean of its last ``fast`` closes is above that of its last ``slow`` ones.

    ``bars`` has one row per ``ticker`` and ``datetime``. All bars are numbered and cut into blocks of ``block``, so a
    ticker with a very long history is worked on by many tasks. A block also gets the bars just before it, which
    its first averages need; what happens to the equity within blocks is then put together in order.
    """
    longest = max(*fast, *slow)
    if block <= longest:
        raise ValueError(f"a block must hold more than {longest} bars")
    # Closes have four decimals: as whole numbers their sums are exact.
    points = (F.col("close") * 10_000).cast("long").alias("points")
    numbered = row_ordinal(bars.select("ticker", "datetime", points), ["ticker", "datetime"], name="position")
    home = F.expr(f"position div {block}")
    homes = F.when(F.col("position") % block >= block - longest, F.array(home, home + 1)).otherwise(F.array(home))
    placed = numbered.select("ticker", "position", "points", F.explode(homes).alias("block")).withColumn("own", F.col("block") == home)

    series = Window.partitionBy("ticker", "block").orderBy("position")
    total = lambda n: F.sum("points").over(series.rowsBetween(1 - n, 0))
    above = lambda f, s: (F.row_number().over(series) >= s) & (total(f) * s > total(s) * f)
    pairs = F.array(*[F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), above(f, s).alias("long")) for f in fast for s in slow])
    growth = F.col("points") / F.lag("points").over(series)
    signals = placed.select("ticker", "block", "position", "own", growth.alias("growth"), pairs.alias("pairs"))
    signals = signals.select("ticker", "block", "position", "own", "growth", F.inline("pairs"))

    run = Window.partitionBy("ticker", "block", "fast", "slow").orderBy("position")
    held = signals.withColumn("held", F.lag("long", 1, False).over(run))
    equity = held.withColumn("equity", F.product(F.when(F.col("own") & F.col("held"), F.col("growth")).otherwise(1.0)).over(run))
    peaks = equity.withColumn("peak", F.greatest(F.lit(1.0), F.max("equity").over(run)))
    parts = peaks.groupBy("ticker", "fast", "slow", "block").agg(
        F.count_if("own").alias("bars"),
        F.count_if(F.col("own") & F.col("long") & ~F.col("held")).alias("entries"),
        F.max_by("equity", "position").alias("growth"),
        F.max("equity").alias("top"),
        F.min("equity").alias("low"),
        F.min(F.col("equity") / F.col("peak")).alias("fall"),
    )

    earlier = Window.partitionBy("ticker", "fast", "slow").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    started = parts.withColumn("start", F.coalesce(F.product("growth").over(earlier), F.lit(1.0)))
    ranked = started.withColumn("peak", F.max(F.col("start") * F.col("top")).over(earlier))
    return ranked.groupBy("ticker", "fast", "slow").agg(
        F.sum("bars").alias("bars"),
        F.sum("entries").alias("entries"),
        F.max_by(F.col("start") * F.col("growth"), "block").alias("final_equity"),
        (F.min(F.least("fall", F.col("start") * F.col("low") / F.col("peak"))) - 1).alias("max_drawdown"),
    )


def least_squares(rows: int, means: np.ndarray, spread: np.ndarray) -> list[float] | None:
    """Intercept and slopes for the last variable by the others, from their means and summed products of deviations.

    None where several models fit equally well: a feature never changes, or follows from the others.
    """
    scale = np.sqrt(np.diag(spread)[:-1])
    if not (scale > 1e-12 * np.sqrt(rows) * np.abs(means[:-1])).all():
        return None
    related = spread[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < 1e-10:
        return None
    slopes = np.linalg.solve(related, spread[:-1, -1] / scale) / scale
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def models_by_day(rows: DataFrame, least_rows: int) -> DataFrame:
    """The linear model of every ``date``, fitted on all earlier days: ``train_rows`` and ``weights``.

    Tasks reduce each day to means and covariances. Only these, one row per calendar day, are then added up in order.
    """
    columns = (*FEATURES, "actual")
    known = [F.when(F.col("actual").isNotNull(), F.col(c)) for c in columns]
    days = rows.groupBy("date").agg(
        F.count("actual").alias("n"), F.array(*[F.avg(c) for c in known]).alias("means"), F.array(*[F.covar_pop(a, b) for a in known for b in known]).alias("spread")
    )
    width = len(columns)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, means, spread = 0, np.zeros(width), np.zeros((width, width))
        for batch in batches:
            models = []
            for date, n, day_means, day_spread in batch.itertuples(index=False, name=None):
                models.append((date, seen, least_squares(seen, means, spread) if seen >= least_rows else None))
                if n:
                    shift, total = np.asarray(day_means, float) - means, seen + n
                    spread = spread + np.reshape(day_spread, (width, width)).astype(float) * n + np.outer(shift, shift) * (seen * n / total)
                    means, seen = means + shift * (n / total), total
            yield pd.DataFrame(models, columns=["date", "train_rows", "weights"])

    return days.repartition(1).sortWithinPartitions("date").mapInPandas(fit, "date date, train_rows long, weights array<double>")


def return_forecast(bars: DataFrame, least_rows: int = 50) -> DataFrame:
    """The return that follows each bar within its day, and its forecast by a linear model of all earlier days.

    ``bars`` has one row per ``ticker`` and ``datetime``. A row needs two bars before it on its day. The forecast is
    null while the model has fewer than ``least_rows`` rows to learn from, or isn't unique.
    """
    day = Window.partitionBy("ticker", "date").orderBy("datetime")
    close = F.col("close").cast("double")
    returns = bars.withColumn("date", F.to_date("datetime")).withColumn("last_return", close / F.lag(close).over(day) - 1)
    rows = returns.select(
        "ticker", "datetime", "date", "last_return",
        F.lag("last_return").over(day).alias("return_before"),
        ((F.col("high") - F.col("low")).cast("double") / close).alias("price_range"),
        F.lead("last_return").over(day).alias("actual"),
    ).where(F.col("return_before").isNotNull())
    weights = F.col("weights")
    forecast = sum((weights[i + 1] * F.col(c) for i, c in enumerate(FEATURES)), weights[0])
    # One model per calendar day is always small enough to broadcast.
    return rows.join(F.broadcast(models_by_day(rows, least_rows)), "date").select("ticker", "datetime", "actual", "train_rows", forecast.alias("forecast"))
