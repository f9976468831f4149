"""Month-end totals of account balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTALLED = ("COMPANY_CODE", "ACCOUNT_NAME", "CURRENCY_CODE")


def month_end_totals(entries: DataFrame) -> DataFrame:
    """Total balance per month end, company, account name and currency.

    An account counts with its last known balance, also in months without entries: ``carried`` says for how
    many accounts the balance is from an earlier month. Of several balances at one instant the largest
    counts; entries without a balance are left out, and a missing currency is a currency of its own.

    Entries are first reduced to one per account and month. Each of these stands for the months up to the
    account's next one, so only the reduced rows are repeated, and they are summed up where they arise.
    """
    account = (*TOTALLED, "ACCOUNT_NUMBER")
    known = entries.where("BALANCE IS NOT NULL").groupBy(*account, "AS_OF_DATE").agg(F.max("BALANCE").alias("balance"))
    monthly = known.groupBy(*account, F.trunc(F.col("AS_OF_DATE").cast("date"), "month").alias("month")).agg(F.max_by("balance", "AS_OF_DATE").alias("balance"))
    last = entries.where("BALANCE IS NOT NULL").agg(F.trunc(F.max("AS_OF_DATE").cast("date"), "month")).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(Window.partitionBy(*account).orderBy("month")), -1), last)
    held = monthly.withColumn("until", until).withColumn("at", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    totals = held.groupBy(F.last_day("at").alias("month_end"), *(F.col(c).alias(c.lower()) for c in TOTALLED))
    return totals.agg(F.count("*").alias("accounts"), F.count_if(F.col("at") > F.col("month")).alias("carried"), F.sum(F.col("balance").cast("double")).alias("total_balance"))
