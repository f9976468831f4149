"""Sources, sinks and whole jobs over the small and odd tables, against DuckDB reference SQL."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import duckdb_rows
from tidemark.plans import compliance, orders, ticks, trades, transactions
from tidemark.session import run_dir
from tidemark.sources import files, tables


def test_missing_table_fails_before_writing(spark):
    with pytest.raises(tables.MissingTableError):
        tables.table_scan(spark, "no_such_people_table")


def test_export_rerun_appends_a_second_copy(spark, small):
    out = f"{run_dir(spark, 'test_export')}/export"
    source = transactions.transactions(spark, small)
    transactions.export_table(source, out)
    transactions.export_table(source, out)
    assert spark.read.parquet(out).count() == 2 * source.count()


def test_layer_tables_hold_their_rows(spark, small):
    tables_ = trades.LayerTables(root=run_dir(spark, "test_layers"))
    trades.trade_run(spark, trades.raw_trades(spark, small), tables_)
    assert spark.table(tables_.bronze).count() == spark.table(tables_.silver).count() == trades.raw_trades(spark, small).count()
    assert spark.table(tables_.gold).count() == 4


def test_compliance_run_audits_masked_rows(spark, small):
    audit = compliance.compliance_run(spark, small)
    masked = spark.table("trx_clear_data")
    assert audit.count() == masked.count()
    assert sorted(r[0] for r in audit.select("audit_id").collect())[0].endswith("-000000")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approximate_counts_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    approx = {(r[0], r[1]): r[2] for r in transactions.approx_users(spark, folder).collect()}
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows("SELECT transaction_date, product_name, count(DISTINCT user_id) FROM account_txns GROUP BY ALL", folder)}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    approx = {r[0]: r[1] for r in orders.approx_orders(spark, folder).collect()}
    exact = {r[0]: r[1] for r in duckdb_rows(orders.DECODE_SQL.replace("SELECT " + orders._EVENT_COLUMNS_SQL + " FROM decoded", "SELECT stock, count(DISTINCT order_reference_number) FROM decoded WHERE is_object GROUP BY stock"), folder)}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_a_failed_replace_keeps_the_old_table(spark):
    folder = run_dir(spark, "test_replace")
    tables.replace_table(spark.range(3), "kept_table", folder)
    with pytest.raises(Exception):
        tables.replace_table(spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")), "kept_table", folder)
    assert spark.table("kept_table").count() == 3
    tables.replace_table(spark.table("kept_table").where("id > 0"), "kept_table", folder)
    assert spark.table("kept_table").count() == 2


def test_csv_texts_survive_by_header_name(spark, tmp_path):
    texts = [None, "", " ", "a,b", 'say "x"', '"', '""', "\\", '\\"', "x\\", "two\nlines", "two\r\nlines", "\r", "\n", " é日 ", "TradeID", "#x", "null", "'"]
    rows = [(t, texts[-i], "end" if i % 2 else None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "b string, a string, c string").repartition(3)
    files.write_csv(frame, str(tmp_path / "out"))
    assert sorted(map(repr, map(tuple, files.csv_scan(spark, str(tmp_path / "out"), ["b", "a", "c"]).collect()))) == sorted(map(repr, rows))
    other = spark.createDataFrame([("1", "2", "3")], "a string, b string, c string")
    files.write_csv(other, str(tmp_path / "out" / "late"))
    with pytest.raises(Exception):
        files.csv_scan(spark, [str(tmp_path / "out"), str(tmp_path / "out" / "late")], ["b"]).collect()
