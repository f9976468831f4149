import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tidemark.functions.hashing import double_text, row_checksum
from tidemark.operators import compliance
from tidemark.operators.ranking import row_ordinal

RUN = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)
PEOPLE = "id bigint, full_name string, email string, signup_date timestamp_ntz, transaction_amount double"


def test_ordinals_gap_free_under_any_partitioning(spark):
    ids = list(range(1000, 0, -3))
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(parts)
        got = sorted((r["id"], r["ordinal"]) for r in row_ordinal(df, ["id"], buckets=5).collect())
        assert got == list(zip(sorted(ids), range(len(ids))))


def test_ordinals_with_ties_stay_unique(spark):
    df = spark.createDataFrame([(k % 4,) for k in range(200)], "k int")
    got = row_ordinal(df, ["k"], start=1).collect()
    assert sorted(r["ordinal"] for r in got) == list(range(1, 201))
    by_key = {}
    for r in got:
        by_key.setdefault(r["k"], []).append(r["ordinal"])
    assert all(max(v) < min(by_key[k + 1]) for k, v in by_key.items() if k + 1 in by_key)


def test_mask_and_audit_hand_case(spark):
    # A made-up person for the test.
    df = spark.createDataFrame([(10001, "Ada Test", "ada.test@example.org", dt.datetime(2025, 1, 1), 12.5)], PEOPLE)
    masked = compliance.mask_pii(df)
    row = masked.first()
    assert row["full_name"] == "e277883b9cb957c57b57fa6c5ce4c8378c7bda6128e9d6f217752df09c015d62"
    assert row["email"] == "17ce712c4859c2ca4c6c9476429ec7ae5f02ea57bf674362a4403cc815735250"
    audit = compliance.audit_log(masked, RUN, operation_type="mask_pii", user_id="af_service_user").first()
    assert audit["row_checksum"] == "7bb8bc5091ce726f"
    assert audit["operation_time"] == "2025-06-01T12:00:00+00:00"
    assert audit["timestamp_utc"] == 1748779200.0
    assert audit["audit_id"] == "AUD-a32e6527544449d7-000000"
    assert audit["columns_accessed"] == "id,full_name,email,signup_date,transaction_amount"


def test_masking_keeps_case_space_and_nulls(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([(1, "Zoë", None, dt.datetime(2020, 1, 1), 1.0), (2, "ZOË", " a@b.test", dt.datetime(2020, 1, 1), 2.0)], PEOPLE)
    got = {r["id"]: (r["full_name"], r["email"]) for r in compliance.mask_pii(df).collect()}
    assert got[1] == (hashlib.sha256("Zoë".encode()).hexdigest(), None)
    assert got[2] == (hashlib.sha256("ZOË".encode()).hexdigest(), hashlib.sha256(" a@b.test".encode()).hexdigest())


def test_checksum_agrees_with_python(spark):
    rows = [(7, "x", None, dt.datetime(2021, 3, 4, 5, 6, 7), 300.0), (8, None, "e", None, None), (9, "y", "z", dt.datetime(2019, 1, 1), 1e7)]
    df = spark.createDataFrame(rows, PEOPLE)
    got = {r["id"]: r["c"] for r in df.select("id", row_checksum(df).alias("c")).collect()}

    def text(v):
        if v is None:
            return "None"
        if isinstance(v, float):
            return f"{v:.1f}" if v == int(v) and abs(v) < 1e16 else repr(v)
        return str(v)

    for r in rows:
        expected = hashlib.sha256("".join(text(v) for v in r).encode()).hexdigest()[:16]
        assert got[r[0]] == expected


def test_double_text_is_plain_and_shortest(spark):
    values = [12.5, 300.0, 93.49, 1e7, 123456789.125, 0.0001, -2.5e-05, 1.5e16, 0.001, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    assert got == ["12.5", "300.0", "93.49", "10000000.0", "123456789.125", "0.0001", "-0.000025", "15000000000000000.0", "0.001", "5.0"]
    assert [float(g) for g in got] == values


def test_verify_statuses(spark):
    df = spark.createDataFrame([(1, "a", "b", dt.datetime(2020, 1, 1), 1.0), (2, "c", "d", dt.datetime(2020, 1, 1), 2.0), (3, "e", "f", dt.datetime(2020, 1, 1), 3.0)], PEOPLE)
    audit = compliance.audit_log(df, RUN)
    edited = df.where("id != 3").withColumn("transaction_amount", F.when(F.col("id") == 2, 9.0).otherwise(F.col("transaction_amount")))
    edited = edited.unionByName(df.where("id = 1").withColumn("id", F.lit(-1).cast("bigint")))
    got = {r["record_id"]: r["status"] for r in compliance.verify_checksums(edited, audit).collect()}
    assert got == {1: "ok", 2: "changed", 3: "missing", -1: "new"}


def test_default_user_and_padding(spark):
    df = spark.createDataFrame([(i, "n", "e", dt.datetime(2020, 1, 1), 1.0) for i in range(3)], PEOPLE)
    rows = compliance.audit_log(df, RUN, user_id="").orderBy("record_id").collect()
    assert {r["user_id"] for r in rows} == {"system"}
    assert [r["audit_id"][-6:] for r in rows] == ["000000", "000001", "000002"]


def test_ordinals_stay_gapless_when_written_with_other_columns(spark, tmp_path):
    rows = spark.range(100_000).select((F.col("id") * 7919 % 100_003).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    row_ordinal(rows, ["key"]).write.parquet(str(tmp_path / "numbered"))
    found = spark.read.parquet(str(tmp_path / "numbered")).agg(F.min("ordinal"), F.max("ordinal"), F.countDistinct("ordinal")).first()
    assert tuple(found) == (0, 99_999, 100_000)
