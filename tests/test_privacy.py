"""Pseudonymisation laws: stable, distinct, never the original, same length digits, joins and counts preserved."""

import datetime as dt
import os

from pyspark.sql import functions as F

from furrow import jobs
from furrow.operators import privacy
from furrow.plans import anonymize

SECRET = "test-secret"  # made up for the test


def test_pseudonyms_are_stable_distinct_and_new(spark):
    # Invented names, made up for the test.
    names = ["Ana Pérez", "ana pérez", "Ñuño Díaz ", "Ana Pérez", None, "  ", "Agro Sur S.A.S."]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    p = df.select("v", privacy.pseudonym("person", F.col("v"), SECRET).alias("p")).collect()
    again = df.repartition(3).select("v", privacy.pseudonym("person", F.col("v"), SECRET).alias("p")).collect()
    m = {r["v"]: r["p"] for r in p}
    assert m == {r["v"]: r["p"] for r in again}
    assert m[None] is None and m["  "] == "  "
    real = [n for n in set(names) if n and n.strip()]
    assert len({m[n] for n in real}) == len(real)
    assert all(m[n] != n for n in real)
    other = df.select(privacy.pseudonym("person", F.col("v"), "other").alias("p")).collect()
    assert other[0]["p"] != m["Ana Pérez"]


def test_surrogate_keys_keep_join_and_orphan_counts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("loans", "instalments")}
    keys = privacy.surrogate_loan_keys(t["loans"], t["instalments"])
    ids = [r["new_id"] for r in keys.collect()]
    assert len(ids) == len(set(ids)) and min(int(i) for i in ids) == 1001
    assert sorted(int(i) for i in ids) == list(range(1001, 1001 + len(ids)))

    def joins(loans, inst):
        lk = loans.select("loan_id").distinct()
        return inst.join(lk, "loan_id").count(), inst.join(lk, "loan_id", "left_anti").where("loan_id is not null").count()

    masked = anonymize.anonymize_tables(
        {"loans": t["loans"], "instalments": t["instalments"]}, SECRET,
        [p for p in anonymize.POLICY if p[0] in ("loans", "instalments")],
    )
    assert joins(t["loans"], t["instalments"]) == joins(masked["loans"], masked["instalments"])
    assert masked["loans"].count() == t["loans"].count()


def test_anonymize_dataset_writes_all_tables_and_fails_on_missing_column(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    report = jobs.anonymize_dataset(spark, root, target=f"{scratch}/anon", secret=SECRET)
    rows = {(r["table_name"], r["column_name"]): r for r in report.collect()}
    assert len(rows) == len(anonymize.POLICY)
    emp = spark.read.parquet(f"{root}/employees.parquet")
    assert rows[("employees", "id_number")]["n_values"] == emp.where("id_number is not null").count()
    from furrow.sources.store import VersionedStore
    store = VersionedStore(spark, f"{scratch}/anon")
    out = store.read("employees")
    assert out.count() == emp.count()
    assert out.join(emp, "full_name", "inner").where("full_name is not null").count() == 0
    assert store.read("_unmasked_free_text").count() > 0
    broken = {"employees": emp.drop("bank_account")}
    try:
        anonymize.anonymize_tables(broken, SECRET, [p for p in anonymize.POLICY if p[0] == "employees"])
    except anonymize.MissingPolicyColumn as e:
        assert "employees.bank_account" in str(e)
    else:
        raise AssertionError("a missing policy column must fail")
