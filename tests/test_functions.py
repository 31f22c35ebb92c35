"""Column functions against plain-Python references: exact percentages, parsers, name keys and keyed hashes."""

import datetime as dt
import hashlib
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from furrow.functions.dates import month_key, si_no, slash_date, valid_period, whole_number
from furrow.functions.hashing import keyed_hash
from furrow.functions.money import percent


def _pct(num, den, places):
    if num is None or den is None or den == 0:
        return None
    q = Decimal(100) * num / den
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_percent_is_exact_half_away_from_zero(spark):
    rnd = random.Random(9)
    pairs = [(Decimal("99.96"), Decimal("800.00")), (Decimal("-100.04"), Decimal("800.00")), (Decimal("1.00"), Decimal("0.00")),
             (None, Decimal("1.00")), (Decimal("1.00"), None), (Decimal("12344999.99"), Decimal("100000000.00"))]
    for _ in range(400):
        num = Decimal(rnd.randint(-10**12, 10**12)).scaleb(-2)
        den = Decimal(rnd.choice([1, -1]) * rnd.randint(1, 10**10)).scaleb(-2)
        pairs.append((num, den))
    df = spark.createDataFrame(pairs, "n decimal(18,2), d decimal(18,2)")
    for places in (1, 2):
        got = df.select("n", "d", percent(F.col("n"), F.col("d"), places).alias("p")).collect()
        for r in got:
            assert r["p"] == _pct(r["n"], r["d"], places), (r["n"], r["d"], places)


def test_parsers(spark):
    rows = ["2026/6/3", "2026/02/31", "31/02/2026", "s.f.", "", None, "2026-13-01", "2024/02/29", "2026/06/003"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", slash_date(F.col("s")).alias("d")).collect()}
    assert got["2026/6/3"] == dt.date(2026, 6, 3) and got["2024/02/29"] == dt.date(2024, 2, 29)
    assert all(got[k] is None for k in ("2026/02/31", "31/02/2026", "s.f.", "", None, "2026-13-01", "2026/06/003"))
    months = ["2026-05", "05/2026", "2026/05/01", "2026/02/30", "13/2026", "2026-5", " 2026-05", None]
    df = spark.createDataFrame([(m,) for m in months], "s string")
    got = {r["s"]: r["m"] for r in df.select("s", month_key(F.col("s")).alias("m")).collect()}
    assert got["2026-05"] == got["05/2026"] == got["2026/05/01"] == "2026-05"
    assert all(got[k] is None for k in ("2026/02/30", "13/2026", "2026-5", " 2026-05", None))
    nums = ["24", "24.0", "24.5", "x", "", None, "-3"]
    df = spark.createDataFrame([(n,) for n in nums], "s string")
    got = {r["s"]: r["n"] for r in df.select("s", whole_number(F.col("s")).alias("n")).collect()}
    assert got == {"24": 24, "24.0": 24, "24.5": None, "x": None, "": None, None: None, "-3": -3}
    flags = spark.createDataFrame([("SI",), ("NO",), ("si",), (None,)], "s string")
    assert [r[0] for r in flags.select(si_no(F.col("s"))).collect()] == [True, False, None, None]
    per = spark.createDataFrame([("2026-12",), ("2026-13",), ("2026-1",)], "s string")
    assert [r[0] for r in per.select(valid_period(F.col("s"))).collect()] == [True, False, False]


def test_keyed_hash_matches_sha256(spark):
    df = spark.createDataFrame([("0123456789",), ("Ñandú",), (None,)], "v string")
    got = [r[0] for r in df.select(keyed_hash("s3cret", "dom", F.col("v"))).collect()]
    for v, h in zip(["0123456789", "Ñandú"], got):
        digest = hashlib.sha256("\u001f".join(["s3cret", "dom", v]).encode()).hexdigest()
        assert h == int(digest[:15], 16)
    assert got[2] is None
