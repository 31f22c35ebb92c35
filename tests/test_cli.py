"""The command line runs a job with parameters and writes its result to a new folder."""

import os

from furrow.__main__ import available, main


def test_cli_writes_result(spark, data_dir, scratch):
    assert "cash_board" in available() and "kpi_matrix" in available()
    out = f"{scratch}/board"
    main(["cash_board", os.path.join(data_dir, "sf0.001"), "--out", out, "--param", "year=2026", "--param", "scenario=high"])
    df = spark.read.parquet(out)
    assert df.columns[:2] == ["farm_id", "period"] and df.count() > 0
