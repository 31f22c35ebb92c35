"""CSV round trip, the validated full refresh (missing tables, rejects, rerun, publish together), JDBC append."""

import os
import shutil

import pytest
from furrow.sources.store import VersionedStore
from furrow.sources.tables import FARM_TABLES


def _landing(spark, data_dir, scratch, drop=None):
    root = f"{scratch}/landing"
    os.makedirs(root, exist_ok=True)
    for t in FARM_TABLES:
        if t != drop:
            shutil.copy(os.path.join(data_dir, "odd", f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    return root


def test_unpublished_version_stays_invisible(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/s")
    store.write("t", spark.range(3), "v1")
    store.commit("v1")
    store.write("t", spark.range(5), "v2")  # written but never committed (a stopped run)
    assert store.current() == "v1" and store.read("t").count() == 3
