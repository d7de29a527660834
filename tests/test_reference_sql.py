"""Every result with reference SQL equals the DuckDB answer on the sample tables."""

import os

import duckdb
import pytest

from promolens import jobs
from promolens.compare import diff_rows
from promolens.reference_sql import reference_names, reference_sql
from promolens.sources.tables import TABLE_NAMES

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLE_NAMES:
            path = os.path.join(data_root, folder, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, data_root, duck, folder, name):
    expected = duck[folder].execute(reference_sql(name)).fetchall()
    actual = getattr(jobs, name)(spark, os.path.join(data_root, folder)).collect()
    assert diff_rows(actual, expected) == []
