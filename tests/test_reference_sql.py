"""Every query that ships reference SQL returns the same rows as that SQL in DuckDB.

Run on the sf0.01 tables and on the small copy with extra nulls and repeated
deliveries.
"""

from __future__ import annotations

import duckdb
import pytest

from knowhow.operators import reference_sql, reference_sql_names
from knowhow.plans import jobs
from knowhow.sources.tables import SCHEMAS
from tests.compare import canonical, duck_rows, spark_rows
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(folder)}/{name}.parquet')")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, duck, folder, name):
    df = getattr(jobs, name)(spark, data_dir(folder))
    columns, got = spark_rows(df)
    want = duck_rows(duck[folder], reference_sql(name), columns)
    assert len(got) == len(want)
    assert canonical(got) == canonical(want)
