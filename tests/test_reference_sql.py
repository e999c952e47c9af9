"""Every analysis with reference SQL returns the same rows as that SQL run
by DuckDB over the same Parquet tables."""

import duckdb
import pytest

from aulametrics.plans import jobs
from aulametrics.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows

TABLES = ["school_records", "upload_files", "upload_lines"]
NAMES = [n for n in reference_sql_names() if n != "clean_records"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    tables_dir = f"{data_dir}/{scale}"
    job = getattr(jobs, name)
    got = job(spark, tables_dir).collect()
    expected = duckdb_rows(tables_dir, reference_sql(name))
    assert_same_rows(got, expected)
