"""Jobs compared with reference SQL run in DuckDB over the same raw tables."""

import duckdb
import pytest

from reelhouse import jobs
from reelhouse.plans.sql import available, reference_sql
from reelhouse.sources.tables import RAW_TABLES, read_table, table_path
from reelhouse.streaming.jobs import failure_rates
from tests.conftest import rows_of

# Results whose job is a stream: the batch form states the same result.
BATCH_FORMS = {
    "page_failure_rate_hourly": lambda spark, base: failure_rates(read_table(spark, base, "listing_pages")),
}


def duck_rows(base_dir, name, columns):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base_dir, t)}')")
    sql = reference_sql(name)
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql})").fetchall()


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    job = BATCH_FORMS.get(name) or getattr(jobs, name)
    df = job(spark, base)
    got = rows_of(df.collect())
    want = rows_of(duck_rows(base, name, df.columns))
    assert len(got) == len(want)
    assert got == want
