"""Reports against their reference SQL, run in DuckDB over the same files."""

import os

import duckdb
import pytest

from deskpulse.operators import entities_sql, features_sql, history_sql, questions_sql, reports_sql
from deskpulse.plans import jobs
from tests.helpers import assert_rows_equal

ORACLE_SQL = {**reports_sql.ORACLE_SQL, **entities_sql.ORACLE_SQL, **features_sql.ORACLE_SQL,
              **questions_sql.ORACLE_SQL, **history_sql.ORACLE_SQL}
TABLES = ["companies", "customers", "agents", "tickets", "ticket_interactions"]
# Reports without a fully determined row order.
UNORDERED = {"table_counts", *history_sql.ORACLE_SQL}


_CONNECTIONS = {}


def duck_for(folder):
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    duck = duck_for(path)
    got_df = getattr(jobs, name)(spark, path)
    got = [r.asDict() for r in got_df.collect()]
    cur = duck.execute(ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert got_df.columns == cols
    assert len(got) > 0 or folder == "odd"
    assert_rows_equal(got, want, cols, ordered=name not in UNORDERED)
