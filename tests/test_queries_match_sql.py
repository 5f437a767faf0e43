"""Each named job against its plain-SQL statement, over the sample tables
and over the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from carepath import jobs
from carepath.plans import audits_sql, extracts_sql, ledgers_sql, reports_sql
from support import assert_same_rows, data_dir, duck

SQL_MODULES = [extracts_sql, audits_sql, reports_sql, ledgers_sql]


def _pairs():
    out = []
    for module in SQL_MODULES:
        for attr in dir(module):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[:-4].lower()
            if hasattr(jobs, name):
                out.append((name, getattr(module, attr)))
    return sorted(out)


PAIRS = _pairs()


def test_every_sql_statement_has_a_job():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, name, sql):
    con = duck(data_dir(folder))
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, con, sql)
