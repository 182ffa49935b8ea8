"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from keyspace.plans import checks, customers, filters, registry, typing_jobs
from keyspace.streaming import jobs as streams

TABLES = ["capacity_plans", "seed_terms", "keystrokes", "events", "customer"]

CASES = [
    ("availability_slice_customers", checks.availability_slice_customers,
     customers.CUSTOMER_STATUS_COUNTS_SQL),
    ("filter_sizing", filters.filter_sizing, filters.FILTER_SIZING_SQL),
    ("seed_terms_intake", registry.seed_terms_intake, registry.SEED_TERMS_INTAKE_SQL),
    ("keystroke_intake", typing_jobs.keystroke_intake, typing_jobs.KEYSTROKE_INTAKE_SQL),
    ("late_keystrokes", typing_jobs.late_keystrokes, typing_jobs.LATE_KEYSTROKES_SQL),
    ("keystroke_debounce", typing_jobs.keystroke_debounce, typing_jobs.KEYSTROKE_DEBOUNCE_SQL),
    ("debounce_savings", typing_jobs.debounce_savings, typing_jobs.DEBOUNCE_SAVINGS_SQL),
    ("event_bursts_shared", typing_jobs.event_bursts_shared, typing_jobs.EVENT_BURSTS_SHARED_SQL),
    ("keystroke_debounce_stream", streams.keystroke_debounce_stream,
     streams.KEYSTROKE_DEBOUNCE_STREAM_SQL),
]


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "timestamp"):
        return round(v.timestamp() * 1e6)
    return v


def rows_of(records):
    return sorted((tuple(norm_value(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, folder, name, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = rows_of(con.execute(sql).fetchall())
    got_df = job(spark, folder)
    got = rows_of(got_df.collect())
    assert len(got) == len(want)
    assert got == want
