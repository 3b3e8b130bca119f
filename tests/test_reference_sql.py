"""Queries with an exact statement agree with DuckDB SQL over the same raw tables."""

import duckdb
import pytest

from inkwell import jobs
from inkwell.sql import REFERENCE_SQL_FILES, reference_sql

TABLES = ("book_orders", "requisitions")
KEYS = {
    "clean_orders": ("OrderID",),
    "fulfillment_measures": ("month_start",),
    "order_channel_measures": ("year",),
    "customer_measures": ("month_start",),
    "daily_revenue_anomalies": ("order_date",),
    "plan_revenue": ("plan_month", "Channel", "scenario"),
    "naive_forecast": ("Channel", "forecast_month"),
    "wma_trend_forecast": ("Channel", "forecast_month"),
    "recruitment_funnel": ("stage_order",),
    "salary_ranges": ("JobTitle",),
    "monthly_sales_summary": ("month_start", "Channel", "BookID"),
    "monthly_channel_trends": ("month_start", "Channel"),
    "top5_book_trend": ("BookID", "month_start"),
}


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL_FILES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = data_dir / scale
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/**/*.parquet')"
                    if (folder / f"{t}.parquet").is_dir() else
                    f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, r)) for r in cur.fetchall()]
    got = [r.asDict() for r in getattr(jobs, name)(spark, str(folder)).collect()]
    key = KEYS[name]
    w = {tuple(r[k] for k in key): r for r in want}
    g = {tuple(r[k] for k in key): r for r in got}
    assert set(w) == set(g)
    for k, row in w.items():
        for c in cols:
            assert _close(row[c], g[k][c]) or (row[c] is None and g[k][c] is None), (k, c)
