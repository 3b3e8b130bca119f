"""DuckDB SQL that states what some queries return, kept beside the query code.

Each statement reads the raw tables under their own names. ``reference_sql(name)`` gives
the statement with its shared parts filled in; the tests compare the Spark query with it.
"""

from __future__ import annotations

import pathlib

_HERE = pathlib.Path(__file__).resolve().parent

# Query name -> SQL file, relative to the package.
REFERENCE_SQL_FILES = {
    "clean_orders": "operators/clean_orders.sql",
    "fulfillment_measures": "operators/fulfillment_measures.sql",
    "order_channel_measures": "operators/order_channel_measures.sql",
    "customer_measures": "operators/customer_measures.sql",
    "daily_revenue_anomalies": "operators/daily_revenue_anomalies.sql",
    "plan_revenue": "plans/plan_revenue.sql",
    "naive_forecast": "plans/naive_channel_forecast.sql",
    "wma_trend_forecast": "plans/wma_trend_channel_forecast.sql",
    "recruitment_funnel": "operators/recruitment_funnel.sql",
    "salary_ranges": "operators/salary_ranges.sql",
    "monthly_sales_summary": "operators/monthly_sales_summary.sql",
    "monthly_channel_trends": "operators/monthly_channel_trends.sql",
    "top5_book_trend": "operators/top5_book_trend.sql",
}

# Shared statements that others embed as ``{name}``.
_PARTS = {"clean_orders": "operators/clean_orders.sql",
          "channel_monthly_revenue": "plans/channel_monthly_revenue.sql"}


def _read(rel: str) -> str:
    return (_HERE / rel).read_text()


def _body(rel: str) -> str:
    return "\n".join(line for line in _read(rel).splitlines()
                     if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    sql = _read(REFERENCE_SQL_FILES[name])
    while any("{" + part + "}" in sql for part in _PARTS):
        for part, rel in _PARTS.items():
            sql = sql.replace("{" + part + "}", _body(rel))
    return sql
