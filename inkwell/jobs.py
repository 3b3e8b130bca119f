"""Ready-to-run jobs: each takes a SparkSession and a source folder of raw Parquet tables and
returns the result DataFrame (lazy; nothing is collected).

These bind the operators to the publisher's table names and the default parameters
(``as_of`` 2026-06-30, fiscal year from July in the calendar). Call the operators directly
for other parameters.

Jobs that produce a table of the batch (cleaned tables, lookups, curated analytics, plans)
write it as the newest version of ``layer/table`` under ``output_dir`` and return the table as read back
from storage, which also cuts the lineage: a lost executor recomputes from the written
files, not from the raw input. ``full_refresh`` runs every stage in order; while it runs,
later stages read the cleaned tables that earlier stages wrote.
"""

from __future__ import annotations

import contextvars
import datetime as dt
import functools
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import (
    analytics, audit, basket, breakdown, cleaning, enrich, incremental, measures, quality, reports, star, views,
    windows, worklists,
)
from inkwell.operators.windows import reliable_checkpoint
from inkwell.plans import forecast, models, planning
from inkwell.sources import landing, payloads
from inkwell.sources.catalog import Sources
from inkwell.sources.tables import (
    code_digest, current_version, new_version, output_dir, table_path, write_table,
)

AS_OF = dt.date(2026, 6, 30)
# The day that ages, tenures and recency are measured on; a full refresh may set another.
_as_of: contextvars.ContextVar[dt.date] = contextvars.ContextVar("inkwell_as_of", default=AS_OF)

# The time that forecasts are stamped with; by default that of the call.
_run_time: contextvars.ContextVar[dt.datetime | None] = contextvars.ContextVar("inkwell_run_time", default=None)

# While a full refresh runs, Spark removes a query's shuffle files when the query ends; otherwise those of all stages
# would pile up on the executors' disks until the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The sources of a running full refresh, so its stages share the tables already written.
_ACTIVE: contextvars.ContextVar[Sources | None] = contextvars.ContextVar("inkwell_sources",
                                                                          default=None)


def _src(spark: SparkSession, folder: str) -> Sources:
    active = _ACTIVE.get()
    if active is not None and active.folder == folder:
        return active
    return Sources(spark, folder)


def store(spark: SparkSession, folder: str, layer: str, name: str, df: DataFrame, made_from: str = "") -> DataFrame:
    """Write ``df`` as a new version of the table ``<output_dir>/<layer>/<name>`` and read it back.

    The newest complete version is the table. Earlier ones stay, so a result that was handed
    out before can still be read, also while two jobs write the same table. ``made_from`` is the fingerprint of its
    input, by which :func:`current` finds it.
    """
    return spark.read.parquet(write_table(df, f"{output_dir(spark, folder)}/{layer}/{name}", new_version(made_from)))


def stored(layer: str, *inputs: str):
    """Make a job write its result as table ``<layer>/<job name>`` and return the stored table.
    ``inputs`` are the cleaned tables that it is made from."""
    def wrap(fn):
        def made_from(spark: SparkSession, folder: str) -> str:
            code = code_digest(analytics, forecast, models, windows)
            return _src(spark, folder).fingerprint_of(inputs, f"{code} {_as_of.get()}") if inputs else ""

        @functools.wraps(fn)
        def job(spark: SparkSession, folder: str) -> DataFrame:
            return store(spark, folder, layer, fn.__name__, fn(spark, folder), made_from(spark, folder))
        job.layer, job.made_from = layer, made_from
        return job
    return wrap


def current(job, spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of a job if it was made from the present input, else the job's new result."""
    path = _src(spark, folder).version_of(job.layer, job.__name__, job.made_from(spark, folder))
    return spark.read.parquet(path) if path else job(spark, folder)


# ---- raw load and cleaning ------------------------------------------------------------------

def _landed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write one typed raw table per landed CSV file, and the quarantine table."""
    s = _src(spark, folder)
    land, recs = s.landing, s.csv_records
    made = {name: store(spark, folder, "raw", name, landing.landed_table(land, name, records=recs))
            for name in landing.LANDED_CSV_SCHEMAS}
    undeclared = ~F.regexp_extract("path", r"(?i)([^/]*)\.csv$", 1).isin(*landing.LANDED_CSV_SCHEMAS)
    made |= _inferred_tables(spark, folder, landing.inferred_columns(land, recs).filter(undeclared))
    made["quarantine"] = store(spark, folder, "raw", "quarantine",
                               landing.quarantine(land, records=recs))
    return made


def _inferred_tables(spark: SparkSession, folder: str, columns: DataFrame) -> dict[str, DataFrame]:
    """Write one typed table per file of ``columns``, named by the file's path. One row for each header column
    reaches the driver."""
    files: dict[str, list] = {}
    for path, *column in columns.select("path", "position", "column_name", "column_type").collect():
        files.setdefault(path, []).append(tuple(column))
    names = {path: re.sub(r"\W+", "_", path[:-4]).strip("_") for path in files}
    return {names[path]: store(spark, folder, "raw", names[path], landing.inferred_table(
        _src(spark, folder).csv_records, path, found)) for path, found in sorted(files.items())}


def load_undeclared_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write one table per landed CSV file with the types that its values have; return each
    file's columns with their types and numbers of filled values."""
    s = _src(spark, folder)
    columns = reliable_checkpoint(landing.inferred_columns(s.landing, s.csv_records))
    _inferred_tables(spark, folder, columns)
    return columns


def load_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write one typed raw table per landed CSV file and a quarantine table of corrupt
    records (with their raw text); return good, empty and corrupt counts per file."""
    _landed_tables(spark, folder)
    s = _src(spark, folder)
    return landing.landed_csv_counts(s.landing, records=s.csv_records)


def _clean(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _src(spark, folder).clean_again(name)
    job.__name__ = name
    job.__doc__ = f"The cleaned table ``{name}``, written to the clean layer."
    job.layer = "clean"
    return job


clean_accounts = _clean("clean_accounts")
clean_cost_centers = _clean("clean_cost_centers")
clean_departments = _clean("clean_departments")
clean_warehouses = _clean("clean_warehouses")
clean_geography = _clean("clean_geography")
clean_authors = _clean("clean_authors")
clean_books = _clean("clean_books")
clean_customers = _clean("clean_customers")
clean_employees = _clean("clean_employees")
clean_orders = _clean("clean_orders")
clean_ledger = _clean("clean_ledger")
clean_budget = _clean("clean_budget")
clean_inventory = _clean("clean_inventory")
clean_returns = _clean("clean_returns")
clean_payroll = _clean("clean_payroll")
clean_reviews = _clean("clean_reviews")
clean_recruitment = _clean("clean_recruitment")

CLEANED_TABLES = [
    "clean_accounts", "clean_cost_centers", "clean_departments", "clean_warehouses",
    "clean_geography", "clean_authors", "clean_books", "clean_customers", "clean_employees",
    "clean_orders", "clean_ledger", "clean_budget", "clean_inventory", "clean_returns",
    "clean_payroll", "clean_reviews", "clean_recruitment",
]


# ---- quality ------------------------------------------------------------------------------

def reconcile_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconcile_order_amounts(_src(spark, folder).orders)


def required_column_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in each required column of each cleaned table, as counted while it was written."""
    return quality.observed_nulls(_src(spark, folder).observed_counts(CLEANED_TABLES))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned table: raw, corrupt, repeated and clean rows, NULL violations of
    required columns, amount mismatches and the drop rate, written to the check layer.
    Violations are reported; no table is failed or filtered for them.

    The cleaned tables aren't read: their counts were taken while they were written.
    """
    s = _src(spark, folder)
    observed = s.observed_counts(CLEANED_TABLES)
    landed = {file_name: name for name, (file_name, _) in cleaning.LANDED_DIMENSIONS.items() if not s.is_stored(file_name)}
    raws = {name: s.raw(cleaning.RAW_CLEANERS[name][0] if name in cleaning.RAW_CLEANERS else cleaning.LANDED_DIMENSIONS[name][0])
            for name in CLEANED_TABLES if name not in landed.values()}
    table = F.create_map(*[F.lit(x) for pair in landed.items() for x in pair]) if landed else F.lit(None)
    kinds = s.csv_records.withColumn("table_name", table[F.col("table_name")] if landed else table).filter(
        "table_name is not null").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("kind") == "corrupt").alias("corrupt_rows"),
        F.count_if(F.col("kind") == "empty").alias("empty_rows"))
    return store(spark, folder, "check", "quality_report",
                 quality.quality_report(quality.table_counts(raws, kinds, observed)))


def audited_rows(spark: SparkSession, folder: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """The source, load time and content hash of every row of every cleaned table."""
    s = _src(spark, folder)
    return audit.audited_rows({n: (s.clean(n), s.source_of(n)) for n in CLEANED_TABLES},
                              ingested_at or dt.datetime.now(dt.timezone.utc))


def orphan_checks(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return quality.orphan_checks(s.orders, s.books, s.customers,
                                 enrich.date_dimension(spark, s.holidays, as_of=_as_of.get()))


# ---- web payloads and enrichment ----------------------------------------------------------

@stored("enrich")
def fx_monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder).fx_rates


@stored("enrich")
def fx_rates_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.fx_rates_with_fallback(spark, _src(spark, folder).landing)


@stored("enrich")
def holidays_from_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder).holidays


@stored("enrich")
def countries_from_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder).countries


@stored("enrich")
def book_metadata_from_payloads(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return payloads.book_metadata(s.books, s.landing)


def enrich_geography(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return enrich.enrich_geography(s.geography, s.countries)


@stored("enrich")
def convert_ledger_currency(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return enrich.convert_ledger_currency(s.ledger, s.fx_rates)


@stored("enrich")
def convert_order_currency(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return enrich.convert_order_currency(s.orders, s.customers, s.geography, s.fx_rates)


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return enrich.enrichment_coverage(
        enrich.convert_ledger_currency(s.ledger, s.fx_rates),
        enrich.convert_order_currency(s.orders, s.customers, s.geography, s.fx_rates),
        enrich.enrich_geography(s.geography, s.countries),
        payloads.book_metadata(s.books, s.landing))


@stored("curated")
def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.date_dimension(spark, _src(spark, folder).holidays, as_of=_as_of.get())


# ---- curated analytics --------------------------------------------------------------------

@stored("curated")
def product_analytics(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return analytics.product_analytics(s.books, s.orders, s.returns)


@stored("curated", "clean_customers", "clean_orders", "clean_returns")
def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return analytics.customer_lifetime(s.customers, s.orders, s.returns, _as_of.get())


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rfm_segments(current(customer_lifetime, spark, folder))


@stored("curated")
def employee_analytics(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return analytics.employee_analytics(s.employees, s.payroll, _as_of.get())


@stored("curated")
def employee_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return analytics.employee_performance(s.employees, s.reviews)


@stored("curated")
def monthly_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_sales_summary(_src(spark, folder).orders)


@stored("curated")
def inventory_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.inventory_trend(_src(spark, folder).inventory)


@stored("curated")
def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return analytics.sales_fact(s.orders, s.books, s.customers, current(customer_lifetime, spark, folder))


@stored("curated")
def finance_fact(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return analytics.finance_fact(s.ledger, s.accounts)


@stored("curated")
def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_retention(_src(spark, folder).orders)


@stored("curated")
def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_anomalies(_src(spark, folder).orders)


@stored("curated")
def co_purchase_affinity(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return basket.co_purchase_affinity(s.orders, s.books)


def book_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return basket.book_recommendations(s.orders, s.books)


@stored("curated")
def monthly_channel_trends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_channel_trends(_src(spark, folder).orders)


@stored("curated")
def growth_projection(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.growth_projection(monthly_channel_trends(spark, folder))


def incremental_order_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the order rows that arrived since the last call; monthly channel sales of all so far."""
    held = f"{output_dir(spark, folder)}/incremental/orders"
    incremental.refresh_orders(spark, table_path(folder, "book_orders"), held)
    return incremental.current_sales(spark, held)


# ---- views --------------------------------------------------------------------------------

def book_sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return views.book_sales_performance(s.books, s.authors, s.orders)


def monthly_financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return views.monthly_financial_summary(s.ledger, s.accounts)


def employee_cost_analysis(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return views.employee_cost_analysis(s.employees, s.departments, s.payroll)


def inventory_health(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return views.inventory_health(s.inventory, s.books, s.warehouses)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return views.customer_order_summary(s.customers, s.orders)


def return_analysis(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return views.return_analysis(s.returns, s.books, s.customers)


def geographic_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return views.geographic_sales(s.geography, s.customers, s.orders)


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return views.sales_by_region(s.geography, s.customers, s.orders)


# ---- measures -----------------------------------------------------------------------------

def finance_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.finance_measures(s.ledger, s.accounts)


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.revenue_growth(s.ledger, s.accounts)


def budget_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.budget_measures(_src(spark, folder).budget)


def order_channel_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.order_channel_measures(_src(spark, folder).orders)


def customer_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.customer_measures(_src(spark, folder).orders)


def fulfillment_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.fulfillment_measures(_src(spark, folder).orders)


def geographic_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.geographic_measures(s.customers, s.geography, s.orders)


def employee_locations(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.employee_locations(s.employees, s.geography)


def inventory_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.inventory_measures(s.inventory, s.ledger, s.accounts)


def return_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.return_measures(s.returns, s.orders)


def workforce_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.workforce_measures(s.employees, s.ledger, s.accounts, _as_of.get())


def payroll_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.payroll_measures(s.payroll, s.ledger, s.accounts)


def review_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.review_measures(_src(spark, folder).reviews)


def recruitment_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return measures.recruitment_measures(s.recruitment, s.ledger)


def measure_breakdown(spark: SparkSession, folder: str, by: tuple[str, ...] = ("Genre", "Region"),
                      filters: dict[str, list] | None = None) -> DataFrame:
    """Sales and return measures by any attributes under any filters; by default those of 2025
    by genre and region."""
    s = _src(spark, folder)
    return breakdown.measure_breakdown(s.orders, s.returns, s.books, s.customers, by,
                                       {"year": [2025]} if filters is None else filters)


def company_breakdown(spark: SparkSession, folder: str, by: tuple[str, ...] = ("Genre",),
                      filters: dict[str, list] | None = None) -> DataFrame:
    """Finance, stock, pay and staff measures by any attributes under any filters; by default those
    of 2025 by genre."""
    s = _src(spark, folder)
    return star.company_breakdown(s.ledger, s.accounts, s.inventory, s.payroll, s.employees, s.books, by,
                                  {"year": [2025]} if filters is None else filters)


def reorder_list(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return worklists.reorder_list(s.inventory, s.orders)


def verify_returns(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return worklists.verify_returns(s.returns, s.orders)


def author_royalties(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return breakdown.author_royalties(s.authors, s.books, s.orders, s.returns, s.ledger, s.accounts)


def book_profitability(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return breakdown.book_profitability(s.books, s.authors, s.orders, s.returns, s.ledger, s.accounts)


# ---- report tables ------------------------------------------------------------------------

def top_books(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.top_books(s.orders, s.books)


def top5_book_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top5_book_trend(_src(spark, folder).orders)


def profit_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.profit_waterfall(s.ledger, s.accounts)


def subtotal_matrix(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.subtotal_matrix(s.ledger, s.accounts)


def salary_distribution(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.salary_distribution(s.payroll, s.employees, s.departments)


def recruitment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recruitment_funnel(_src(spark, folder).recruitment)


def org_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.org_breakdown(s.employees, s.departments)


def salary_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_ranges(_src(spark, folder).recruitment)


def open_requisitions(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.open_requisitions(s.recruitment, s.departments, _as_of.get())


def revenue_by_quarter_genre(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.revenue_by_quarter_genre(s.orders, s.books)


def latest_quarter_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.latest_quarter_revenue(s.orders, s.books)


def return_reason_matrix(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.return_reason_matrix(s.returns, s.orders, s.books)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.top_customers(s.orders, s.customers, s.geography)


def customer_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.customer_type_revenue(s.orders, s.customers)


def continent_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.continent_revenue(s.orders, s.customers, s.geography)


def inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_status(_src(spark, folder).inventory)


def days_of_supply_by_book(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.days_of_supply_by_book(s.inventory, s.books)


def staff_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_by_location(_src(spark, folder).employees)


def reviews_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reviews_by_rating(_src(spark, folder).reviews)


def department_row_filter(spark: SparkSession, folder: str, email: str | None = None) -> DataFrame:
    """Pay lines of one employee's department; by default the employee with the smallest
    id that has an e-mail address."""
    s = _src(spark, folder)
    if email is None:
        first = s.employees.filter(F.col("Email").isNotNull()).agg(
            F.min_by("Email", "EmployeeID")).scalar()
        return reports.department_row_filter(s.payroll, s.employees, first)
    return reports.department_row_filter(s.payroll, s.employees, email)


def region_row_filter(spark: SparkSession, folder: str,
                      regions: tuple[str, ...] = ("Northeast", "West")) -> DataFrame:
    s = _src(spark, folder)
    return reports.region_row_filter(s.orders, s.customers, regions)


# ---- forecasts ------------------------------------------------------------------------------

def _channel_series(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.channel_revenue(_src(spark, folder).orders)


def wma_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six months of channel revenue by weighted mean plus least-squares trend."""
    return forecast.wma_trend_forecast(_channel_series(spark, folder), ["Channel"], "revenue")


def naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six months of channel revenue as the last month's value, bounds 80% and 120%."""
    return forecast.naive_forecast(_channel_series(spark, folder), ["Channel"], "revenue")


def holt_linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six months of channel revenue by Holt's additive-trend smoothing."""
    return forecast.model_forecast(_channel_series(spark, folder), ["Channel"], "revenue",
                                   "holt_linear")


def holt_winters_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six months of channel revenue by seasonal smoothing (first form that fits)."""
    return forecast.model_forecast(_channel_series(spark, folder), ["Channel"], "revenue",
                                   "holt_winters")


def auto_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six months of channel revenue by the model chosen per series (any history length)."""
    return forecast.model_forecast(_channel_series(spark, folder), ["Channel"], "revenue",
                                   "auto", min_points=1)


def backtest_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: chosen model and the error of a refit without the last three months."""
    return forecast.backtest(_channel_series(spark, folder), ["Channel"], "revenue")


def _stamped(table: DataFrame) -> DataFrame:
    """``table`` with the time of the run that made it."""
    return table.withColumn("generated_at", F.lit(_run_time.get() or dt.datetime.now(dt.timezone.utc)))


@stored("forecast", "clean_orders")
def forecast_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _stamped(forecast.forecast_sales(_src(spark, folder).orders))


@stored("forecast", "clean_orders", "clean_books")
def forecast_genre_demand(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _stamped(forecast.forecast_genre_demand(s.orders, s.books))


@stored("forecast", "clean_ledger", "clean_accounts")
def forecast_financial(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _stamped(forecast.forecast_financial(s.ledger, s.accounts))


@stored("forecast", "clean_orders", "clean_inventory")
def forecast_stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _stamped(forecast.forecast_stock_cover(s.orders, s.inventory))


@stored("forecast", "clean_recruitment", "clean_payroll")
def forecast_workforce(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _stamped(forecast.forecast_workforce(s.recruitment, s.payroll))


FORECAST_JOBS = {
    "forecast_sales": forecast_sales, "forecast_genre_demand": forecast_genre_demand,
    "forecast_financial": forecast_financial, "forecast_stock_cover": forecast_stock_cover,
    "forecast_workforce": forecast_workforce,
}


def _forecast_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five forecast tables, fitted anew only where their input has changed."""
    return {name: current(job, spark, folder) for name, job in FORECAST_JOBS.items()}


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_summary(_forecast_tables(spark, folder))


@stored("check")
def forecast_validation(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_validation(_forecast_tables(spark, folder))


def forecast_measures(spark: SparkSession, folder: str) -> DataFrame:
    t = _forecast_tables(spark, folder)
    return forecast.forecast_measures(t["forecast_sales"], t["forecast_genre_demand"],
                                      t["forecast_financial"], t["forecast_stock_cover"],
                                      t["forecast_workforce"])


# ---- plans ----------------------------------------------------------------------------------

def _plan(spark: SparkSession, folder: str, name: str, df: DataFrame, columns) -> DataFrame:
    """Write a plan with its Draft status and return its planned columns."""
    return store(spark, folder, "plan", name, planning.with_status(df)).select(*columns)


def plan_revenue(spark: SparkSession, folder: str) -> DataFrame:
    df = planning.plan_revenue(_src(spark, folder).orders)
    return _plan(spark, folder, "plan_revenue", df, df.columns)


def plan_financial(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    df = planning.plan_financial(s.budget, s.accounts, s.orders)
    return _plan(spark, folder, "plan_financial", df, df.columns)


def plan_workforce(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    df = planning.plan_workforce(s.payroll, s.employees, s.departments, s.orders)
    return _plan(spark, folder, "plan_workforce", df, df.columns)


@stored("plan")
def variance_analysis(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return planning.variance_analysis(s.budget, s.accounts)


def variance_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return planning.variance_summary(planning.variance_analysis(s.budget, s.accounts))


def scenario_summary(spark: SparkSession, folder: str) -> DataFrame:
    return planning.scenario_summary(plan_revenue(spark, folder), plan_financial(spark, folder),
                                     plan_workforce(spark, folder))


def scenario_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return planning.scenario_pivot(scenario_summary(spark, folder))


def plan_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.plan_vs_forecast(plan_revenue(spark, folder), current(forecast_sales, spark, folder))


def plan_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return planning.plan_vs_budget(plan_financial(spark, folder), s.budget, s.accounts)


def workforce_plan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return planning.workforce_plan_summary(plan_workforce(spark, folder))


# ---- curated layer and the whole batch ------------------------------------------------------

# Curated table -> the cleaned table or lookup it copies unchanged.
CURATED_COPIES = {
    "dim_accounts": "clean_accounts", "dim_cost_centers": "clean_cost_centers",
    "dim_departments": "clean_departments", "dim_warehouses": "clean_warehouses",
    "dim_geography": "clean_geography", "dim_authors": "clean_authors",
    "dim_books": "clean_books", "dim_customers": "clean_customers",
    "dim_employees": "clean_employees", "fact_orders": "clean_orders",
    "fact_ledger": "clean_ledger", "fact_budget": "clean_budget",
    "fact_inventory": "clean_inventory", "fact_returns": "clean_returns",
    "fact_payroll": "clean_payroll", "fact_reviews": "clean_reviews",
    "fact_recruitment": "clean_recruitment", "lookup_fx_rates": "fx_monthly_rates",
    "lookup_holidays": "holidays_from_payloads", "lookup_countries": "countries_from_payloads",
    "lookup_book_metadata": "book_metadata_from_payloads",
}

# Raw tables each source job reads; a job whose inputs are absent is skipped.
_LOOKUP_SOURCES = {
    "fx_monthly_rates": ("landing_files",), "holidays_from_payloads": ("landing_files",),
    "countries_from_payloads": ("landing_files",),
    "book_metadata_from_payloads": ("landing_files", "catalog_books"),
}


def _inputs(name: str) -> tuple[str, ...]:
    if name in cleaning.RAW_CLEANERS:
        return (cleaning.RAW_CLEANERS[name][0],)
    if name in cleaning.LANDED_DIMENSIONS:
        return ("landing_files",)
    return _LOOKUP_SOURCES[name]


def _empty_like(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared schema of a cleaned table or lookup: the builder
    applied to empty raw tables of their declared schemas."""
    from inkwell.sources.tables import empty_raw_table

    class _Empty(Sources):
        def raw(self, raw_name: str) -> DataFrame:
            return empty_raw_table(spark, raw_name)

    s = _Empty(spark, "")
    if name.startswith("clean_"):
        df = s.clean(name)
    elif name == "book_metadata_from_payloads":
        df = payloads.book_metadata(s.books, s.landing)
    else:
        df = {"fx_monthly_rates": lambda: s.fx_rates, "holidays_from_payloads": lambda: s.holidays,
              "countries_from_payloads": lambda: s.countries}[name]()
    return spark.createDataFrame([], df.schema)


def _missing(spark: SparkSession, folder: str, raw_tables) -> list[str]:
    from inkwell.sources.tables import table_exists
    return [t for t in raw_tables if not table_exists(spark, folder, t)]


def promote_curated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the cleaned dimensions, facts and lookups unchanged into the curated layer.

    A source whose raw input is absent gives an empty curated table with the declared
    schema. Returns one row per curated table: its source, the action and the row count.
    """
    lookups = {"fx_monthly_rates": fx_monthly_rates, "holidays_from_payloads":
               holidays_from_payloads, "countries_from_payloads": countries_from_payloads,
               "book_metadata_from_payloads": book_metadata_from_payloads}
    rows = []
    for table, source in CURATED_COPIES.items():
        if _missing(spark, folder, _inputs(source)):
            store(spark, folder, "curated", table, _empty_like(spark, source))
            rows.append((table, None, "created_empty", 0))
            continue
        if source.startswith("clean_"):
            src = _src(spark, folder).clean(source)
        else:
            src = lookups[source](spark, folder)
        copied = store(spark, folder, "curated", table, src)
        rows.append((table, source, "copied", copied.count()))
    return spark.createDataFrame(
        rows, "table_name string, source_table string, action string, rows bigint")


# Tables that the reports need, by their names there, and the job that makes each.
REPORT_TABLES = {
    ("dim", "DimDate"): "date_dimension", ("dim", "DimAccounts"): "clean_accounts",
    ("dim", "DimCostCenters"): "clean_cost_centers", ("dim", "DimBooks"): "clean_books",
    ("dim", "DimAuthors"): "clean_authors", ("dim", "DimGeography"): "clean_geography",
    ("dim", "DimCustomers"): "clean_customers", ("dim", "DimEmployees"): "clean_employees",
    ("dim", "DimDepartments"): "clean_departments", ("dim", "DimWarehouses"): "clean_warehouses",
    ("fact", "FactFinancialTransactions"): "clean_ledger", ("fact", "FactBudget"): "clean_budget",
    ("fact", "FactOrders"): "clean_orders", ("fact", "FactInventory"): "clean_inventory",
    ("fact", "FactReturns"): "clean_returns", ("fact", "FactPayroll"): "clean_payroll",
    ("fact", "FactPerformanceReviews"): "clean_reviews",
    ("fact", "FactRecruitment"): "clean_recruitment",
    ("analytics", "ForecastSalesRevenue"): "forecast_sales",
    ("analytics", "ForecastGenreDemand"): "forecast_genre_demand",
    ("analytics", "ForecastFinancial"): "forecast_financial",
    ("analytics", "ForecastInventoryDemand"): "forecast_stock_cover",
    ("analytics", "ForecastWorkforce"): "forecast_workforce",
}


def _declared_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns of a job's table, from its plan over empty inputs."""
    if name.startswith("clean_"):
        return _empty_like(spark, name).columns
    from inkwell.sources.tables import empty_raw_table

    class _Empty(Sources):
        def raw(self, raw_name: str) -> DataFrame:
            return empty_raw_table(spark, raw_name)

    token = _ACTIVE.set(_Empty(spark, ""))
    try:
        return globals()[name].__wrapped__(spark, "").columns
    finally:
        _ACTIVE.reset(token)


def table_health(spark: SparkSession, folder: str) -> DataFrame:
    """Health and schema of every table the reports need, as now stored; stores the result. Tables that
    no run has written are reported as missing."""
    tables = {}
    for key, name in REPORT_TABLES.items():
        layer = globals()[name].layer
        path = current_version(spark, f"{output_dir(spark, folder)}/{layer}/{name}")
        tables[key] = (spark.read.parquet(path) if path else None, _declared_columns(spark, name))
    return store(spark, folder, "check", "table_health", quality.table_health(spark, tables))


def _stages():
    """(stage, table, job) in run order; every job writes its own table."""
    clean = [("clean", n, globals()[n]) for n in CLEANED_TABLES]
    enrich_jobs = ["fx_monthly_rates", "holidays_from_payloads", "countries_from_payloads",
                   "book_metadata_from_payloads", "convert_ledger_currency",
                   "convert_order_currency"]
    curated = ["date_dimension", "product_analytics", "customer_lifetime",
               "employee_analytics", "employee_performance", "monthly_sales_summary",
               "inventory_trend", "sales_fact", "finance_fact", "cohort_retention",
               "daily_revenue_anomalies", "co_purchase_affinity", "monthly_channel_trends",
               "growth_projection"]
    plans = ["plan_revenue", "plan_financial", "plan_workforce", "variance_analysis"]
    return ([("raw", "load_landing_csv", load_landing_csv)] + clean
            + [("enrich", n, globals()[n]) for n in enrich_jobs]
            + [("curated", n, globals()[n]) for n in curated]
            + [("forecast", n, j) for n, j in FORECAST_JOBS.items()]
            + [("plan", n, globals()[n]) for n in plans]
            + [("check", "quality_report", quality_report),
               ("check", "forecast_validation", forecast_validation),
               ("check", "orphan_checks", orphan_checks),
               ("check", "required_column_nulls", required_column_nulls),
               ("check", "table_health", table_health)])


# Raw tables each stage's jobs need beyond the cleaned tables' own inputs.
_NEEDS = {
    "load_landing_csv": ("landing_files",), "table_health": (),
    "convert_ledger_currency": ("ledger_entries", "landing_files"),
    "convert_order_currency": ("book_orders", "trade_customers", "landing_files"),
    "date_dimension": ("landing_files",),
    "product_analytics": ("catalog_books", "book_orders", "book_returns"),
    "customer_lifetime": ("trade_customers", "book_orders", "book_returns"),
    "employee_analytics": ("staff", "payroll_lines"),
    "employee_performance": ("staff", "staff_reviews"),
    "monthly_sales_summary": ("book_orders",),
    "inventory_trend": ("stock_snapshots",),
    "sales_fact": ("book_orders", "catalog_books", "trade_customers", "book_returns"),
    "finance_fact": ("ledger_entries", "landing_files"),
    "cohort_retention": ("book_orders",),
    "daily_revenue_anomalies": ("book_orders",),
    "co_purchase_affinity": ("book_orders", "catalog_books"),
    "monthly_channel_trends": ("book_orders",),
    "growth_projection": ("book_orders",),
    "forecast_sales": ("book_orders",),
    "forecast_genre_demand": ("book_orders", "catalog_books"),
    "forecast_financial": ("ledger_entries", "landing_files"),
    "forecast_stock_cover": ("book_orders", "stock_snapshots"),
    "forecast_workforce": ("requisitions", "payroll_lines"),
    "plan_revenue": ("book_orders",),
    "plan_financial": ("budget_lines", "landing_files", "book_orders"),
    "plan_workforce": ("payroll_lines", "staff", "landing_files", "book_orders"),
    "variance_analysis": ("budget_lines", "landing_files"),
    "quality_report": ("landing_files",) + tuple(t for t, _ in cleaning.RAW_CLEANERS.values()),
    "forecast_validation": ("book_orders", "catalog_books", "ledger_entries", "landing_files",
                            "stock_snapshots", "requisitions", "payroll_lines"),
    "orphan_checks": ("book_orders", "catalog_books", "trade_customers", "landing_files"),
    "required_column_nulls": ("landing_files",) + tuple(
        t for t, _ in cleaning.RAW_CLEANERS.values()),
}


def full_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                 run_time: dt.datetime | None = None) -> DataFrame:
    """Run the whole batch from landed files to curated, forecast and plan tables, with ages,
    tenures and recency measured on ``as_of``. Forecasts are stamped with ``run_time``, by default now.

    Stages run in order (raw, clean, enrich, curated, forecast, plan, check); every table
    gets a new version that replaces the last, so a rerun, or a restart after a stop, gives the
    same tables without duplicated rows. Later stages read the cleaned tables written earlier in the
    run. A job whose raw inputs are absent is skipped and reported as such. Returns one row
    per table: stage, table name, row count and status.
    """
    sources = Sources(spark, folder)
    token, day = _ACTIVE.set(sources), _as_of.set(as_of)
    stamp = _run_time.set(run_time or dt.datetime.now(dt.timezone.utc))
    cleanup = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    rows = []
    try:
        for stage, name, job in _stages():
            needs = _NEEDS[name] if name in _NEEDS else _inputs(name)
            if _missing(spark, folder, needs):
                rows.append((stage, name, None, "skipped"))
                continue
            if name == "load_landing_csv":
                rows += [(stage, table, df.count(), "written")
                         for table, df in _landed_tables(spark, folder).items()]
                continue
            if stage == "check" and name in ("orphan_checks", "required_column_nulls"):
                df = store(spark, folder, "check", name, job(spark, folder))
            else:
                df = job(spark, folder)
            rows.append((stage, name, df.count(), "written"))
    finally:
        _ACTIVE.reset(token)
        _as_of.reset(day)
        _run_time.reset(stamp)
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    return spark.createDataFrame(
        rows, "stage string, table_name string, rows bigint, status string")
