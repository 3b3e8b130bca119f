"""inkwell: a PySpark analytics library for a book publisher's raw business tables.

The library turns raw order, ledger, stock, return, payroll, review and requisition
tables, plus landed CSV and JSON files, into cleaned tables, a star schema, analytics,
forecasts, scenario plans and business measures. Every function takes DataFrames (or a
SparkSession and a folder of Parquet tables) and returns a DataFrame whose plan runs on
Spark; nothing is collected to the driver.

Sub-packages:
  functions  - column expressions shared by all operators (text, flags, dates, bands)
  sources    - readers for the raw Parquet tables and the landed CSV / JSON files
  operators  - cleaning, enrichment, analytics, windows, measures and report tables
  plans      - forecasting, scenario planning and the whole batch refresh
"""

__all__ = ["functions", "sources", "operators", "plans"]
