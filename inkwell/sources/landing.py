"""Landed CSV files: split into records, classify, and type by a declared schema.

The landing table holds one row per landed file (path, content). CSV files are small
reference tables (accounts, cost centers, departments, warehouses, geography, authors);
each file's text is split into records by a vectorised ``mapInPandas`` step that runs on
the executors, one file per row, so no file passes through the driver. Quoted fields may
hold commas, doubled quotes and line breaks; such a record counts once and keeps its raw
text for the quarantine table.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions import parse_iso_date, to_number

RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("raw", T.StringType()),
])

# Declared schemas of the landed CSV files: column name and type, in file order.
LANDED_CSV_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "DimAccounts": [
        ("AccountID", "bigint"), ("AccountName", "string"), ("AccountType", "string"),
        ("AccountCategory", "string"), ("ParentAccountID", "bigint"), ("IsActive", "string"),
    ],
    "DimCostCenters": [
        ("CostCenterID", "string"), ("CostCenterName", "string"), ("Department", "string"),
        ("DivisionHead", "string"),
    ],
    "DimDepartments": [
        ("DepartmentID", "string"), ("DepartmentName", "string"), ("DepartmentHead", "string"),
        ("HeadCount", "bigint"), ("AnnualBudget", "double"), ("Location", "string"),
    ],
    "DimWarehouses": [
        ("WarehouseID", "string"), ("WarehouseName", "string"), ("Address", "string"),
        ("City", "string"), ("State", "string"), ("Country", "string"),
        ("SquareFootage", "bigint"), ("MaxCapacityUnits", "bigint"),
        ("CurrentUtilization", "double"), ("ManagerID", "string"), ("MonthlyRent", "double"),
        ("IsActive", "string"),
    ],
    "DimGeography": [
        ("GeoID", "string"), ("City", "string"), ("StateProvince", "string"),
        ("Country", "string"), ("Continent", "string"), ("Region", "string"),
        ("SubRegion", "string"), ("Latitude", "double"), ("Longitude", "double"),
        ("TimeZone", "string"), ("Currency", "string"), ("Population", "bigint"),
        ("IsCapital", "string"),
    ],
    "DimAuthors": [
        ("AuthorID", "string"), ("FirstName", "string"), ("LastName", "string"),
        ("PenName", "string"), ("AgentName", "string"), ("AgentCompany", "string"),
        ("ContractStartDate", "date"), ("ContractEndDate", "date"), ("RoyaltyRate", "double"),
        ("AdvanceAmount", "double"), ("Genre", "string"), ("Nationality", "string"),
        ("BookCount", "bigint"),
    ],
}


def _split_csv(content: str) -> Iterator[tuple[int, list[str], str]]:
    """Yield (record number, fields, raw text); record 0 is the header."""
    lines = io.StringIO(content, newline="").readlines()
    consumed: list[str] = []

    def feed() -> Iterator[str]:
        for line in lines:
            consumed.append(line)
            yield line

    reader = csv.reader(feed(), doublequote=True, strict=False)
    n = 0
    for fields in reader:
        raw = "".join(consumed).rstrip("\r\n")
        consumed.clear()
        yield n, fields, raw
        n += 1


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out_path, out_name, out_no, out_fields, out_raw = [], [], [], [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            if name.lower().endswith(".csv"):
                name = name[:-4]
            for no, fields, raw in _split_csv(content or ""):
                out_path.append(path)
                out_name.append(name)
                out_no.append(no)
                out_fields.append(fields)
                out_raw.append(raw)
        yield pd.DataFrame({
            "path": out_path, "table_name": out_name, "record_no": out_no,
            "fields": out_fields, "raw": out_raw,
        })


def split_files(landing: DataFrame) -> DataFrame:
    """The records of every landed ``.csv`` file; record 0 is its header."""
    files = landing.filter(F.lower(F.col("path")).endswith(".csv")).select("path", "content")
    return files.mapInPandas(_split_batches, RECORD_SCHEMA)


def csv_records(landing: DataFrame) -> DataFrame:
    """One row per CSV record of every landed ``.csv`` file but for headers, with its class.

    ``kind`` is ``good`` (field count equals the header's and not all empty),
    ``empty`` (every field empty) or ``corrupt`` (field count differs from the header's).
    """
    recs = split_files(landing)
    header = recs.filter(F.col("record_no") == 0).select(
        "path", F.col("fields").alias("header"))
    body = recs.filter(F.col("record_no") > 0).join(header, "path", "left")
    all_empty = F.forall("fields", lambda x: x == "")
    kind = (
        F.when(all_empty, F.lit("empty"))
        .when(F.size("fields") != F.size("header"), F.lit("corrupt"))
        .otherwise(F.lit("good"))
    )
    return body.withColumn("kind", kind)


def landed_csv_counts(landing: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per landed CSV file: good, empty and corrupt record counts.

    ``records`` is ``csv_records(landing)`` when the caller has already split the files.
    """
    recs = records if records is not None else csv_records(landing)
    files = landing.filter(F.lower(F.col("path")).endswith(".csv")).select(
        "path",
        F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"(?i)\.csv$", "").alias(
            "table_name"),
    )
    counts = recs.groupBy("path").agg(
        F.count_if(F.col("kind") == "good").alias("rows_read"),
        F.count_if(F.col("kind") == "empty").alias("empty_rows"),
        F.count_if(F.col("kind") == "corrupt").alias("corrupt_rows"),
    )
    return files.join(counts, "path", "left").select(
        "path", "table_name",
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce("empty_rows", F.lit(0)).cast("long").alias("empty_rows"),
        F.coalesce("corrupt_rows", F.lit(0)).cast("long").alias("corrupt_rows"),
    )


def typed_columns(schema: list[tuple[str, str]]) -> list:
    """Pick each declared column by header name (any case) and cast it to its type."""
    lowered = F.transform("header", lambda h: F.lower(F.trim(h)))
    out = []
    for name, typ in schema:
        idx = F.array_position(lowered, name.lower()).cast("int")
        raw = F.when(idx > 0, F.get(F.col("fields"), idx - 1))
        if typ == "string":
            val = raw
        elif typ == "date":
            val = parse_iso_date(raw)
        else:
            val = to_number(raw, typ)
        out.append(val.alias(name))
    return out


def landed_table(landing: DataFrame, table_name: str,
                 schema: list[tuple[str, str]] | None = None,
                 records: DataFrame | None = None) -> DataFrame:
    """The good records of one landed CSV file (by file name), typed by its declared schema.

    With ``records`` (``csv_records`` of all files, split once) the file's records are
    picked from it; otherwise only that file is split.
    """
    schema = schema or LANDED_CSV_SCHEMAS[table_name]
    if records is None:
        one = landing.filter(
            F.element_at(F.split("path", "/"), -1) == F.lit(f"{table_name}.csv"))
        records = csv_records(one)
    recs = records.filter((F.col("table_name") == table_name) & (F.col("kind") == "good"))
    return recs.select(*typed_columns(schema))


def _filled(value: Column) -> Column:
    """A field without the blanks around it; NULL if nothing is left."""
    return F.nullif(F.trim(value), F.lit(""))


DAY = r"\d{4}-\d{2}-\d{2}"
# Types in the order in which they are tried, with the form that a value must have.
INFERRED_TYPES = {
    "bigint": r"[+-]?\d+", "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", "date": DAY,
    "timestamp": DAY + r"[ T]\d{2}:\d{2}:\d{2}", "boolean": "(?i)true|false",
}


def inferred_columns(landing: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """``path, position, column_name, column_type, filled`` for each header column of each landed CSV file.

    The type is the first of ``INFERRED_TYPES`` that all of the column's filled values have, over the whole
    file, or else string. Values are counted per column before the shuffle. ``filled`` is their number.
    """
    records = records if records is not None else csv_records(landing)
    value = F.col("value")

    def fits(kind: str, form: str) -> Column:
        return value.rlike(f"^({form})$") & value.try_cast(kind).isNotNull()

    headers = split_files(landing).filter("record_no = 0").select("path", F.posexplode("fields").alias("place", "name"))
    found = (records.filter("kind = 'good'").select("path", F.posexplode("fields").alias("place", "value"))
             .withColumn("value", _filled(value)).filter("value is not null").groupBy("path", "place")
             .agg(F.count("*").alias("filled"), *[F.bool_and(fits(k, form)).alias(k) for k, form in INFERRED_TYPES.items()]))
    first = F.coalesce(*[F.when(F.col(kind), kind) for kind in INFERRED_TYPES], F.lit("string"))
    return headers.join(found, ["path", "place"], "left").select(
        "path", (F.col("place") + 1).alias("position"), F.trim("name").alias("column_name"), first.alias("column_type"),
        F.coalesce("filled", F.lit(0)).cast("long").alias("filled"))


def inferred_table(records: DataFrame, path: str, columns: list[tuple[int, str, str]]) -> DataFrame:
    """The good records of one landed CSV file with its ``columns`` (position, name, type). A column without a
    name, or with one that an earlier column has in any case, is named by its position."""
    taken: set[str] = set()
    out = []
    for position, name, kind in sorted(columns):
        if not name or name.lower() in taken:
            name = f"{name or 'column'}_{position}"
        taken.add(name.lower())
        out.append(_filled(F.get("fields", F.lit(position - 1))).try_cast(kind).alias(name))
    return records.filter((F.col("path") == path) & (F.col("kind") == "good")).select(*out)


def quarantine(landing: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Corrupt CSV records with their raw text, for inspection."""
    recs = records if records is not None else csv_records(landing)
    return recs.filter(F.col("kind") == "corrupt").select(
        "path", "table_name", "record_no", "raw")
