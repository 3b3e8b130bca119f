"""A source folder seen as raw and cleaned tables.

A cleaned table is made once for each state of its input and stored. ``Sources(spark, folder)``
reads the stored table as long as the input files are the same, so that queries scan only
the columns they need; otherwise it cleans again and stores a new version. What the quality
report counts is observed while a version is written and stored beside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from inkwell import functions
from inkwell.functions import columns
from inkwell.operators import cleaning, quality
from inkwell.operators.windows import reliable_checkpoint
from inkwell.sources import landing, payloads
from inkwell.sources.tables import (
    code_digest, fingerprint, new_version, output_dir, read_table, table_exists, table_path, versions, write_table,
)

TABLES_AT_ONCE = 6


RULES = (cleaning, columns, functions, landing, quality)


class Sources:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        key = f"raw:{name}"
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.folder, name)
        return self._cache[key]

    @property
    def landing(self) -> DataFrame:
        return self.raw("landing_files")

    def clean(self, name: str) -> DataFrame:
        """A cleaned table by its cleaning name, e.g. ``clean("clean_orders")``, as stored for the
        present input; it is cleaned and stored first if need be."""
        if name not in self._cache:
            if not self.folder:
                self._cache[name] = self.cleaned(name)
            else:
                path = self._version(name)
                self._cache[name] = self.spark.read.parquet(path) if path else self.clean_again(name)
        return self._cache[name]

    def clean_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Several cleaned tables; those that have to be cleaned are written side by side."""
        names = list(names)
        if any(name in cleaning.LANDED_DIMENSIONS and name not in self._cache for name in names):
            self.csv_records
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            return dict(zip(names, pool.map(inheritable_thread_target(self.spark)(self.clean), names)))

    def cleaned(self, name: str) -> DataFrame:
        """The plan that cleans a table from its raw input."""
        if name in cleaning.RAW_CLEANERS:
            raw_name, fn = cleaning.RAW_CLEANERS[name]
            return fn(self.raw(raw_name))
        table, fn = cleaning.LANDED_DIMENSIONS[name]
        return fn(self.raw(table)) if self.is_stored(table) else (
            cleaning.clean_landed(self.landing, name, records=self.csv_records))

    def clean_again(self, name: str) -> DataFrame:
        """Clean a table from its raw input, store it as a new version and return it as stored.

        Its rows, missing required values and wrong amounts are counted by the tasks that write it.
        """
        version = new_version(self._fingerprint(name))
        observed = Observation()
        checks = quality.observed_checks(name, cleaning.REQUIRED_COLUMNS[name])
        place = output_dir(self.spark, self.folder)
        path = write_table(self.cleaned(name).observe(observed, *checks), f"{place}/clean/{name}", version)
        counts = [(name, key, value) for key, value in observed.get.items()]
        write_table(self.spark.createDataFrame(counts, quality.OBSERVED).coalesce(1), f"{place}/clean_counts/{name}", version)
        self._cache[name] = self.spark.read.parquet(path)
        return self._cache[name]

    def observed_counts(self, names: Iterable[str]) -> DataFrame:
        """What was counted while the present versions of the cleaned tables were written."""
        names = list(names)
        self.clean_all(names)
        for name in names:
            if not self._version(name, "clean_counts"):  # a run stopped between table and counts
                self.clean_again(name)
        return self.spark.read.schema(quality.OBSERVED).parquet(*[self._version(name, "clean_counts") for name in names])

    def _version(self, name: str, layer: str = "clean") -> str | None:
        """The newest stored version that was made from the present input."""
        return self.version_of(layer, name, self._fingerprint(name))

    def version_of(self, layer: str, name: str, tag: str) -> str | None:
        """The newest stored version of a table that was made from the input with this fingerprint."""
        found = versions(self.spark, f"{output_dir(self.spark, self.folder)}/{layer}/{name}")
        return next((path for path in reversed(found) if path.endswith(f"-{tag}.parquet")), None)

    def fingerprint_of(self, names: Iterable[str], made_by: str) -> str:
        """The fingerprint of a table made from cleaned tables by the code or parameters ``made_by``."""
        return hashlib.sha1(" ".join([*map(self._fingerprint, names), made_by]).encode()).hexdigest()[:16]

    def _fingerprint(self, name: str) -> str:
        if name in cleaning.RAW_CLEANERS:
            table = cleaning.RAW_CLEANERS[name][0]
        else:
            table = cleaning.LANDED_DIMENSIONS[name][0]
            table = table if self.is_stored(table) else "landing_files"
        key = f"fingerprint:{table}"
        if key not in self._cache:
            self._cache[key] = fingerprint(self.spark, table_path(self.folder, table), code_digest(*RULES))
        return self._cache[key]

    def is_stored(self, table: str) -> bool:
        """Whether the folder has ``table`` itself; else it is read from its landed CSV file."""
        return bool(self.folder) and table_exists(self.spark, self.folder, table)

    def source_of(self, name: str) -> str | Column:
        """Where a cleaned table's rows were read: a table's name or a landed file's path."""
        if name in cleaning.RAW_CLEANERS:
            return cleaning.RAW_CLEANERS[name][0]
        table = cleaning.LANDED_DIMENSIONS[name][0]
        if self.is_stored(table):
            return table
        return self.csv_records.filter(F.col("table_name") == table).agg(F.min("path")).scalar()

    @property
    def csv_records(self) -> DataFrame:
        """The records of every landed CSV file, split once and checkpointed.

        The CSV files are small reference tables; checkpointing them in the shared folder
        means the six dimensions and the quality checks split the files only once.
        """
        if "csv_records" not in self._cache:
            self._cache["csv_records"] = reliable_checkpoint(landing.csv_records(self.landing))
        return self._cache["csv_records"]

    # Short names for the tables most operators read.
    @property
    def orders(self) -> DataFrame:
        return self.clean("clean_orders")

    @property
    def books(self) -> DataFrame:
        return self.clean("clean_books")

    @property
    def customers(self) -> DataFrame:
        return self.clean("clean_customers")

    @property
    def employees(self) -> DataFrame:
        return self.clean("clean_employees")

    @property
    def ledger(self) -> DataFrame:
        return self.clean("clean_ledger")

    @property
    def accounts(self) -> DataFrame:
        return self.clean("clean_accounts")

    @property
    def budget(self) -> DataFrame:
        return self.clean("clean_budget")

    @property
    def inventory(self) -> DataFrame:
        return self.clean("clean_inventory")

    @property
    def returns(self) -> DataFrame:
        return self.clean("clean_returns")

    @property
    def payroll(self) -> DataFrame:
        return self.clean("clean_payroll")

    @property
    def reviews(self) -> DataFrame:
        return self.clean("clean_reviews")

    @property
    def recruitment(self) -> DataFrame:
        return self.clean("clean_recruitment")

    @property
    def departments(self) -> DataFrame:
        return self.clean("clean_departments")

    @property
    def geography(self) -> DataFrame:
        return self.clean("clean_geography")

    @property
    def warehouses(self) -> DataFrame:
        return self.clean("clean_warehouses")

    @property
    def authors(self) -> DataFrame:
        return self.clean("clean_authors")

    @property
    def fx_rates(self) -> DataFrame:
        if "fx" not in self._cache:
            self._cache["fx"] = payloads.fx_monthly_rates(self.landing)
        return self._cache["fx"]

    @property
    def countries(self) -> DataFrame:
        if "countries" not in self._cache:
            self._cache["countries"] = payloads.countries(self.landing)
        return self._cache["countries"]

    @property
    def holidays(self) -> DataFrame:
        if "holidays" not in self._cache:
            self._cache["holidays"] = payloads.holidays(self.landing)
        return self._cache["holidays"]
