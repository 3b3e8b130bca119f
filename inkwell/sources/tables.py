"""Raw Parquet tables and catalog helpers.

A source folder holds one Parquet dataset per raw table (``<folder>/<name>.parquet``).
Reads go through ``spark.read.parquet`` so filters and projections written later reach
the scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import hashlib
import inspect
import time
import uuid
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "book_orders", "ledger_entries", "budget_lines", "stock_snapshots", "book_returns",
    "payroll_lines", "staff_reviews", "requisitions", "catalog_books", "trade_customers",
    "staff", "landing_files",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of the source folder."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """True when the dataset exists; uses the Hadoop file system, so it works on any store."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    return path.getFileSystem(conf).exists(path)


def stream_table(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files, whether ``path`` is a folder of files or one file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place)
    if status.isDirectory():
        return reader.parquet(path)
    # Streams read folders only: take the one file by its name from the folder around it.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).option("recursiveFileLookup", "true").parquet(folder)


# Declared schemas of the raw Parquet tables, used to create empty tables of the right
# shape when a source is absent.
RAW_SCHEMAS: dict[str, str] = {
    "book_orders": "OrderID string, OrderDate string, CustomerID string, BookID string, "
                   "Quantity bigint, UnitPrice double, Discount double, TotalAmount double, "
                   "OrderStatus string, ShipDate string, DeliveryDate string, "
                   "WarehouseID string, SalesRepID string, Channel string",
    "ledger_entries": "TransactionID string, TransactionDate string, AccountID bigint, "
                      "BookID string, Amount double, Currency string, TransactionType string, "
                      "FiscalYear string, FiscalQuarter string, FiscalMonth bigint, "
                      "CostCenterID string, Description string",
    "budget_lines": "BudgetID string, FiscalYear string, FiscalQuarter string, "
                    "FiscalMonth bigint, AccountID bigint, CostCenterID string, "
                    "BudgetAmount double, ActualAmount double, Variance double, "
                    "VariancePct double",
    "stock_snapshots": "InventoryID string, BookID string, WarehouseID string, "
                       "SnapshotDate string, QuantityOnHand bigint, QuantityReserved bigint, "
                       "QuantityAvailable bigint, ReorderPoint bigint, ReorderQuantity bigint, "
                       "UnitCost double, TotalInventoryValue double, DaysOfSupply bigint, "
                       "Status string",
    "book_returns": "ReturnID string, OrderID string, BookID string, CustomerID string, "
                    "ReturnDate string, Quantity bigint, Reason string, ReturnStatus string, "
                    "RefundAmount double, Condition string, RestockStatus string",
    "payroll_lines": "PayrollID string, EmployeeID string, PayPeriodStart string, "
                     "PayPeriodEnd string, BaseSalary double, Bonus double, Overtime double, "
                     "Deductions double, NetPay double, PayDate string",
    "staff_reviews": "ReviewID string, EmployeeID string, ReviewDate string, ReviewerID string, "
                     "PerformanceRating string, GoalsMet string, Strengths string, "
                     "AreasForImprovement string, OverallScore double",
    "requisitions": "RequisitionID string, DepartmentID string, JobTitle string, "
                    "OpenDate string, CloseDate string, Status string, "
                    "ApplicationsReceived bigint, Interviewed bigint, OffersExtended bigint, "
                    "OfferAccepted bigint, HiringManagerID string, SalaryRangeMin double, "
                    "SalaryRangeMax double, TimeToFillDays bigint",
    "catalog_books": "BookID string, Title string, AuthorID string, Genre string, "
                     "SubGenre string, ISBN string, PublishDate string, ListPrice double, "
                     "Format string, PageCount bigint, PrintRunSize bigint, "
                     "ImprintName string, Status string",
    "trade_customers": "CustomerID string, CustomerName string, CustomerType string, "
                       "ContactEmail string, City string, State string, Country string, "
                       "Region string, GeoID string, CreditLimit double, PaymentTerms string, "
                       "IsActive string, AccountOpenDate string",
    "staff": "EmployeeID string, FirstName string, LastName string, Email string, "
             "HireDate string, DepartmentID string, JobTitle string, ManagerID string, "
             "EmploymentType string, Location string, GeoID string, IsActive string",
    "landing_files": "path string, content string, content_type string, landed_at timestamp",
}


def empty_raw_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of a raw table."""
    return spark.createDataFrame([], RAW_SCHEMAS[name])


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Large intermediate results are written here to cut lineage; a machine-local temporary
    folder would not survive the loss of an executor on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder")
    return d.rstrip("/")


def output_dir(spark: SparkSession, source_folder: str) -> str:
    """Where the tables built from one source folder are written.

    ``inkwell.output.dir`` names it when set; otherwise it is a folder under the shared
    checkpoint folder named after the source, so a rerun overwrites the same tables.
    """
    explicit = spark.conf.get("inkwell.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    tag = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_work_dir(spark)}/inkwell-tables/{tag}"


def versions(spark: SparkSession, folder: str) -> list[str]:
    """The complete versions in a stored table's folder, the oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path)]
    return sorted(str(p.toString()) for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version in a stored table's folder, or None."""
    return max(versions(spark, folder), default=None)


def new_version(fingerprint: str = "") -> str:
    """A name for a table's next version: later ones sort higher, and it ends in the fingerprint
    of the input that the version was made from."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{fingerprint and '-' + fingerprint}"


def code_digest(*modules: ModuleType) -> str:
    """A digest of the code of ``modules``: what they made before is out of date once it changes."""
    return hashlib.sha1("".join(map(inspect.getsource, modules)).encode()).hexdigest()


def fingerprint(spark: SparkSession, path: str, made_by: str = "") -> str:
    """A short digest of the names, sizes and times of change of the files under ``path``, and of ``made_by``.

    Spark lists the files; none is opened. Any file added, removed or written again changes the digest.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    seen = files.agg(F.count("file"), F.sum("file")).first()
    return hashlib.sha1(f"{seen[0]} {seen[1]} {made_by}".encode()).hexdigest()[:16]


def write_table(df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Overwrite one table (data and schema) as Parquet; reruns replace the same folder."""
    path = table_path(folder, name)
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
