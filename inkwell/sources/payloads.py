"""Landed JSON payloads (exchange rates, holidays, countries, book lookups) as tables.

Each payload is one row of the landing table; it is parsed with ``from_json`` against an
explicit schema and flattened with ``explode`` / ``inline``, so parsing runs on the
executors and grows with the number of payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions import bands, round_half_up

FX_SCHEMA = T.StructType([
    T.StructField("rates", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
])

HOLIDAY_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("localName", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("fixed", T.BooleanType()),
    T.StructField("global", T.BooleanType()),
    T.StructField("types", T.ArrayType(T.StringType())),
]))

COUNTRY_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("cca2", T.StringType()),
    T.StructField("cca3", T.StringType()),
    T.StructField("name", T.StructType([
        T.StructField("common", T.StringType()),
        T.StructField("official", T.StringType()),
    ])),
    T.StructField("capital", T.ArrayType(T.StringType())),
    T.StructField("population", T.LongType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("subregion", T.StringType()),
    T.StructField("languages", T.MapType(T.StringType(), T.StringType())),
    T.StructField("currencies", T.MapType(T.StringType(), T.StructType([
        T.StructField("name", T.StringType()), T.StructField("symbol", T.StringType()),
    ]))),
    T.StructField("latlng", T.ArrayType(T.DoubleType())),
    T.StructField("continents", T.ArrayType(T.StringType())),
    T.StructField("gini", T.MapType(T.StringType(), T.DoubleType())),
]))

BOOK_SCHEMA = T.MapType(T.StringType(), T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("number_of_pages", T.LongType()),
    T.StructField("publishers", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("subjects", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("cover", T.StructType([T.StructField("medium", T.StringType())])),
]))

FX_COLUMNS = ["rate_month", "currency", "rate", "base", "source"]

# Fixed rates in units per US dollar, used only when no rate payload yields any rate.
STATIC_FX_RATES = {
    "EUR": 0.92, "GBP": 0.79, "JPY": 149.5, "MXN": 17.1, "CAD": 1.36, "AUD": 1.53,
    "BRL": 4.97, "INR": 83.1, "ZAR": 18.6, "KES": 155.0, "NGN": 1400.0, "EGP": 30.9,
    "CNY": 7.2, "KRW": 1320.0, "SGD": 1.34, "AED": 3.67,
}
STATIC_FX_YEARS = (2024, 2025, 2026)


def _under(landing: DataFrame, prefix: str) -> DataFrame:
    return landing.filter(F.col("path").startswith(prefix))


def fx_monthly_rates(landing: DataFrame, prefix: str = "landing/web/fx/") -> DataFrame:
    """One rate per currency and month, in units per US dollar.

    Each payload contributes only its earliest date. A month fetched twice keeps the rate
    of the earliest date, and the smaller rate when those dates tie.
    """
    parsed = _under(landing, prefix).select(
        F.from_json("content", FX_SCHEMA)["rates"].alias("rates"))
    first = parsed.filter(F.size(F.map_keys("rates")) > 0).select(
        F.array_min(F.map_keys("rates")).alias("d"), "rates")
    rows = first.select(
        F.to_date("d").alias("rate_date"),
        F.explode(F.col("rates")[F.col("d")]).alias("currency", "rate"),
    ).filter(F.col("rate").isNotNull() & F.col("rate_date").isNotNull())
    best = rows.groupBy(
        F.trunc("rate_date", "month").alias("rate_month"),
        F.upper(F.trim("currency")).alias("currency"),
    ).agg(F.min(F.struct("rate_date", "rate")).alias("pick"))
    return best.select(
        "rate_month", "currency", F.col("pick.rate").alias("rate"),
        F.lit("USD").alias("base"), F.lit("api").alias("source"),
    )


def static_fx_rates(spark: SparkSession, rates: dict[str, float] = STATIC_FX_RATES,
                    years: tuple[int, ...] = STATIC_FX_YEARS) -> DataFrame:
    """Every month of ``years`` for each fixed rate, tagged ``fallback_static``."""
    cur = spark.createDataFrame(list(rates.items()), "currency string, rate double")
    months = F.sequence(
        F.make_date(F.lit(min(years)), F.lit(1), F.lit(1)),
        F.make_date(F.lit(max(years)), F.lit(12), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"))
    return cur.select(F.explode(months).alias("rate_month"), "currency", "rate").select(
        "rate_month", "currency", "rate", F.lit("USD").alias("base"),
        F.lit("fallback_static").alias("source"))


def fx_rates_with_fallback(spark: SparkSession, landing: DataFrame) -> DataFrame:
    """Rates from the payloads; the fixed table only when no payload yields any rate.

    The choice is one plan: the fixed rows are kept only when an anti-semi join finds no
    parsed rate, so the two sources never mix and nothing is collected.
    """
    parsed = fx_monthly_rates(landing)
    has_any = parsed.select(F.lit(1).alias("_k")).limit(1)
    fallback = static_fx_rates(spark).withColumn("_k", F.lit(1)).join(
        has_any, "_k", "left_anti").drop("_k")
    return parsed.unionByName(fallback)


def holidays(landing: DataFrame, prefix: str = "landing/web/holidays/") -> DataFrame:
    """One row per listed holiday; two holidays on one date stay two rows."""
    items = _under(landing, prefix).select(
        F.explode(F.from_json("content", HOLIDAY_SCHEMA)).alias("h"))
    d = F.to_date("h.date")
    return items.select(
        d.alias("holiday_date"),
        F.coalesce("h.localName", "h.name").alias("local_name"),
        F.col("h.name").alias("name"),
        F.col("h.countryCode").alias("country_code"),
        F.coalesce("h.fixed", F.lit(False)).alias("fixed"),
        F.coalesce("h.global", F.lit(True)).alias("is_global"),
        F.coalesce(F.array_join("h.types", ","), F.lit("Public")).alias("types"),
        F.year(d).alias("year"),
    )


def countries(landing: DataFrame, path: str = "landing/web/countries/all.json") -> DataFrame:
    """One flat row per country of the country payload, with density and size class."""
    items = landing.filter(F.col("path") == path).select(
        F.explode(F.from_json("content", COUNTRY_SCHEMA)).alias("c"))
    gini_year = F.array_max(F.map_keys("c.gini"))
    langs = F.map_values("c.languages")
    pop = F.col("c.population")
    area = F.col("c.area")
    return items.select(
        F.col("c.cca2").alias("cca2"),
        F.col("c.cca3").alias("cca3"),
        F.col("c.name.common").alias("country_name"),
        F.col("c.name.official").alias("official_name"),
        F.get("c.capital", 0).alias("capital"),
        F.col("c.region").alias("region"),
        F.col("c.subregion").alias("subregion"),
        F.get("c.continents", 0).alias("continent"),
        pop.alias("population"),
        area.alias("area"),
        F.get(langs, 0).alias("primary_language"),
        F.when(F.size(langs) > 0, F.array_join(langs, ", ")).alias("languages"),
        F.get(F.map_keys("c.currencies"), 0).alias("currency_code"),
        F.when(gini_year.isNotNull(), F.col("c.gini")[gini_year]).alias("gini"),
        gini_year.try_cast("int").alias("gini_year"),
        F.get("c.latlng", 0).alias("latitude"),
        F.get("c.latlng", 1).alias("longitude"),
        F.when(area > 0, round_half_up(pop / area, 2)).alias("density"),
        bands(pop, [(">=", 100000000, "Large"), (">=", 20000000, "Medium"),
                    (">=", 1000000, "Small")], "Micro").alias("size_class"),
    )


def book_lookups(landing: DataFrame, prefix: str = "landing/web/books/") -> DataFrame:
    """One row per ``ISBN:<digits>`` key found in the book payloads."""
    entries = _under(landing, prefix).select(
        "path", F.explode(F.from_json("content", BOOK_SCHEMA)).alias("key", "b"))
    # A key found in several payloads keeps the entry of the first payload by path.
    return entries.groupBy("key").agg(F.min_by("b", "path").alias("b"))


def book_metadata(books: DataFrame, landing: DataFrame) -> DataFrame:
    """Look up each distinct non-empty catalogue ISBN in the book payloads."""
    isbns = books.select(F.trim("ISBN").alias("isbn")).filter(
        F.col("isbn").isNotNull() & (F.col("isbn") != "")).distinct()
    isbns = isbns.withColumn("isbn_digits", F.regexp_replace("isbn", "-", ""))
    found = book_lookups(landing)
    joined = isbns.join(found, F.concat(F.lit("ISBN:"), isbns["isbn_digits"]) == found["key"],
                        "left")
    subj = F.transform("b.subjects", lambda s: s["name"])
    is_found = F.col("key").isNotNull()
    return joined.select(
        "isbn", "isbn_digits",
        is_found.alias("found"),
        F.col("b.title").alias("title"),
        F.col("b.number_of_pages").alias("pages"),
        F.get("b.publishers", 0)["name"].alias("publisher"),
        F.when(F.size(subj) > 0, F.array_join(F.slice(subj, 1, 5), "; ")).alias("subjects"),
        F.when(is_found, F.coalesce(F.size(subj), F.lit(0))).otherwise(F.lit(0)).cast("int")
        .alias("subject_count"),
        F.col("b.cover.medium").alias("cover_url"),
    )
