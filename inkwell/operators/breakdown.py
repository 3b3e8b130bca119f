"""Sales and return measures by freely chosen attributes, and per-book and per-author money."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions import safe_div
from inkwell.operators.measures import COGS, ledger_with_accounts
from inkwell.operators.views import full_name

DATE_ATTRIBUTES = {"year": F.year, "month": F.month}
BOOK_ATTRIBUTES = ("Genre", "Format", "ImprintName")
CUSTOMER_ATTRIBUTES = ("CustomerType", "Region", "Country")


def _allowed(filters: Mapping[str, Sequence], names) -> F.Column:
    """Rows whose attributes have an allowed value, in any case; NULL passes no filter."""
    ok = F.lit(True)
    for name in names:
        if name in filters:
            ok &= F.lower(F.col(name).cast("string")).isin([str(v).lower() for v in filters[name]])
    return ok


def measure_breakdown(orders: DataFrame, returns: DataFrame, books: DataFrame, customers: DataFrame,
                      by: Sequence[str] = (), filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Orders, units, revenue, returned units, refunds and return rate for each combination of
    ``by``, counting the rows that pass ``filters`` (allowed values by attribute).

    Attributes are the calendar ``year`` and ``month`` of the order or return, and those of its
    book and customer, NULL where these are unknown. Facts are summed per book, customer and
    date attribute before they meet the dimensions, and only by the keys that are asked for.
    Without ``by`` there is one total row.
    """
    filters = filters or {}
    used = {*by, *filters}
    unknown = used - {*DATE_ATTRIBUTES, *BOOK_ATTRIBUTES, *CUSTOMER_ATTRIBUTES}
    if unknown:
        raise ValueError(f"unknown attributes: {', '.join(sorted(unknown))}")
    dimensions = [(key, table, [a for a in names if a in used]) for key, table, names in (
        ("BookID", books, BOOK_ATTRIBUTES), ("CustomerID", customers, CUSTOMER_ATTRIBUTES))]
    dimensions = [d for d in dimensions if d[2]]

    def summed(facts: DataFrame, date: str, **values: F.Column) -> DataFrame:
        dates = [name for name in DATE_ATTRIBUTES if name in used]
        rows = facts.withColumns({name: DATE_ATTRIBUTES[name](date) for name in dates}) if dates else facts
        rows = rows.filter(_allowed(filters, dates)).groupBy(
            *dates, *[key for key, _, _ in dimensions]).agg(
            F.count(F.lit(1)).alias("_rows"), *[v.alias(name) for name, v in values.items()])
        for key, table, names in dimensions:
            rows = rows.join(table.select(key, *names), key, "left").filter(_allowed(filters, names))
        return rows.select(*by, "_rows", *values)

    sold = summed(orders, "OrderDate", orders=F.count("OrderID"), units=F.sum("Quantity"),
                  revenue=F.sum("TotalAmount"))
    back = summed(returns, "ReturnDate", returned_units=F.sum("Quantity"), refunds=F.sum("RefundAmount"))
    kinds = {"orders": "long", "units": "long", "revenue": "double", "returned_units": "long", "refunds": "double"}
    total = sold.unionByName(back, allowMissingColumns=True).groupBy(*by).agg(
        F.sum("_rows").alias("_rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in kinds.items()])
    if by:
        total = total.filter("_rows > 0")
    return total.select(*by, *kinds, safe_div("returned_units", "units").alias("return_rate"))


def _money_per_book(orders: DataFrame, returns: DataFrame, ledger: DataFrame, accounts: DataFrame,
                    **postings: F.Column) -> DataFrame:
    """Units, revenue, returned units, refunds and sums of chosen postings per known book id."""
    per_fact = [
        orders.groupBy("BookID").agg(F.sum("Quantity").alias("units"), F.sum("TotalAmount").alias("revenue")),
        returns.groupBy("BookID").agg(F.sum("Quantity").alias("returned"), F.sum("RefundAmount").alias("refunds")),
        ledger_with_accounts(ledger.filter(F.col("BookID").isNotNull()), accounts).groupBy("BookID").agg(
            *[F.sum(F.when(chosen, F.col("Amount"))).alias(name) for name, chosen in postings.items()]),
    ]
    stacked = per_fact[0]
    for part in per_fact[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    values = [c for c in stacked.columns if c != "BookID"]
    return stacked.groupBy("BookID").agg(*[F.sum(c).alias(c) for c in values])


def author_royalties(authors: DataFrame, books: DataFrame, orders: DataFrame, returns: DataFrame,
                     ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per author: revenue of their books less refunds, the royalty due on it at the contract's
    rate, the royalties booked in the ledger, and the gap. The advance is shown, not deducted."""
    money = _money_per_book(orders, returns, ledger, accounts, booked=F.col("_cat") == "royalties")
    per_author = books.select("BookID", "AuthorID").join(money, "BookID", "left").groupBy("AuthorID").agg(
        F.count(F.lit(1)).alias("books"), *[F.sum(c).alias(c) for c in ("revenue", "refunds", "booked")])
    z = F.lit(0.0)
    net = F.coalesce("revenue", z) - F.coalesce("refunds", z)
    return (authors.join(per_author, "AuthorID", "left")
            .withColumns({"net_revenue": net, "royalties_booked": F.abs(F.coalesce("booked", z))})
            .withColumn("royalty_due", F.col("RoyaltyRate") * F.col("net_revenue"))
            .select("AuthorID", full_name().alias("author_name"),
                    F.coalesce("books", F.lit(0)).cast("long").alias("books"), "net_revenue", "RoyaltyRate",
                    "royalty_due", "royalties_booked",
                    (F.col("royalty_due") - F.col("royalties_booked")).alias("difference"), "AdvanceAmount"))


def book_profitability(books: DataFrame, authors: DataFrame, orders: DataFrame, returns: DataFrame,
                       ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per catalogue book, sold or not: author, price, units, revenue and return rate from the
    sales, and gross profit and margin from the ledger."""
    money = _money_per_book(orders, returns, ledger, accounts, ledger_revenue=F.col("_type") == "revenue",
                            cogs=F.col("_cat") == COGS)
    z = F.lit(0.0)
    names = authors.select("AuthorID", full_name().alias("author_name"))
    return (books.join(money, "BookID", "left").join(names, "AuthorID", "left")
            .withColumns({"units": F.coalesce("units", F.lit(0)).cast("long"),
                          "ledger_revenue": F.coalesce("ledger_revenue", z), "cogs": F.abs(F.coalesce("cogs", z))})
            .withColumn("gross_profit", F.col("ledger_revenue") - F.col("cogs"))
            .select("BookID", "Title", "author_name", "Genre", "ImprintName", "ListPrice", "units",
                    F.coalesce("revenue", z).alias("order_revenue"),
                    safe_div(F.coalesce("returned", F.lit(0)), F.col("units")).alias("return_rate"),
                    "ledger_revenue", "cogs", "gross_profit",
                    safe_div("gross_profit", "ledger_revenue").alias("gross_margin")))
