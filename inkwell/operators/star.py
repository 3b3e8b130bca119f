"""Measures of several facts side by side, by any attributes and under any filters.

Each fact says which attributes reach it, and through which key. It is summed by its keys first, so joins
to dimensions see one row for each key instead of the fact's own rows. An attribute neither splits
nor filters a fact that it doesn't reach: that fact's measures repeat on every row, as in a report that puts a measure
beside an unrelated dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions import safe_div
from inkwell.operators.measures import COGS


@dataclass
class Fact:
    """A fact table with its measures and the attributes that reach it.

    ``own`` attributes are worked out from a row itself. ``through`` lists keys, each with the dimension that it leads to
    and the attributes found there, NULL where the key is unknown. ``sums`` are values per row to be added up. With
    ``latest``, a date column, they are states, of which only those of a group's latest date count.
    """

    rows: DataFrame
    sums: Mapping[str, Column]
    own: Mapping[str, Column] = field(default_factory=dict)
    through: Sequence[tuple[str, DataFrame, Sequence[str]]] = ()
    latest: str | None = None

    @property
    def attributes(self) -> set[str]:
        return {*self.own, *(name for _, _, names in self.through for name in names)}


def allowed(filters: Mapping[str, Sequence], names) -> Column:
    """Rows whose attributes have an allowed value, in any case; NULL passes no filter."""
    ok = F.lit(True)
    for name in names:
        if name in filters:
            ok &= F.lower(F.col(name).cast("string")).isin([str(v).lower() for v in filters[name]])
    return F.coalesce(ok, F.lit(False))


def summed(fact: Fact, by: Sequence[str], filters: Mapping[str, Sequence]) -> DataFrame:
    """The fact's measures for each combination of those attributes of ``by`` that reach it."""
    by = [name for name in by if name in fact.attributes]
    used = {*by, *filters}
    own = [name for name in fact.own if name in used]
    through = [(key, table, [n for n in names if n in used]) for key, table, names in fact.through if used & {*names}]
    date = [fact.latest] if fact.latest else []

    rows = fact.rows.select(*{*date, *(key for key, _, _ in through)}, *[fact.own[name].alias(name) for name in own],
                            *[value.alias(f"sum {name}") for name, value in fact.sums.items()])
    rows = rows.filter(allowed(filters, own))
    values = [f"sum {name}" for name in fact.sums]
    found = rows.groupBy(*{*own, *date, *(key for key, _, _ in through)}).agg(*[F.sum(v).alias(v) for v in values])
    for key, table, names in through:
        named = table.select(F.col(key).alias("its key"), *names)
        found = found.join(named, F.col(key) == F.col("its key"), "left").drop("its key").filter(allowed(filters, names))
    found = found.groupBy(*by, *date).agg(*[F.sum(v).alias(v) for v in values])
    if date:
        last = F.max_by(F.struct(*values), date[0]).alias("last")
        found = found.groupBy(*by).agg(last).select(*by, *[F.col("last").getField(v).alias(v) for v in values])
    return found.select(*by, *[F.col(f"sum {name}").alias(name) for name in fact.sums])


def break_down(facts: Mapping[str, Fact], by: Sequence[str] = (), filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """All measures of ``facts`` for each combination of ``by``, NULL being a value, that occurs among the filtered rows
    of facts that all of ``by`` reaches. Sums without rows are 0; an empty ``by`` gives one row."""
    filters = filters or {}
    unknown = {*by, *filters} - set().union(*(fact.attributes for fact in facts.values()))
    if unknown:
        raise ValueError(f"unknown attributes: {', '.join(sorted(unknown))}")
    tables = {name: summed(fact, by, filters) for name, fact in facts.items()}
    reached = [name for name, fact in facts.items() if {*by} <= fact.attributes]
    names = [name for fact in facts.values() for name in fact.sums]
    if not reached:
        schema = [f"`{a}` string" for a in by] + [f"`{name}` double" for name in names]
        return next(iter(facts.values())).rows.sparkSession.createDataFrame([], ", ".join(schema))

    merged = tables[reached[0]]
    for name in reached[1:]:
        merged = merged.unionByName(tables[name], allowMissingColumns=True)
    merged = merged.groupBy(*by).agg(*[F.sum(m).alias(m) for n in reached for m in facts[n].sums])
    for name, fact in facts.items():
        if name in reached:
            continue
        shared = [a for a in by if a in fact.attributes]
        if shared:
            other = tables[name].withColumnsRenamed({a: f"its {a}" for a in shared})
            same = [F.col(a).eqNullSafe(F.col(f"its {a}")) for a in shared]
            merged = merged.join(other, same, "left").drop(*[f"its {a}" for a in shared])
        else:
            merged = merged.withColumns({m: tables[name].select(m).scalar() for m in fact.sums})
    return merged.select(*by, *[F.coalesce(name, F.lit(0)).alias(name) for name in names])


def company_breakdown(ledger: DataFrame, accounts: DataFrame, inventory: DataFrame, payroll: DataFrame, employees: DataFrame,
                      books: DataFrame, by: Sequence[str] = (), filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Revenue, cost of goods sold, gross margin, stock value, net pay and active staff by any attributes.

    ``year`` and ``month`` reach the ledger, stock and pay; ``Genre`` and ``ImprintName`` the ledger and stock; ``WarehouseID``
    stock; ``DepartmentID`` and ``EmploymentType`` pay and staff. Stock is that of a row's latest snapshot date. The margin
    is NULL without revenue.
    """
    def dates(column: str) -> dict[str, Column]:
        return {"year": F.year(column), "month": F.month(column)}

    # The chart of accounts is a short table: one row for each account.
    kinds = accounts.select("AccountID", F.lower("AccountType").alias("type"), F.lower("AccountCategory").alias("category"))
    postings = ledger.join(kinds, "AccountID", "left")
    book = ("BookID", books, ("Genre", "ImprintName"))
    staff = ("DepartmentID", "EmploymentType")
    facts = {
        "ledger": Fact(postings, {"revenue": F.when(F.col("type") == "revenue", F.col("Amount")),
                                  "cogs": F.when(F.col("category") == COGS, F.col("Amount"))},
                       own=dates("TransactionDate"), through=[book]),
        "stock": Fact(inventory, {"stock_value": F.col("TotalInventoryValue")}, latest="SnapshotDate",
                      own={**dates("SnapshotDate"), "WarehouseID": F.col("WarehouseID")}, through=[book]),
        "pay": Fact(payroll, {"payroll": F.col("NetPay")}, own=dates("PayDate"), through=[("EmployeeID", employees, staff)]),
        "staff": Fact(employees, {"headcount": F.when(F.col("IsActive"), 1).otherwise(0)},
                      own={name: F.col(name) for name in staff}),
    }
    found = break_down(facts, by, filters).withColumn("cogs", F.abs("cogs"))
    return found.select(*by, F.col("revenue").cast("double"), F.col("cogs").cast("double"),
                        safe_div(F.col("revenue") - F.col("cogs"), F.col("revenue")).alias("gross_margin"),
                        F.col("stock_value").cast("double"), F.col("payroll").cast("double"), F.col("headcount").cast("long"))
