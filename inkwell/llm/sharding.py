"""Dealing documents to shards of equal size by a histogram sort."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window, functions as F

from inkwell.llm.staging import staged

KEY_DIGITS = 32


def sort_key(doc_id: str, text: str) -> Column:
    """32 hexadecimal digits that order documents by a hash of the text and then of the id, so
    that equal texts are neighbours."""
    digits = [F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (text, doc_id)]
    return F.concat(*digits)


def splitters(rows: DataFrame, shards: int, tolerance: float, total: int) -> list[str]:
    """Keys that cut ``rows`` (``key``, ``size``), of ``total`` size, into ``shards`` of nearly equal size.

    Each round counts the exact bytes below 256 boundaries inside every open interval and keeps
    the interval that holds the target. A splitter is settled once a boundary is within
    ``tolerance`` of a shard's size, or when its interval holds a single key.
    """
    settled: list[str] = []
    open_at = {total * k / shards: ("", 0) for k in range(1, shards)} if total else {}
    depth = 0
    while open_at:
        prefixes = sorted({prefix for prefix, _ in open_at.values()})
        counted = (rows.filter(F.substring("key", 1, depth).isin(prefixes)) if depth else rows)
        cells: dict[str, list] = {}
        for cell, size in sorted(map(tuple, counted.groupBy(F.substring("key", 1, depth + 2)).agg(F.sum("size")).collect())):
            cells.setdefault(cell[:depth], []).append((cell, size))
        depth += 2
        still = {}
        for target, (prefix, below) in open_at.items():
            for cell, size in cells[prefix]:
                if below + size >= target:
                    break
                below += size
            off, edge = min((target - below, cell), (below + size - target, cell + "g"))
            if off <= tolerance * total / shards or depth == KEY_DIGITS:
                settled.append(edge)
            else:
                still[target] = (cell, below)
        open_at = still
    return sorted(settled)


def shard_by_bytes(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text",
                   tolerance: float = 0.002, lane_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot``, a place in the shard
    without gaps from 0.

    ``size`` is the text's UTF-8 bytes (null: none) plus 16, and all shards have nearly the same
    total. Equal texts go to one shard, unless the edge of a shard has to fall among them to keep
    the sizes equal; only rows that also share the id can't be parted. The splitters come from
    counts over the keys and sizes alone. The documents themselves are exchanged once, in
    lanes of about ``lane_bytes`` for each shard, so no task holds a whole shard however much there is. Columns with the
    new names are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("size", "shard", "slot")
    keyed = docs.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16) \
                .withColumn("sort key", sort_key(doc_id, text))
    rows = staged(keyed.select(F.col("sort key").alias("key"), "size"), "keys")
    total = rows.agg(F.sum("size")).first()[0] or 0
    cuts = splitters(rows, shards, tolerance, total)
    lanes = max(2, ceil(total / shards / lane_bytes))

    def placed(df: DataFrame, key: str) -> DataFrame:
        shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(key))) if cuts else F.lit(0)
        return df.withColumn("shard", shard.cast("int")).withColumn("shard lane", F.pmod(F.xxhash64(key), F.lit(lanes)))

    before = (placed(rows, "key").groupBy("shard", "shard lane").count()
              .withColumn("rows before", F.sum("count").over(
                  Window.partitionBy("shard").orderBy("shard lane").rowsBetween(Window.unboundedPreceding, -1)))
              .select("shard", "shard lane", F.coalesce("rows before", F.lit(0)).alias("rows before")))
    in_lane = Window.partitionBy("shard", "shard lane").orderBy("sort key")
    return (placed(keyed, "sort key").withColumn("slot", F.row_number().over(in_lane) - 1)
            .join(before, ["shard", "shard lane"])
            .select(*docs.columns, "size", "shard", (F.col("slot") + F.col("rows before")).cast("long").alias("slot")))
