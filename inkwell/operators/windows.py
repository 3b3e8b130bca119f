"""Ranks, quantile groups and running totals that scale past one task.

A window without ``partitionBy`` (a global rank) or with a hot partition key (a customer
with a third of all orders) sends everything it orders to one task. The helpers here
instead range-partition the data on the full ordering, cut the lineage with a reliable
checkpoint so every later read sees the same partitions, and add per-partition offsets
from a small aggregate (one row per partition, or per group and partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOCAL_INDEX_BITS = 33  # monotonically_increasing_id packs the partition id above bit 33


def _checkpoint_dir(df: DataFrame) -> None:
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared "
                               "folder for checkpoints")
        sc.setCheckpointDir(d)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later reads see exactly the same partitions and row order, and a lost executor does
    not force recomputing upstream shuffles.
    """
    _checkpoint_dir(df)
    return df.checkpoint(eager=True)


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total ``order`` (the caller breaks ties).

    Equivalent to ``row_number().over(Window.orderBy(*order))`` but sorted by a range
    partitioning over all tasks; only a table of per-partition counts is broadcast.
    """
    n = num_partitions or _num_partitions(df)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = reliable_checkpoint(ordered)
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_mid", mid).withColumns({
        "_pid": F.shiftright("_mid", LOCAL_INDEX_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_INDEX_BITS) - 1)),
    })
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven bound, so the offsets table is broadcast.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
    return out.drop("_mid", "_pid", "_local", "_offset")


def dense_rank_by(df: DataFrame, value: str, name: str = "dense_rank",
                  descending: bool = True) -> DataFrame:
    """Dense rank of ``value`` (1 = largest when descending); NULL values rank last."""
    distinct = df.select(value).distinct()
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()]
    ranked = global_row_number(distinct, order, name)
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "left").drop(ranked[value])


def ntile_by(df: DataFrame, order: Sequence[Column], buckets: int, name: str) -> DataFrame:
    """Split rows in ``order`` into ``buckets`` groups 1..buckets, sizes differing by at most
    one and the larger groups first (the same split as ``ntile``)."""
    total = df.agg(F.count(F.lit(1))).scalar()
    numbered = global_row_number(df, order, "_rn").withColumn("_total", total)
    q = F.floor(F.col("_total") / buckets)
    r = F.col("_total") % buckets
    big = r * (q + 1)
    rn = F.col("_rn")
    tile = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rn - big - 1) / q) + 1)
    return numbered.withColumn(name, tile.cast("int")).drop("_rn", "_total")


def in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` sorted over all tasks by ``group`` and then ``order``, once, with the number of each
    row's range in ``_pid``. A group holding a large share of the rows is split over several ranges."""
    n = num_partitions or _num_partitions(df)
    return reliable_checkpoint(df.repartitionByRange(n, *[F.col(g) for g in group], *order).withColumn(
        "_pid", F.spark_partition_id()))


def running_in_ranges(keyed: DataFrame, group: Sequence[str], order: Sequence[Column], sums: dict[str, str],
                      seq_name: str | None = None, about: DataFrame | None = None) -> DataFrame:
    """Running sums and positions per ``group`` over rows from :func:`in_ranges`, which keep their range.

    The rows may have been sorted by fewer group columns, so nested totals, such as those of a year and of its quarters,
    come from one sort. Each (group, range) slice sums locally and adds the totals of earlier slices.

    ``about`` has one row per group at most. Its other columns reach the group's rows along with those totals,
    so that the rows needn't be dealt again to be joined to it.
    """
    slice_stats = keyed.groupBy(*group, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(src).alias(f"_tot_{out}") for out, src in sums.items()],
    )
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slice_stats.select(
        *group, "_pid",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off_cnt"),
        *[F.sum(f"_tot_{out}").over(earlier).alias(f"_off_{out}") for out in sums],
    )
    if about is not None:
        offsets = offsets.join(about, list(group), "left")
    # One struct as the key: it is equal where both sides lack a group key, and serves both the window and the join.
    keys = [*group, "_pid"]
    offsets = offsets.select(F.struct(*keys).alias("_slice"), *[c for c in offsets.columns if c not in keys])
    slices = Window.partitionBy("_slice").orderBy(*order)
    local = slices.rowsBetween(Window.unboundedPreceding, 0)
    with_local = keyed.withColumn("_slice", F.struct(*keys)).withColumns({
        "_lseq": F.row_number().over(slices), **{f"_loc_{out}": F.sum(src).over(local) for out, src in sums.items()},
    })
    joined = with_local.join(offsets, "_slice", "left").drop("_slice")
    adds = {out: F.coalesce(F.col(f"_off_{out}") + F.col(f"_loc_{out}"), F.col(f"_loc_{out}"),
                            F.col(f"_off_{out}")) for out in sums}
    if seq_name:
        adds[seq_name] = (F.col("_off_cnt") + F.col("_lseq")).cast("int")
    out = joined.withColumns(adds)
    return out.drop("_lseq", "_off_cnt", *[f"_loc_{o}" for o in sums], *[f"_off_{o}" for o in sums])


def running_by_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                     sums: dict[str, str], seq_name: str | None = None,
                     num_partitions: int | None = None, about: DataFrame | None = None) -> DataFrame:
    """Per group, the 1-based position in ``order`` and running sums (current row included).

    ``sums`` maps an output name to the column summed. No task holds a whole hot group. ``about`` has one
    row per group at most; its other columns are added.
    """
    return running_in_ranges(in_ranges(df, group, order, num_partitions), group, order, sums, seq_name, about).drop("_pid")
