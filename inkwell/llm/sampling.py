"""Bounded samples of labelled rows, on which the small models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def bounded_sample(rows: DataFrame, row_id: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows at the most, the same number for each label where there are enough.

    Rows are taken by a hash of their id, so the choice doesn't depend on their order or on how
    they are partitioned. Rows without a label are left out. The counts, one row for each class of the
    model to be fitted, go to all executors, so the rows themselves are not shuffled.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = rows.groupBy(F.col(label).alias("label")).count()
    shares = counts.select("label", (most / F.col("count") / F.lit(max(1, counts.count()))).alias("share"))
    place = F.pmod(F.xxhash64(F.lit(3), row_id), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(F.broadcast(shares.withColumnRenamed("label", "label of share")), F.col(label) == F.col("label of share"))
            .filter(place < F.col("share")).drop("label of share", "share"))
