"""Comparing the rows that share a key, with groups of any size.

Rows are dealt to tasks by key. A key with more rows than a task should hold is cut into
slices, and each pair of slices becomes a part of its own, so that every two rows of the key
meet in exactly one part. Inside a task NumPy compares the rows of many parts at once; what
leaves it is at most one row per input row, never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PAIRS_AT_ONCE = 1 << 18


def dealt_in_parts(rows: DataFrame, key: str, row_id: str, most: int = 4096) -> DataFrame:
    """``rows`` sorted by ``key`` and the new column ``part``, all rows of a part together.
    ``slice`` is the slice that a row belongs to, and ``across`` is true where only rows of
    different slices are to be compared. Rows alone with their key are left out."""
    sizes = (rows.groupBy(key).count().filter("count > 1")
             .select(key, F.ceil(F.col("count") / most).cast("int").alias("slices")))
    return (rows.join(sizes, key)
            .withColumn("slice", F.pmod(F.xxhash64(F.lit(1), row_id), F.col("slices")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .withColumn("part", F.least("slice", "other") * F.col("slices").cast("long")
                        + F.greatest("slice", "other"))
            .withColumn("across", F.col("slice") != F.col("other"))
            .drop("other", "slices")
            .repartition(key, "part").sortWithinPartitions(key, "part"))


def whole_parts(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete parts from sorted batches, each with the number of every row's part."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        number = _numbered(table, key)
        cut = int(np.searchsorted(number, number[-1])) if len(number) else 0
        if cut:
            yield table.slice(0, cut), number[:cut]
        held = table.slice(cut).combine_chunks()
    if held is not None and held.num_rows:
        yield held, _numbered(held, key)


def _numbered(table: pa.Table, key: str) -> np.ndarray:
    change = np.zeros(table.num_rows, bool)
    for name in (key, "part"):
        values = table.column(name).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.cumsum(change)


def pairs_within(part: np.ndarray, place: np.ndarray, width: float,
                 at_once: int = PAIRS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of rows in one part whose ``place`` differs by ``width`` at
    most, in blocks. Rows are sorted by place, and a window opens at each of them."""
    if not len(part):
        return
    low = place - place.min()
    line = part * (float(low.max()) + 2.0 * width + 1.0) + low
    order = np.argsort(line, kind="stable")
    line = line[order]
    first = np.arange(1, len(line) + 1)
    count = np.searchsorted(line, line + width, side="right") - first
    total = np.concatenate([[0], np.cumsum(count)])
    start = 0
    while start < len(line):
        end = max(start + 1, int(np.searchsorted(total, total[start] + at_once, side="right")) - 1)
        n = count[start:end]
        if n.sum():
            a = np.repeat(np.arange(start, end), n)
            b = np.arange(total[end] - total[start]) - np.repeat(total[start:end] - total[start], n)
            yield order[a], order[b + a + 1]
        start = end


def roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches by the links from ``a`` to
    ``b`` and those already in ``root``."""
    root = np.arange(n) if root is None else root
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, higher := root[root]):
            root = higher
