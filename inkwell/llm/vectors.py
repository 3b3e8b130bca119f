"""Near-duplicate vectors by counting collisions of one-dimensional projections."""

from __future__ import annotations

from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from inkwell.llm.components import connected
from inkwell.llm.neighbours import dealt_in_parts, pairs_within, roots, whole_parts
from inkwell.llm.staging import staged


def least_collisions(projections: int, chance: float, recall: float) -> int:
    """The highest count that a pair reaches with probability ``recall``, if each of its
    projections collides with probability ``chance``."""
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += comb(projections, count) * chance ** count * (1 - chance) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                 threshold: float = 0.95, recall: float = 0.998, projections: int = 24) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``: how many others have
    a cosine of at least ``threshold`` with it, the smallest id that such links reach, and
    whether that is its own.

    Equal vectors are compared once and counted as often as they occur. Each distinct vector
    goes to one cell in each of several tables, by the signs of random projections; the number of
    tables follows from ``recall``, the least chance that a pair at the threshold meets. In a
    cell all vectors are sorted by their projections on random lines. Around each one a window of
    two standard deviations of a linked pair's difference opens on every line. Pairs that
    collide in as many windows as such a pair does with near certainty have their cosine taken in
    double precision. A pair counts in the first table in which it meets, so no link counts twice.

    Vectors of different lengths don't link. Those that are null or zero, or that hold a null or a number that
    isn't finite, link with nothing, and stay as rows of their own. Rows with a null id are nobody's partner; rows
    that share an id count as one vector each, but the result can't tell them apart.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"))
    sound = rows.filter("id is not null and v is not null and forall(v, x -> x is not null and abs(x) < double('inf')) "
                        "and exists(v, x -> x != 0)")
    distinct = staged(sound.groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")

    bits = max(4, min(40, round(log2(max(1, distinct.count()) / 32))))
    meet = (1 - acos(threshold) / pi) ** bits
    tables = ceil(log(1 - recall) / log(1 - meet))
    spread = sqrt(2 - 2 * threshold)
    enough = least_collisions(projections, erf(2 / sqrt(2)), 0.9999)
    drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def directions(size: int) -> tuple[np.ndarray, np.ndarray]:
        """The normals of the planes of all tables, and the lines, for vectors of one length."""
        if size not in drawn:
            random = np.random.default_rng([95, size])
            drawn[size] = random.standard_normal((size, tables * bits)), random.standard_normal((size, projections))
        return drawn[size]

    def by_length(table: pa.Table):
        """The rows of each length, with their vectors scaled to length 1 and their cell in every table."""
        lengths = table.column("v").combine_chunks().value_lengths().to_numpy()
        for size in np.unique(lengths).tolist():
            own = table.filter(pa.array(lengths == size)) if (lengths != size).any() else table
            v = own.column("v").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
            v = v / np.abs(v).max(1, keepdims=True)
            v = v / np.sqrt((v * v).sum(1, keepdims=True))
            above = (v @ directions(size)[0] > 0).reshape(-1, tables, bits)
            yield np.flatnonzero(lengths == size), own, v, above @ (1 << np.arange(bits)) + (np.arange(tables) << 48)

    def cells(batches):
        for batch in batches:
            for _, own, v, cell in by_length(pa.Table.from_batches([batch])):
                ends = np.arange(0, cell.size + 1, tables, dtype=np.int32)
                keys = cell * 1000003 + v.shape[1]
                yield pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in own.columns), pa.ListArray.from_arrays(ends, keys.ravel())],
                                                 [*batch.schema.names, "keys"])

    def compare(batches):
        for table, parts in whole_parts(batches, "key"):
            for at, own, v, cell in by_length(table):
                yield linked(own, parts[at], v, cell)

    def linked(table: pa.Table, part: np.ndarray, v: np.ndarray, cell: np.ndarray) -> pa.RecordBatch:
        ids, copies = table.column("first").to_numpy(), table.column("copies").to_numpy()
        key, side = table.column("key").to_numpy(), table.column("slice").to_numpy()
        across = table.column("across").to_numpy()
        meets_in = (cell * 1000003 + v.shape[1] == key[:, None]).argmax(1)
        place = v @ directions(v.shape[1])[1]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in pairs_within(part, place[:, 0], 5 * spread):
            near = ~across[a] | (side[a] != side[b])
            a, b = a[near], b[near]
            hits = np.zeros(len(a), np.int8)
            for line in place.T:
                hits += np.abs(line[a] - line[b]) <= 2 * spread
            a, b = a[hits >= enough], b[hits >= enough]
            near = np.einsum("ij,ij->i", v[a], v[b]) >= threshold
            a, b = a[near], b[near]
            root = roots(len(ids), a, b, root)
            new = (cell[a] == cell[b]).argmax(1) == meets_in[a]
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
        found = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array(ids[root[found]]), pa.array(links[found])], ["a", "b", "links"])

    kind = distinct.schema["v"].dataType.simpleString()
    placed = distinct.mapInArrow(cells, f"v {kind}, first long, copies long, keys array<long>")
    dealt = dealt_in_parts(placed.withColumn("key", F.explode("keys")).drop("keys"), "key", "first", 2048)
    found = staged(dealt.select("key", "part", "slice", "across", "v", "first", "copies")
                   .mapInArrow(compare, "a long, b long, links long"), "found")
    classes = (distinct.join(connected(found), F.col("first") == F.col("node"), "left")
               .join(found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links")),
                     F.col("first") == F.col("linked"), "left")
               .select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    return (rows.join(classes, "v", "left")
            .select(F.col("id").alias(vec_id),
                    F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(True))))
