"""How filters interact: what each step of every order of filters removes, keeps and loses."""

from __future__ import annotations

from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from inkwell.llm.words import add_columns, utf8

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = b"#$%&*|"
FIELD_BYTES = 8
OUTCOMES = ["removed", "redundant", "good_lost", "toxic_lost"]


def failed_filters(text: bytes) -> int:
    """The filters that one text fails by itself, as bits: A (1) under 50 words, B (2) under 65 % distinct words,
    C (4) over 5 % capital letters A-Z among its code points, D (8) any of ``#$%&*|``."""
    words = text.split()
    code_points = len(text) if text.isascii() else len(text.decode())
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 50) + 2 * (100 * len(set(words)) < 65 * len(words))
            + 4 * (100 * capitals > 5 * code_points) + 8 * (len(text) != len(text.translate(None, SIGNS))))


def with_failed_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``mask``, the filters that each row fails as bits in the order of ``FILTERS``, without ``text``.

    The last one, E, fails for a text that also stands under a smaller id anywhere in the table. Each text's smallest
    id is found by its SHA-256 and joined back on digest and id together, so that copies, however many, are spread
    over tasks by their ids. A row with a null id is no copy, and none is a copy of it. A null text counts as empty.
    """
    def judge(part):
        texts = [t or b"" for t in utf8(part.column(text))]
        return [[failed_filters(t) for t in texts], [sha256(t).digest() for t in texts]]

    judged = add_columns(docs, text, "mask int, digest binary", judge, with_text=False)
    firsts = (judged.filter(F.col(doc_id).isNotNull()).groupBy(F.col("digest").alias("its digest"))
              .agg(F.min(doc_id).alias("first id")))
    copy = F.col("first id").isNull() & F.col(doc_id).isNotNull()
    return (judged.join(firsts, (F.col("digest") == F.col("its digest")) & (F.col(doc_id) == F.col("first id")), "left")
            .withColumn("mask", F.col("mask") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0))
            .drop("digest", "its digest", "first id"))


def orders() -> list[str]:
    return ["".join(order) for order in permutations(FILTERS)]


def packed_outcomes() -> list[tuple[int, int]]:
    """For every mask, which of the 600 steps (120 orders of five) remove a document that fails these filters,
    and at which it fails a filter after its removal: two wide integers with a field of 64 bits for each step."""
    fields = []
    for mask in range(1 << len(FILTERS)):
        removed = redundant = 0
        for k, order in enumerate(orders()):
            failing = [step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
            for rank, step in enumerate(failing):
                one = 1 << 8 * FIELD_BYTES * (k * len(FILTERS) + step)
                if rank:
                    redundant += one
                else:
                    removed += one
        fields.append((removed, redundant))
    return fields


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of wide integers, by order and step."""
    size = len(orders()) * len(FILTERS)
    return np.frombuffer(total.to_bytes(size * FIELD_BYTES, "little"), "<i8").reshape(-1, len(FILTERS))


def filter_interactions(judged: DataFrame, part: str, mask: str = "mask", good: str | Column = "good",
                        toxic: str | Column = "toxic") -> DataFrame:
    """For each value of ``part``, each order of the five filters and each of its steps, the number of documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing
    no other filter), ``good_lost`` and ``toxic_lost`` (removed by it and marked so), and ``shapley`` (removed by its filter, summed over
    all orders).

    Documents are first counted by part, mask and marks, at most 128 rows for each part, so a part may hold any share of them.
    Every mask stands for wide integers with one field for each of the 600 steps. Their multiples are added up per part and
    taken apart again; a field holds any count below 2^63, so none runs into the next. A null part is the empty one,
    a null mark is none, and an empty table gives an empty result.
    """
    marks = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("boolean"), F.lit(False)) for c in (good, toxic)]
    cells = (judged.groupBy(F.coalesce(part, F.lit("")).alias("part"), F.col(mask).alias("mask"),
                            marks[0].alias("good"), marks[1].alias("toxic")).count()
             .groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "count")).alias("cells")))
    names = orders()
    own = np.array([[FILTERS.index(name) for name in order] for order in names])
    fields: list[tuple[int, int]] = []

    def table(value: str, cells: list[dict]) -> pa.RecordBatch:
        sums = dict.fromkeys(OUTCOMES, 0)
        for cell in cells:
            removed, redundant = (cell["count"] * packed for packed in fields[cell["mask"]])
            sums["removed"] += removed
            sums["redundant"] += redundant
            sums["good_lost"] += removed if cell["good"] else 0
            sums["toxic_lost"] += removed if cell["toxic"] else 0
        counts = {name: unpacked(total) for name, total in sums.items()}
        removed = counts["removed"]
        unique, shapley = np.zeros(len(FILTERS), np.int64), np.zeros(len(FILTERS), np.int64)
        unique[own[:, -1]] = removed[:, -1]
        np.add.at(shapley, own, removed)
        kept = sum(cell["count"] for cell in cells) - removed.cumsum(1)
        columns = [kept, removed, counts["redundant"], unique[own], counts["good_lost"], counts["toxic_lost"], shapley[own]]
        return pa.RecordBatch.from_arrays(
            [pa.array([value] * own.size), pa.array(np.repeat(names, len(FILTERS)).tolist()),
             pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(names))), *(pa.array(c.ravel()) for c in columns)],
            ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])

    def run(batches):
        if not fields:
            fields.extend(packed_outcomes())
        for batch in batches:
            for value, cells in zip(*(batch.column(c).to_pylist() for c in ("part", "cells"))):
                yield table(value, cells)

    return cells.mapInArrow(run, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                 "unique_fails long, good_lost long, toxic_lost long, shapley long")
