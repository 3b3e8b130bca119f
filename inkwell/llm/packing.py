"""Tokenizing documents and packing them into training sequences of a fixed length."""

from __future__ import annotations

import base64
import zlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from inkwell.llm.staging import staged
from inkwell.llm.words import slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of byte-level BPE: a token in base 64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenized_pieces(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text",
                     length: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids_crc32`` and, if
    asked for, ``ids``.

    A document is the ids of its text and then ``end_id``; a null text counts as empty. One
    longer than ``length`` is cut so that its first piece takes the rest and the others are
    full. ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """
    fields = "piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    coder = []

    def run(batches):
        import tiktoken
        if not coder:
            coder.append(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))
        for batch in batches:
            for part in slices(batch, text):
                row, rest = [], []
                for k, one in enumerate(part.column(text).to_pylist()):
                    ids = np.array(coder[0].encode_ordinary(one or "") + [end_id], "<u4")
                    start, end = 0, len(ids) % length or length
                    while start < len(ids):
                        cut = ids[start:end]
                        row.append(k)
                        rest.append((start, len(cut), zlib.crc32(cut.tobytes()), cut))
                        start, end = end, end + length
                yield _pieces(part.column(doc_id), doc_id, row, rest, with_ids)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, {fields}")


def _pieces(ids: pa.Array, name: str, row: list[int], pieces: list[tuple], with_ids: bool) -> pa.RecordBatch:
    row = np.array(row, np.int64)
    new = np.ones(len(row), bool)
    new[1:] = row[1:] != row[:-1]
    piece = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
    start, length, crc, cut = zip(*pieces)
    columns = [ids.take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start, pa.int64()),
               pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
    names = [name, "piece", "start", "length", "ids_crc32"]
    if with_ids:
        ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(ends, np.concatenate(cut).astype(np.int32)))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names)


def best_two_fit(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Fillings for bins of ``size`` that use up ``counts``, items by length, each filling with
    the number of bins that take it.

    A bin is filled greedily with the longest item that fits, again and again. Then its
    smallest item gives way to the two items left over that fill the larger gap best, if they
    fill it better than it did. All bins that the remaining items allow are filled alike at
    once, so the work depends on the number of lengths, not of items.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    fillings = []
    top = size
    while True:
        while top and not left[top]:
            top -= 1
        if not top:
            return fillings
        used = np.zeros(size + 1, np.int64)
        items, gap = [], size
        while gap:
            fits = np.flatnonzero(left[1:gap + 1] > used[1:gap + 1])
            if not len(fits):
                break
            items.append(int(fits[-1]) + 1)
            used[items[-1]] += 1
            gap -= items[-1]
        if gap and len(items) > 1:
            smallest = items[-1]
            pair = _two_for(left - used, gap + smallest, smallest)
            if pair:
                items[-1:] = pair
                used[smallest] -= 1
                for length in pair:
                    used[length] += 1
        taken = np.flatnonzero(used)
        bins = int((left[taken] // used[taken]).min())
        left -= used * bins
        fillings.append((bins, items))


def _two_for(free: np.ndarray, room: int, least: int) -> list[int] | None:
    """The two free lengths with the largest sum over ``least`` and at most ``room``."""
    lengths = np.flatnonzero(free[:room] > 0)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return None
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    own = (at >= 0) & (lengths[at] == lengths) & (free[lengths] < 2)
    at = at - own
    total = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(total.argmax())
    return sorted([int(lengths[best]), int(lengths[at[best]])], reverse=True) if total[best] > least else None


def packed(pieces: DataFrame, doc_id: str = "doc_id", size: int = 1024, lane_tokens: int = 1 << 21) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``size`` tokens.

    Only the number of pieces of each length, ``size`` numbers at most, reaches Spark's driver,
    where :func:`best_two_fit` plans the sequences. Each piece then takes the slot in the plan
    that its rank among the pieces of its length gives it. Ranks are counted in lanes of about ``lane_tokens`` tokens
    of one length, so a frequent length is spread over as many tasks as it needs. Lengths are 1 to ``size``.
    """
    spark = pieces.sparkSession
    counts = dict(map(tuple, pieces.groupBy("length").count().collect()))
    lanes = [max(4, ceil(length * counts.get(length, 0) / lane_tokens)) for length in range(1, size + 1)]
    of_length = F.get(F.array(*map(F.lit, lanes)), F.col("length").cast("int") - 1)
    rows = pieces.withColumn("lane", F.pmod(F.xxhash64(doc_id, "piece"), of_length))
    earlier = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("length", "lane").count().select(
        "length", "lane", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    slots, sequence, given = [], 0, dict.fromkeys(counts, 0)
    for bins, items in best_two_fit(counts, size):
        for k, length in enumerate(items):
            slots.append((length, given[length], given[length] + bins, sequence, sum(items[:k])))
            given[length] += bins
        sequence += bins

    slots = spark.createDataFrame(slots, "length long, low long, high long, sequence long, offset long")
    in_lane = Window.partitionBy("length", "lane").orderBy(doc_id, "piece")
    return (rows.withColumn("rank", F.row_number().over(in_lane) - 1)
            .join(before, ["length", "lane"])
            .withColumn("rank", F.col("rank") + F.col("before"))
            .join(F.broadcast(slots.withColumnRenamed("length", "slot length")),
                  (F.col("length") == F.col("slot length")) & (F.col("rank") >= F.col("low"))
                  & (F.col("rank") < F.col("high")))
            .withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("low"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text",
                   size: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """The pieces of all ``docs`` with their ids and places in as few sequences of ``size``
    tokens as best-two-fit finds. Rows of a table without documents: none. Rows that share an
    id are packed each; a null id is carried along."""
    return packed(staged(tokenized_pieces(docs, ranks, doc_id, text, size, end_id, with_ids), "pieces"),
                  doc_id, size)
