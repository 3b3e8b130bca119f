"""Near-duplicate texts by SimHash fingerprints and tables of pivot distances."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from inkwell.llm.components import connected
from inkwell.llm.neighbours import dealt_in_parts, pairs_within, roots, whole_parts
from inkwell.llm.staging import staged
from inkwell.llm.words import add_columns, utf8

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text: a bit is set if over half of the shingle hashes have it."""
    found = text.translate(LOWER).split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends)]
    size = min(shingle_words, len(found))
    hashes = np.fromiter((xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, ends[size - 1:])),
                         np.uint64, len(found) - size + 1)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint``, a long that holds the 64 bits. A-Z count as a-z. Shingles
    are runs of ``shingle_words`` words, repeats included; a shorter text is one shingle, and a
    null or blank text has fingerprint 0."""
    return add_columns(docs, text, "fingerprint long", lambda part: [
        np.array([simhash(t, shingle_words) for t in utf8(part.column(text))], np.uint64).view(np.int64)])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id that links of at
    most ``max_distance`` differing bits reach, for every row of ``docs``.

    Equal fingerprints are linked through their smallest id, so a text copied any number of
    times is compared once. The 64 bits are cut into ``max_distance + 2`` blocks: two linked
    fingerprints agree in two blocks at least, and meet under the key of those two. There, each
    fingerprint's Hamming distances to 16 fixed pivots form its row in a distance table. By the
    triangle inequality a pair whose rows differ by more than ``max_distance`` in any column
    can't be linked; only the other pairs have their bits compared. No link is lost.

    Rows with a null id get a result but link nothing. An empty table gives an empty result.
    """
    prints = staged(with_fingerprints(docs.select(doc_id, text), text, shingle_words)
                    .select(doc_id, "fingerprint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(doc_id).cast("long").alias("first"))
    links = _links(distinct.filter("first is not null"), max_distance)
    classes = (distinct.join(connected(links), F.col("first") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return (prints.join(classes, "fingerprint", "left")
            .select(doc_id, "fingerprint",
                    F.when(F.col(doc_id).isNotNull(), F.col("component_id")).alias("component_id")))


def _links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links between distinct fingerprints, enough of them to connect each component."""
    blocks = max_distance + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << bit for k in pair for bit in range(edges[k], edges[k + 1]))
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
                     for k, m in enumerate(signed)])
    rows = dealt_in_parts(distinct.withColumn("key", F.explode(keys)), "key", "fingerprint")

    def compare(batches):
        for table, part in whole_parts(batches, "key"):
            bits = table.column("fingerprint").to_numpy().view(np.uint64)
            side, across = table.column("slice").to_numpy(), table.column("across").to_numpy()
            ids = table.column("first").to_numpy()
            distance = np.stack([np.bitwise_count(bits ^ p) for p in PIVOTS]).astype(np.int8)
            root = None
            for a, b in pairs_within(part, distance[0].astype(float), max_distance):
                for column in distance[1:]:
                    near = np.abs(column[a] - column[b]) <= max_distance
                    a, b = a[near], b[near]
                near = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
                near &= ~across[a] | (side[a] != side[b])
                root = roots(len(ids), a[near], b[near], root)
            if root is not None:
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])],
                                                 ["a", "b"])

    return (rows.select("key", "part", "slice", "across", "fingerprint", "first")
            .mapInArrow(compare, "a long, b long").distinct())
