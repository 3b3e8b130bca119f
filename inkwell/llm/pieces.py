"""SentencePiece encoding by a relational lattice, and decoding.

The corpus's distinct words are looked up once: their substrings are joined to the table of
pieces, and a higher-order aggregate folds each word's lattice into its pieces. Long words, such as
a paragraph without blanks, are read piece by piece instead, in time nearly in proportion to their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from inkwell.llm.words import utf8

MARK = "▁"
SIGNS = r"\r!-@\[-`{-~\u00a0-\u00bf\u2000-\u206f"
UNITS = f"[\\n\\t]|{MARK}+[^{MARK}\\n\\t]*|[^{MARK}\\n\\t]+"
UNITS_WITHOUT_SIGNS = f"[\\n\\t]|{MARK}*[{SIGNS}]+|{MARK}*[^{MARK}\\n\\t{SIGNS}]+|{MARK}+"
LONGEST_IN_BITS = 62
GROUP_BYTES = 24 << 20
LATTICE_TASKS_A_GROUP = 10
WORDS_AT_ONCE = 100_000


def read_pieces(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """A model's table ``piece, id, score``, and what coding needs beside it: whether pieces are
    ``merged`` (byte-pair models) or scored (unigram models), the ids of single bytes, the id for
    unknown characters, the bytes of each id, and the pattern of ``units`` that texts are cut into. Where no
    piece joins digits or signs to letters, words are cut between them too."""
    from sentencepiece import sentencepiece_model_pb2 as format
    model = format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normal = format.ModelProto.SentencePiece
    rows = [(p.piece, k, p.score) for k, p in enumerate(model.pieces) if p.type in (normal.NORMAL, normal.USER_DEFINED)]
    single = {int(p.piece[1:-1], 16): k for k, p in enumerate(model.pieces) if p.type == normal.BYTE}
    spelled = [bytes([int(p.piece[1:-1], 16)]) if p.type == normal.BYTE else
               p.piece.encode() if p.type in (normal.NORMAL, normal.USER_DEFINED) else b"" for p in model.pieces]
    mixed = re.compile(f"[{SIGNS}][^{SIGNS}{MARK}]|[^{SIGNS}{MARK}][{SIGNS}]")
    return (spark.createDataFrame(rows, "piece string, id int, score double"),
            {"units": UNITS if any(mixed.search(piece) for piece, _, _ in rows) else UNITS_WITHOUT_SIGNS,
             "merged": model.trainer_spec.model_type == format.TrainerSpec.BPE, "unknown": model.trainer_spec.unk_id,
             "bytes": [single[b] for b in range(256)] if single else None, "spelled": spelled})


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merge(ends: Column, edge: Column) -> Column:
    """``ends`` after joining two pieces into ``edge``. ``ends`` has for each character the end of the
    piece that starts there, or 0."""
    middle = F.get(ends, edge["start"])
    return F.transform(ends, lambda end, k: F.when(k == edge["start"], edge["end"]).when(k == middle, 0).otherwise(end))


def _can_merge(ends: Column, edge: Column) -> Column:
    """Whether exactly two pieces now lie side by side where ``edge`` does."""
    middle = F.get(ends, edge["start"])
    return (middle > 0) & (middle < edge["end"]) & (F.get(ends, middle) == edge["end"])


def merged_ends(edges: Column, length: Column) -> Column:
    """Byte-pair merges: the best-scored pair of neighbours is joined, the leftmost first. As pieces of
    blanks all have one score, each step looks for the best pair anew."""
    single = F.sequence(F.lit(1), length)

    def best(ends: Column, _: Column) -> Column:
        first = F.get(F.filter(edges, lambda e: _can_merge(ends, e)), F.lit(0))
        return _once(first, lambda e: F.when(e.isNull(), ends).otherwise(_merge(ends, e)))
    return F.aggregate(single, single, best)


def merged_bits(edges: Column, length: Column) -> Column:
    """The merges of :func:`merged_ends` on a number whose bits are the places where pieces meet, for words
    of at most ``LONGEST_IN_BITS`` characters without runs of blanks. There, a merge makes only worse-scored
    pairs possible, so one pass over the edges in order of score is enough."""
    return F.aggregate(edges, F.bitwise_not(_shifted(-1, length + 1)), lambda bits, e: F.when(
        (F.bit_count(bits.bitwiseAND(e["inner"])) == 1) & (bits.bitwiseAND(e["outer"]) == e["outer"]),
        bits.bitwiseAND(F.bitwise_not(e["inner"]))).otherwise(bits))


def _shifted(value: int, places: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), places)


def viterbi_ends(edges: Column, length: Column) -> Column:
    """The path of edges with the highest total score. ``edges`` are sorted by end; the fold keeps, for
    each place in the word, the best score that reaches it and where its last edge starts."""
    start = F.transform(F.sequence(F.lit(0), length), lambda k: F.struct(
        F.when(k == 0, 0.0).otherwise(float("-inf")).alias("score"), F.lit(-1).alias("back")))

    def relax(best: Column, e: Column) -> Column:
        score = F.get(best, e["start"])["score"] + e["score"]
        return F.when(score > F.get(best, e["end"])["score"], F.transform(best, lambda b, k: F.when(
            k == e["end"], F.struct(score.alias("score"), e["start"].alias("back"))).otherwise(b))).otherwise(best)
    state = F.struct(length.alias("at"), F.transform(F.sequence(F.lit(1), length), lambda _: F.lit(0)).alias("ends"))

    def path(best: Column) -> Column:
        def back(now: Column, _: Column) -> Column:
            before = F.get(best, now["at"])["back"]
            return F.when(now["at"] <= 0, now).otherwise(F.struct(before.alias("at"), F.transform(
                now["ends"], lambda end, k: F.when(k == before, now["at"]).otherwise(end)).alias("ends")))
        return F.aggregate(F.sequence(F.lit(1), length), state, back, lambda s: s["ends"])
    return _once(F.aggregate(edges, start, relax), path)


def merged_parts(word: str, scores: dict[str, float]) -> list[str]:
    """The parts that byte-pair merges leave of ``word``, with the possible merges in a heap."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size))

    def pair(start: int) -> list[tuple]:
        middle = ends[start]
        score = scores.get(word[start:ends[middle]]) if middle < size else None
        return [] if score is None else [(-score, start, middle, ends[middle])]
    heap = [p for start in range(size) for p in pair(start)]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], before[end] = end, 0, start
            for k in (before[start], start):
                for found in pair(k) if k >= 0 else []:
                    heappush(heap, found)
    return [word[start:end] for start, end in enumerate(ends) if end]


def scored_parts(word: str, scores: dict[str, float], longest: int, unknown: float) -> list[str]:
    """The parts of ``word`` with the highest total score; a character without a piece scores ``unknown``."""
    best, back = [0.0], [0]
    for end in range(1, len(word) + 1):
        top, start = float("-inf"), end - 1
        for k in range(max(0, end - longest), end):
            score = scores.get(word[k:end], unknown if k == end - 1 else None)
            if score is not None and best[k] + score > top:
                top, start = best[k] + score, k
        best.append(top)
        back.append(start)
    parts, end = [], len(word)
    while end:
        parts.append(word[back[end]:end])
        end = back[end]
    return parts[::-1]


def long_word_coder(pieces: DataFrame, model: dict):
    """A function from a word to its ids, for words whose lattices would be too large to fold."""
    rows = pieces.select("piece", "id", "score").collect()
    numbers, scores = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    longest, unknown = max(map(len, numbers), default=1), min(scores.values(), default=0.0) - 10.0
    merged, single, none = model["merged"], model["bytes"], model["unknown"]

    def ids(word: str) -> list[int]:
        out = []
        for part in merged_parts(word, scores) if merged else scored_parts(word, scores, longest, unknown):
            if part in numbers:
                out.append(numbers[part])
            else:
                out += [single[b] for b in part.encode()] if single else [none]
        return out
    return ids


def encoded_words(words: DataFrame, pieces: DataFrame, model: dict) -> DataFrame:
    """``word, ids`` for each distinct ``word``, from its lattice or, where that would be too large, piece by piece."""
    ids = long_word_coder(pieces, model)

    def run(batches):
        for batch in batches:
            found = [ids(word) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(found, pa.list_(pa.int32()))], ["word", "ids"])
    length = F.length("word")
    return folded_words(words.filter(length <= LONGEST_IN_BITS), pieces, model).union(
        words.filter(length > LONGEST_IN_BITS).select("word").mapInArrow(run, "word string, ids array<int>"))


def folded_words(words: DataFrame, pieces: DataFrame, model: dict, dealt_by: tuple[str, ...] = (),
                 carried: str | None = None) -> DataFrame:
    """``word, ids`` for each distinct ``word`` of at most ``LONGEST_IN_BITS`` characters, with the column ``carried``.
    Edges stay in their task if ``words`` are partitioned by the columns ``dealt_by``, which depend on the word.

    Substrings up to the longest piece's length are joined to the pieces, whose number the model file
    bounds. A single character without a piece stays as an edge with no id; it becomes the ids of
    its UTF-8 bytes, or the id for unknown characters."""
    bounds = pieces.agg(F.max(F.length("piece")), F.min("score")).first()
    longest, lowest = bounds[0] or 1, bounds[1] or 0.0
    length = F.length("word")
    spans = (words.withColumn("start", F.explode(F.sequence(F.lit(0), length - 1)))
             .withColumn("end", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, length))))
             .withColumn("part", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))))
    edges = (spans.join(F.broadcast(pieces), F.col("part") == F.col("piece"), "left")
             .filter("id is not null or end = start + 1")
             .withColumn("score", F.coalesce("score", F.lit(lowest - 10.0))))
    if model["merged"]:
        edges = (edges.withColumn("outer", _shifted(1, F.col("start")).bitwiseOR(_shifted(1, F.col("end"))))
                 .withColumn("inner", _shifted(-1, F.col("start") + 1).bitwiseAND(F.bitwise_not(_shifted(-1, F.col("end"))))))
        fields = [(-F.col("score")).alias("rank"), "start", "end", "id", "outer", "inner"]
    else:
        fields = ["end", "start", "score", "id"]
    # One edge of each word, that of its first character alone, takes the carried column along.
    extra = [F.first(F.when(F.col("end") == 1, F.col(carried)), ignorenulls=True).alias(carried)] if carried else []
    lattice = edges.groupBy(*dealt_by, "word").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("edges"), *extra)

    def on_path(ends: Column) -> Column:
        return _once(ends, lambda ends: F.filter("edges", lambda e: F.get(ends, e["start"]) == e["end"]))
    if model["merged"]:
        longer = F.filter("edges", lambda e: e["end"] > e["start"] + 1)
        chosen = F.when(~F.col("word").contains(MARK * 2), _once(
            merged_bits(F.col("edges"), length), lambda bits: F.filter(
                "edges", lambda e: bits.bitwiseAND(e["outer"].bitwiseOR(e["inner"])) == e["outer"]))
        ).otherwise(on_path(_once(longer, lambda edges: merged_ends(edges, length))))
    else:
        chosen = on_path(viterbi_ends(F.col("edges"), length))
    by_place = F.array_sort(F.transform(chosen, lambda e: F.struct(e["start"].alias("start"), e["id"].alias("id"))))
    ids = F.transform(by_place, lambda e: F.when(e["id"].isNotNull(), F.array(e["id"])).otherwise(
        _spelled(F.substring(F.col("word"), e["start"] + 1, F.lit(1)), model)))
    return lattice.select("word", F.flatten(ids).alias("ids"), *([carried] if carried else []))


def _spelled(character: Column, model: dict) -> Column:
    if model["bytes"] is None:
        return F.array(F.lit(model["unknown"]))
    digits = F.hex(F.encode(character, "UTF-8"))
    table = F.array(*map(F.lit, model["bytes"]))
    return F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(2)),
                       lambda k: F.get(table, F.conv(F.substring(digits, k, F.lit(2)), 16, 10).cast("int")))


def in_groups(docs: DataFrame, doc_id: str, text: str, size: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with ``group``, a number that documents of about ``size`` bytes share, and the number of groups.

    Neighbouring ids share a group, as they mostly lie in one file: a task that reads them then sees most of their
    words once. Where a range of ids holds too much, or ids aren't numbers, documents are dealt by a hash.
    """
    place = F.expr(f"try_cast(`{doc_id}` as double)")
    low, high, total = docs.agg(F.min(place), F.max(place), F.sum(F.octet_length(text))).first()
    groups = max(1, ceil((total or 0) / size))
    width = ((high or 0.0) - (low or 0.0) + 1) / groups
    ranged = docs.withColumn("range", F.coalesce(F.floor((place - (low or 0.0)) / width), F.lit(-1)))
    large = (ranged.groupBy(F.col("range").alias("large range")).agg(F.ceil(F.sum(F.octet_length(text)) / size).alias("parts"))
             .filter("parts > 1"))
    part = F.pmod(F.xxhash64(doc_id, text), F.coalesce("parts", F.lit(1)))
    return (ranged.join(F.broadcast(large), F.col("range") == F.col("large range"), "left")
            .withColumn("group", F.xxhash64("range", part)).drop("range", "large range", "parts"), groups)


def encode_pieces(docs: DataFrame, pieces: DataFrame, model: dict, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id, ids``: the pieces of every text, as the model's own library gives them.

    Blanks become marks and one mark is put before the text. Texts are cut where no piece can span: before
    runs of marks, around line feeds and tabs and, if the vocabulary allows it, around signs. Each distinct word is
    encoded once and sent to the groups of documents that hold it; see :func:`in_groups`. There a task
    joins the ids of the words to those of whole documents, whose texts travel compressed. Lattices take far more room
    than their words, so their tasks are sized by the amount of text. A null text has null ``ids``, an empty one
    has none. Only models that leave characters as they are and add the first mark are meant.
    """
    docs, groups = in_groups(docs.select(F.col(doc_id), F.col(text).alias("text")), doc_id, "text")
    units, long_word = re.compile(model["units"]), long_word_coder(pieces, model)
    kind = docs.schema[doc_id].dataType.simpleString()
    lots = groups * LATTICE_TASKS_A_GROUP

    def short(word: str) -> bool:
        return len(word) <= LONGEST_IN_BITS and word not in "\n\t"

    def words_of(batches):
        """The distinct words of each group in a batch, dealt to lots by a checksum and joined by line feeds."""
        for batch in batches:
            found: dict[int, set] = {}
            for group, one in zip(batch.column("group").to_pylist(), batch.column("text").to_pylist()):
                if one:
                    found.setdefault(group, set()).update(units.findall(MARK + one.replace(" ", MARK)))
            for group, words in found.items():
                dealt: list[list[str]] = [[] for _ in range(lots)]
                for word in filter(short, words):
                    dealt[crc32(word.encode()) % lots].append(word)
                some = [(lot, "\n".join(own)) for lot, own in enumerate(dealt) if own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lot for lot, _ in some], pa.int32()), pa.array([group] * len(some), pa.int64()),
                     pa.array([own for _, own in some], pa.string())], ["lot", "group", "words"])

    def packed(batches):
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [None if one is None else press.compress(one) for one in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), batch.column("group"), pa.array(texts, pa.binary())],
                                             [doc_id, "group", "packed"])

    def bundled(batches):
        """Words and their ids in one row for each group, as many at once as memory allows."""
        for table in _gathered(batches, WORDS_AT_ONCE):
            table = table.sort_by("group")
            group, ids = table.column("group").to_numpy(), table.column("ids").combine_chunks()
            sizes, flat = ids.value_lengths().to_numpy().astype("<i4"), ids.flatten().to_numpy().astype("<i4", copy=False)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            words, press = table.column("word").to_pylist(), zstandard.ZstdCompressor(level=1)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]]).tolist()
            rows = [(group[a], "\n".join(words[a:b]).encode(), sizes[a:b].tobytes(), flat[ends[a]:ends[b]].tobytes())
                    for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), *[pa.array([press.compress(r[k]) for r in rows], pa.binary()) for k in (1, 2, 3)]],
                ["group", "words", "sizes", "ids"])

    def assemble(left: pa.Table, right: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        known = {w: np.array(long_word(w), "<i4").tobytes() for w in "\n\t"}
        for words, sizes, ids in zip(*(map(unpack, right.column(c).to_pylist()) for c in ("words", "sizes", "ids"))):
            ends = np.concatenate([[0], 4 * np.cumsum(np.frombuffer(sizes, "<i4"))]).tolist()
            known.update(zip(words.decode().split("\n"), map(ids.__getitem__, map(slice, ends, ends[1:]))))
        found = []
        for one in left.column("packed").to_pylist():
            text = unpack(one).decode() if one is not None else ""
            words = units.findall(MARK + text.replace(" ", MARK)) if text else []
            found.append(b"".join([known[w] if len(w) <= LONGEST_IN_BITS else np.array(long_word(w), "<i4").tobytes()
                                   for w in words]))
        known.clear()
        ends = np.cumsum([0] + [len(one) // 4 for one in found]).astype(np.int32)
        flat = b"".join(found)
        found.clear()
        nulls = np.append(left.column("packed").is_null().to_numpy(), False)
        return pa.table([left.column(doc_id), pa.ListArray.from_arrays(
            pa.array(ends, pa.int32(), mask=nulls), np.frombuffer(flat, "<i4"))], [doc_id, "ids"])

    words = (docs.select("text", "group").mapInArrow(words_of, "lot int, group long, words string").repartition(lots, "lot")
             .select("lot", "group", F.explode(F.split("words", "\n")).alias("word"))
             .groupBy("lot", "word").agg(F.collect_set("group").alias("groups")))
    known = (folded_words(words, pieces, model, ("lot",), "groups").select(F.explode("groups").alias("group"), "word", "ids")
             .mapInArrow(bundled, "group long, words binary, sizes binary, ids binary"))
    texts = docs.mapInArrow(packed, f"`{doc_id}` {kind}, group long, packed binary")
    return (texts.repartition(2 * groups, "group").groupBy("group").cogroup(known.repartition(2 * groups, "group").groupBy("group"))
            .applyInArrow(assemble, f"`{doc_id}` {kind}, ids array<int>"))


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def decode_pieces(encoded: DataFrame, model: dict, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with ``text``, the text that its ``ids`` stand for; null for null."""
    spelled = F.split(F.lit(" ".join(s.hex().upper() for s in model["spelled"])), " ")
    joined = F.unhex(F.array_join(F.transform(ids, lambda k: F.get(spelled, k)), "")).cast("string")
    return encoded.withColumn(text, F.regexp_replace(F.replace(joined, F.lit(MARK), F.lit(" ")), "^ ", ""))
