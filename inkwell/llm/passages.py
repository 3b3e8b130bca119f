"""Removal of passages that other documents hold already."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from inkwell.llm.staging import staged
from inkwell.llm.words import add_columns, combine, slices, utf8, window_hashes, within, word_hashes


class Runs:
    """The windows of ``length`` words of some texts, gathered in runs.

    Each window is named by the smallest hash among its shorter windows of half the length. A
    run is a sequence of neighbouring windows with the same name; the sum of its windows' hashes,
    each mixed with the window's place in the run, stands for all words that it covers.
    """

    def __init__(self, texts: list[bytes | None], length: int):
        hashes, self.starts = word_hashes(texts)
        half = (length + 1) // 2
        self.windows = window_hashes(hashes, length)
        self.at = np.flatnonzero(within(self.starts, length))
        short = window_hashes(hashes, half)
        steps, now = 1, short
        span = length - half + 1
        while steps * 2 <= span:
            now = np.minimum(now[:-steps], now[steps:])
            steps *= 2
        if steps < span:
            now = np.minimum(now[:len(short) - span + 1], now[span - steps:])
        name = now[self.at]
        self.text = np.searchsorted(self.starts, self.at, side="right") - 1
        new = np.ones(len(self.at), bool)
        new[1:] = (name[1:] != name[:-1]) | (self.text[1:] != self.text[:-1])
        self.first = np.flatnonzero(new)
        self.run = np.cumsum(new) - 1
        self.name = name[self.first]
        hashed = self.windows[self.at]
        place = np.arange(len(hashed)) - self.first[self.run]
        self.whole = np.add.reduceat(combine(hashed, place.astype(np.uint64)), self.first)
        self.hashed = hashed


def _rows(docs: DataFrame, text: str, fields: str, make) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                yield make(part)
    return docs.mapInArrow(run, fields)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_windows(docs: DataFrame, doc_id: str, text: str, length: int) -> DataFrame:
    """Per document its ``repeats``: hashes of its runs and single windows whose words also
    start in a document with a smaller id.

    Level one looks at windows of half the length: a run whose name occurs in one document
    alone can't repeat and is dropped. Of the runs that share a name, equal ones are settled by
    the smallest id among them. Only where runs with one name differ, at the edges of copied
    passages, does level two extend them to windows of the whole length, once for each
    different run and not for each copy.
    """
    def runs_of(part):
        r = Runs(utf8(part.column(text)), length)
        return pa.RecordBatch.from_arrays(
            [_signed(r.name), _signed(r.whole), part.column(doc_id).take(pa.array(r.text[r.first]))],
            ["name", "whole", "doc"])

    docs = docs.select(F.col(doc_id).cast("long").alias(doc_id), text).filter(F.col(doc_id).isNotNull())
    runs = staged(_rows(docs, text, "name long, whole long, doc long", runs_of).distinct(), "runs")
    kinds = staged(runs.groupBy("name", "whole").agg(F.min("doc").alias("first"), F.max("doc").alias("last")),
                   "kinds")
    copied = (runs.join(kinds.filter("first < last").select("name", "whole", "first"), ["name", "whole"])
              .filter("doc > first").select("doc", F.col("whole").alias("hash")))

    mixed = kinds.groupBy("name").count().filter("count > 1").select("name")
    asked = (kinds.join(mixed, "name").groupBy(F.col("first").alias(doc_id))
             .agg(F.collect_set("name").alias("names")))

    def windows_of(part):
        r = Runs(utf8(part.column(text)), length)
        names = part.column("names")
        owner = np.repeat(np.arange(part.num_rows), names.value_lengths().to_numpy())
        wanted = combine(names.flatten().to_numpy().view(np.uint64), owner.astype(np.uint64))
        taken = np.isin(combine(r.name, r.text[r.first].astype(np.uint64)), wanted)
        of = np.flatnonzero(taken[r.run]) if len(r.run) else r.run
        return pa.RecordBatch.from_arrays(
            [_signed(r.hashed[of]), part.column(doc_id).take(pa.array(r.text[of]))], ["hash", "doc"])

    windows = staged(_rows(docs.join(asked, doc_id), text, "hash long, doc long", windows_of), "windows")
    least = (windows.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .filter("first < last").select("hash", "first"))
    single = windows.join(least, "hash").filter("doc > first").select("doc", "hash")
    return (copied.union(single).groupBy(F.col("doc").alias(doc_id))
            .agg(F.collect_set("hash").alias("repeats")))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the longs ``n_words`` (before) and
    ``n_removed``.

    A word goes if it lies in a window of ``length`` words (two at least) whose sequence also
    starts in a document with a smaller id. Windows are judged on the given texts, so the order
    of removal has no influence. A text that loses words keeps the others joined by one space;
    any other text stays as it is. A null text has no words and stays null. Rows with a null id
    are kept whole, and rows that share an id are never compared with each other. Columns named
    ``n_words`` or ``n_removed`` are replaced.
    """
    repeats = repeated_windows(docs, doc_id, text, length)
    held = "repeats of passages"
    rows = docs.join(repeats.select(F.col(doc_id).alias("id of repeats"), F.col("repeats").alias(held)),
                     F.col(doc_id) == F.col("id of repeats"), "left").drop("id of repeats")

    def cut(part):
        texts, known = utf8(part.column(text)), part.column(held)
        r = Runs(texts, length)
        of = np.repeat(np.arange(len(texts)), pc.fill_null(known.value_lengths(), 0).to_numpy(zero_copy_only=False))
        marked = combine(known.flatten().to_numpy(zero_copy_only=False).view(np.uint64), of.astype(np.uint64))
        gone = np.isin(combine(r.hashed, r.text.astype(np.uint64)), marked)
        gone |= np.isin(combine(r.whole, r.text[r.first].astype(np.uint64)), marked)[r.run]
        edge = np.zeros(int(r.starts[-1]) + 1, np.int64)
        edge[r.at[gone]] += 1
        edge[r.at[gone] + length] -= 1
        stays = np.cumsum(edge[:-1]) == 0
        kept, n_removed = list(texts), np.zeros(len(texts), np.int64)
        for k in np.unique(r.text[gone]):
            own = stays[r.starts[k]:r.starts[k + 1]]
            n_removed[k] = len(own) - own.sum()
            kept[k] = b" ".join(compress(texts[k].split(), own))
        return [pa.array(kept, pa.binary()).cast(pa.string()), np.diff(r.starts), n_removed]

    made = add_columns(rows.withColumnRenamed(text, "given text"), "given text",
                       f"`{text}` string, n_words long, n_removed long",
                       lambda part: cut(part.rename_columns(
                           [text if n == "given text" else n for n in part.schema.names])))
    return made.select(*[c for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
