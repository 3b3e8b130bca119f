"""Packing by concatenation: all documents form one stream of tokens, cut into fixed windows."""

from __future__ import annotations

import json
import zlib
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from inkwell.llm.staging import staged
from inkwell.llm.words import slices, utf8

PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PLAIN_END = "\u0180"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, by a vocabulary that drops white space and case.

    With such a vocabulary the ids of a text are those of its words, one after another, so each word is
    looked up once. New words of plain Latin letters and signs are merged all in one call of tiktoken, whose ranks are made
    from the vocabulary: the end of a word is a blank there. That is several times as fast as the tokenizer's own
    library, which encodes all other words, and gives the same ids. At most about ``most`` words are remembered.
    """

    def __init__(self, vocabulary: str, most: int = 500_000):
        from tiktoken import Encoding
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, self.most = Tokenizer.from_str(vocabulary), most
        self.tokenizer.encode_special_tokens = True
        model = json.loads(vocabulary)["model"]
        end = model["end_of_word_suffix"]
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # Every byte is part of some character below U+0800 or of one of the few sampled above it.
        sample = [*map(chr, range(0x800)), *map(chr, range(0x800, 0xD800, 0x40)), *map(chr, range(0x10000, 0x110000, 0x1000))]
        byte = {c: b for text in sample for c, b in zip(spell(text)[0][0], text.encode())}
        ranks = {}
        for token, number in model["vocab"].items():
            whole = token.endswith(end) and token != end
            spelled = [byte.get(c) for c in (token.removesuffix(end) if whole else token)]
            # Bytes that no text holds have tokens too; they get keys that never match.
            ranks[bytes(spelled) + b" " * whole if None not in spelled else b"\xff\xff%d" % number] = number
        self.line = ranks[b"\n"]
        self.merges = Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})

    def learn(self, words: set[bytes]) -> None:
        """Look up all of ``words`` that aren't known yet."""
        if len(self) >= self.most:
            self.clear()
        plain, texts = [], []
        for word in words:
            if word not in self:
                text = word.decode()
                if text.isprintable() and (text.isascii() or max(text) < PLAIN_END and "\u0130" not in text):
                    plain.append(word)
                    texts.append(text)
                else:
                    self[word] = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if plain:
            ids = np.array(self.merges.encode_ordinary(PARTS.sub(r"\g<0> ", "\n".join(texts).lower())), "<u4")
            lines = np.flatnonzero(ids == self.line)
            blob = ids.tobytes()
            starts, ends = [0, *(4 * lines + 4).tolist()], [*(4 * lines).tolist(), len(blob)]
            self.update(zip(plain, map(blob.__getitem__, map(slice, starts, ends))))


def tokenized(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
              end_id: int = 1) -> DataFrame:
    """``doc_id, ids`` for every row, with the number of its ``task`` and the tokens ``before`` it there.

    ``vocabulary`` is what a tokenizer's JSON file holds; the tasks get it with their code. A document is the ids of its text and then
    ``end_id``; a null text counts as empty.
    """
    coder = []

    def run(batches):
        if not coder:
            coder.append(WordIds(vocabulary))
        task, before, end = TaskContext.get().partitionId(), 0, array("I", [end_id]).tobytes()
        for batch in batches:
            for part in slices(batch, text):
                words = [(one or b"").split() for one in utf8(part.column(text))]
                coder[0].learn(set().union(*words))
                found = [b"".join(map(coder[0].__getitem__, own)) + end for own in words]
                ends = np.cumsum([0] + [len(one) // 4 for one in found])
                ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(doc_id), ids, pa.array(np.full(len(found), task, np.int32)), pa.array(before + ends[:-1])],
                    [doc_id, "ids", "task", "before"])
                before += int(ends[-1])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, ids array<int>, task int, before long")


def cut_in_windows(tokens: DataFrame, doc_id: str = "doc_id", size: int = 2048, with_ids: bool = True) -> DataFrame:
    """The pieces that windows of ``size`` tokens cut from the stream of all ``tokens``.

    ``tokens`` must be stored, as :func:`tokenized` gives it. The first pass adds up the tokens of each task; running
    totals over the tasks, one number each, give every document its place in the stream. The second
    pass cuts documents where a window ends, without moving any of them between tasks.

    Each row records a document's part in a window: ``start`` (its tokens before the piece), ``length``,
    ``ids_crc32`` (the unsigned CRC-32 of the ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` (the window), ``offset`` (the place there) and, if asked for, ``ids``. Only the last window
    can be shorter than ``size``.
    """
    totals = sorted(map(tuple, tokens.groupBy("task").agg(F.sum(F.size("ids"))).collect()))
    firsts = accumulate((n for _, n in totals[:-1]), initial=0)
    places = tokens.sparkSession.createDataFrame([(task, first) for (task, _), first in zip(totals, firsts)],
                                                 "task int, first long")
    placed = tokens.join(F.broadcast(places), "task").select(doc_id, "ids", (F.col("first") + F.col("before")).alias("place"))

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            length, place = ids.value_lengths().to_numpy(), batch.column("place").to_numpy()
            first = place // size
            count = (place + length - 1) // size - first + 1
            row = np.repeat(np.arange(len(place)), count)
            window = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = np.maximum(window * size, place[row])
            end = np.minimum((window + 1) * size, (place + length)[row])
            flat = ids.flatten().to_numpy().astype("<i4", copy=False)
            shift = (np.cumsum(length) - length - place)[row]
            crc = [zlib.crc32(flat[a:b]) for a, b in zip((start + shift).tolist(), (end + shift).tolist())]
            columns = [batch.column(doc_id).take(pa.array(row)), start - place[row], end - start, pa.array(crc, pa.int64()),
                       length[row].astype(np.int64), window, start - window * size]
            names = [doc_id, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(end - start)).astype(np.int32), flat))
                names.append("ids")
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    kind = tokens.schema[doc_id].dataType.simpleString()
    fields = f"`{doc_id}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(run, fields + (", ids array<int>" if with_ids else ""))


def concatenate_and_cut(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                        size: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """The pieces of all ``docs`` in full sequences of ``size`` tokens; see :func:`cut_in_windows`.

    An empty table gives no pieces. Rows that share an id or text are packed each, a null id is carried along, and
    other columns of ``docs`` are left out.
    """
    return cut_in_windows(staged(tokenized(docs, vocabulary, doc_id, text, end_id), "tokens"), doc_id, size, with_ids)
