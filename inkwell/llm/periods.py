"""Periodic runs: stretches of a text that repeat a word or a group of words again and again.

Blocks of 4, 8, 16, ... words, each half over the last, are looked up in the windows of text behind them. All copies
of a block lie side by side in the suffix array, and a wavelet tree over it finds the next copy from any
place on. Copies that start within half a block of each other are evenly spaced, so a window holds one
progression of them. The distances from the block to its copies are the candidate periods; each is extended to
both sides as far as the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from inkwell.llm.words import slices, utf8

SMALLEST_BLOCK = 4
HIGHEST_STEP = 8


class Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        return number


class WaveletTree:
    """Order statistics of any range of an array of numbers from 0, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.bits = range(int(values.max(initial=0)).bit_length(), -1, -1)
        self.zeros = []
        for bit in self.bits:
            high = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~high)]))
            values = np.concatenate([values[~high], values[high]])

    def below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values from ``left`` to ``right`` are smaller than ``limit``."""
        limit = np.minimum(limit, (2 << self.bits[0]) - 1)
        count = np.zeros(len(left), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            low, high = zeros[left], zeros[right]
            one = (limit >> bit & 1).astype(bool)
            count += np.where(one, high - low, 0)
            left, right = (np.where(one, zeros[-1] + side - z, z) for side, z in ((left, low), (right, high)))
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones before it from ``left`` to ``right``."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            low, high = zeros[left], zeros[right]
            one = rank >= high - low
            value += one.astype(np.int64) << bit
            rank = np.where(one, rank - (high - low), rank)
            left, right = (np.where(one, zeros[-1] + side - z, z) for side, z in ((left, low), (right, high)))
        return value


class Repeats:
    """The suffix array of a sequence of words by prefix doubling, and what its rounds tell on the way.

    ``names[k]`` has a number for each place; two are equal if the same 2^k words start there. Only places whose
    words occur again are sorted once more in the next round. ``blocks`` lists, for each block length, the places at
    half its length that hold a repeated block, and the range of the suffix array with all its copies.
    """

    def __init__(self, words: np.ndarray):
        total = len(words)
        pad = np.full(1 << HIGHEST_STEP, -1, np.int64)
        self.order = np.argsort(words, kind="stable")
        name = np.concatenate([np.zeros(total, np.int64), pad])
        slots, keys = np.arange(total), words[self.order]
        self.names, self.blocks = [], []
        length = 1
        while True:
            new = np.append(True, keys[1:] != keys[:-1])
            firsts = np.flatnonzero(new)
            sizes = np.diff(np.append(firsts, len(slots)))
            first, size = np.repeat(slots[firsts], sizes), np.repeat(sizes, sizes)
            places = self.order[slots]
            name[places] = first
            if length <= 1 << HIGHEST_STEP:
                self.names.append(name.copy())
            again = size > 1
            slots, places, first, size = slots[again], places[again], first[again], size[again]
            if length >= SMALLEST_BLOCK:
                own = places % (length // 2) == 0
                self.blocks.append((length, places[own], first[own], first[own] + size[own]))
            if not len(slots):
                break
            after = places + length
            keys = first * (total + 1) + np.where(after < total, name[np.minimum(after, total)] + 1, 0)
            sort = np.argsort(keys, kind="stable")
            keys = keys[sort]
            self.order[slots] = places[sort]
            length *= 2

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, where ``a`` < ``b``."""
        return self._equal(a, b, lambda place, done, step: place + done)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words up to ``a`` equal those up to ``b``, where ``a`` < ``b``."""
        return self._equal(a, b, lambda place, done, step: place - done - step)

    def _equal(self, a: np.ndarray, b: np.ndarray, at) -> np.ndarray:
        done = np.zeros(len(a), np.int64)

        def same(k: int, rows) -> np.ndarray:
            x, y = (at(side[rows], done[rows], 1 << k) for side in (a, b))
            return (x >= 0) & (self.names[k][np.maximum(x, 0)] == self.names[k][np.maximum(y, 0)])
        top = len(self.names) - 1
        going = np.arange(len(a))
        while len(going):
            going = going[same(top, going)]
            done[going] += 1 << top
        for k in range(top - 1, -1, -1):
            done += same(k, slice(None)).astype(np.int64) << k
        return done


def candidates(repeats: Repeats) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks and their distances to later copies that may be the period of a run around both."""
    tree = WaveletTree(repeats.order)
    for length, place, left, right in repeats.blocks:
        half = length // 2
        nearest = 1 if length == SMALLEST_BLOCK else length + half - 1
        end = place + 3 * length - 1
        near = tree.below(left, right, end) > tree.below(left, right, place + nearest)
        place, left, right, end = place[near], left[near], right[near], end[near]
        low = place + nearest
        skipped = tree.below(left, right, low)
        while len(place) and (low < end).any():
            high = np.minimum(low + half, end)
            reached = tree.below(left, right, high)
            count = reached - skipped
            some = np.flatnonzero(count)
            first = tree.smallest(left[some], right[some], skipped[some])
            count, block = count[some], place[some]
            many = np.flatnonzero(count > 1)
            step, repeated = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
            step[many] = tree.smallest(left[some][many], right[some][many], skipped[some][many] + 1) - first[many]
            yield block[many], step[many]
            # Copies in the stretch that repeats every ``step`` words from the block on show no other period.
            repeated[many] = block[many] + step[many] + repeats.after(block[many], block[many] + step[many])
            inside = np.where(count > 1, (repeated - length - first) // np.maximum(step, 1) + 1, 0)
            inside = np.clip(inside, 0, count)
            left_over = count - inside
            row = np.repeat(np.arange(len(some)), left_over)
            rank = np.arange(len(row)) - np.repeat(np.cumsum(left_over) - left_over, left_over) + inside[row]
            yield block[row], first[row] + rank * step[row] - block[row]
            low, skipped = high, reached


def runs_of(words: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of ``words``, by start and then period.

    A run is a stretch of at least ``least`` (12 or more) words and two periods that can't be extended."""
    found = [np.empty((0, 3), np.int64)]
    repeats = Repeats(words) if len(words) else None
    for place, period in candidates(repeats) if repeats else ():
        start = place - repeats.before(place, place + period)
        end = place + period + repeats.after(place, place + period)
        long = end - start >= np.maximum(least, 2 * period)
        found.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]
    start, end, period = runs[smallest].T
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def with_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (``start, length, period`` of each run, counted in words from 0, by start and period)
    and ``collapsed``, the text without the repetitions: each word that a run holds after its first period is dropped,
    and the others are joined by single spaces.

    A run is a stretch of at least 12 words in which words one period apart are equal, that is at least two periods long
    and that no neighbouring word extends. A null, empty or blank text has no runs and collapses to an
    empty one. Columns with the new names are replaced; rows may repeat, and each text is judged by itself.
    """
    new = StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    kept = [f for f in docs.schema.fields if f.name not in new.names]
    names = [f.name for f in kept]

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                texts = [(one or b"").split() for one in utf8(part.column(text))]
                firsts = np.cumsum([0] + [len(words) for words in texts])
                numbers = Numbers()
                flat = np.fromiter((numbers[w] for words in texts for w in words), np.int64, int(firsts[-1]))
                own = np.repeat(np.arange(len(texts)), np.diff(firsts))
                start, end, period = runs_of(flat * len(texts) + own)
                repeated = np.zeros(len(flat) + 1, np.int64)
                np.add.at(repeated, start + period, 1)
                np.add.at(repeated, end, -1)
                stays = np.cumsum(repeated)[:-1] == 0
                whole = np.minimum.reduceat(np.append(stays, True), firsts[:-1]) | (np.diff(firsts) == 0) if texts else []
                collapsed = [b" ".join(words if w else compress(words, stays[a:a + len(words)].tolist()))
                             for words, w, a in zip(texts, whole, firsts.tolist())]
                ends = np.searchsorted(start, firsts).astype(np.int32)
                runs = pa.StructArray.from_arrays([start - firsts[np.searchsorted(firsts, start, side="right") - 1],
                                                   end - start, period], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + [pa.ListArray.from_arrays(ends, runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names + new.names)

    return docs.mapInArrow(run, StructType(kept + new.fields))
