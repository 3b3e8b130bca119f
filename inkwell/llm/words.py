"""Words of a text and hashes of word sequences, over Arrow batches.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled as UTF-8 bytes, where these six are exactly
what ``bytes.split`` splits at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

SLICE_BYTES = 4 << 20


def utf8(column: pa.Array) -> list[bytes | None]:
    """A string column as bytes, without decoding it."""
    return column.cast(pa.binary()).to_pylist()


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of text each, and one row at least."""
    length = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(length, dtype=np.int64) // size)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(df: DataFrame, text: str, fields: str,
                make: Callable[[pa.RecordBatch], Iterable], with_text: bool = True) -> DataFrame:
    """``df`` with the columns that ``make`` returns for each slice of a batch. A column of
    ``df`` that has the name of a new one is replaced; ``text`` is left out if it isn't needed any more."""
    new = StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name not in new.names and (with_text or f.name != text)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types = to_arrow_schema(new).types
        for batch in batches:
            for part in slices(batch, text):
                made = [pa.array(x, t) for x, t in zip(make(part), types)]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made,
                                                 names + new.names)

    return df.mapInArrow(run, StructType(kept + new.fields))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, one text after another, and the position of
    each text's first word, with the total at the end."""
    parts = []
    for text in texts:
        found = text.split() if text else []
        parts.append(np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found)))
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), starts.astype(np.int64)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each position on. Lengths double from one level to
    the next; the last level joins two overlapping windows of the level before."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    level, now = 1, hashes
    while level * 2 <= length:
        now = combine(now[:-level], now[level:])
        level *= 2
    return combine(now[:len(hashes) - length + 1], now[length - level:]) if level < length else now


def within(starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the window of ``length`` words from each position on lies in one text."""
    total = int(starts[-1])
    ends = np.repeat(starts[1:], np.diff(starts))
    return (np.arange(total) + length <= ends)[:max(0, total - length + 1)]
