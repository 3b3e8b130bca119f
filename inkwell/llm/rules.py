"""Quality rules on repeated words and on how well a text compresses."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from inkwell.llm.words import add_columns, utf8, window_hashes, within, word_hashes

# Least and largest size after compression as a share of the text, for texts of up to so many
# bytes. Short texts hold few repeats to use and carry the frame's own bytes, so their band
# lies higher.
BANDS = [(256, 0.30, 2.00), (1024, 0.20, 0.95), (4096, 0.14, 0.80), (16384, 0.10, 0.73), (1 << 62, 0.06, 0.72)]
CHUNK_BAND = (0.10, 0.76)


def repeated_words(texts: list[bytes | None], window: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and those in a run of ``window`` words that the text holds twice or more."""
    hashes, starts = word_hashes(texts)
    n_words = np.diff(starts)
    at = np.flatnonzero(within(starts, window))
    if not len(at):
        return n_words, np.zeros(len(texts), np.int64)
    of = np.searchsorted(starts, at, side="right") - 1
    value = window_hashes(hashes, window)[at]
    order = np.lexsort((value, of))
    same = (value[order][1:] == value[order][:-1]) & (of[order][1:] == of[order][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, at[twice], 1)
    np.add.at(edge, at[twice] + window, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return n_words, covered[starts[1:]] - covered[starts[:-1]]


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def with_quality_rules(docs: DataFrame, text: str = "text", chunk_bytes: int = 4096,
                       bands: list[tuple[int, float, float]] = BANDS,
                       chunk_band: tuple[float, float] = CHUNK_BAND, level: int = 3) -> DataFrame:
    """``docs`` with counts over each whole text and a verdict, ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in 5-word runs that the
    text repeats. Other texts are compressed with zstandard, whole and in chunks of
    ``chunk_bytes``. One is rejected if its ``ratio`` (compressed size over size) lies outside the
    band for its length, or if more than half of its full chunks lie outside ``chunk_band``
    (``odd_chunks`` is their share). Below the band a text repeats itself; above it, it is random or
    encoded data. A null text has no words, and no ratio. New columns replace those of the same
    name.
    """
    limits = np.array([b[0] for b in bands])

    def measure(part):
        texts = utf8(part.column(text))
        n_words, n_repeat = repeated_words(texts)
        column = part.column(text)
        blanks = sum(_counts(column, c) for c in " \t\n\v\f\r")
        symbols = sum(_counts(column, c) for c in "#*$%&|<>")
        chars = pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False) - blanks
        lines = np.array([repeated_lines(t) if t else 0 for t in texts], np.int64)
        failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
        packer = zstandard.ZstdCompressor(level=level)
        ratio, odd = [], []
        for given in texts:
            ratio.append(len(packer.compress(given)) / len(given) if given else None)
            full = [len(packer.compress(given[k:k + chunk_bytes])) / chunk_bytes
                    for k in range(0, len(given) - chunk_bytes + 1, chunk_bytes)] if given else []
            odd.append(sum(not chunk_band[0] <= r <= chunk_band[1] for r in full) / len(full) if full else 0.0)
        fits = [r is not None and bands[b][1] <= r <= bands[b][2] for r, b in
                zip(ratio, np.searchsorted(limits, [len(t or b"") for t in texts]))]
        kept = ~failed & np.array(fits, bool) & (np.array(odd) <= 0.5)
        return [n_words, chars.astype(np.int64), symbols, lines, n_repeat, ratio, odd, failed, kept]

    return add_columns(docs, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, ratio double, odd_chunks double, base_failed boolean, "
                       "kept boolean", measure)


def _counts(column, character: str) -> np.ndarray:
    return pc.fill_null(pc.count_substring(column, character), 0).to_numpy(zero_copy_only=False).astype(np.int64)
