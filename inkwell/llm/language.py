"""Language identification by averaged embeddings of hashed subwords."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from inkwell.llm.sampling import bounded_sample
from inkwell.llm.words import add_columns, slices

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
GAP = b"    "


def subwords(texts: list[bytes | None], buckets: int, sizes: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each size the hashed byte n-grams from each place in ``texts``, and where texts start.
    A gap after each text keeps n-grams from reaching into the next."""
    joined = b"".join((t or b"") + GAP for t in texts)
    data = np.frombuffer(joined, np.uint8).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t or b"") + len(GAP) for t in texts])[:-1]]).astype(np.int64)
    padded = np.concatenate([data, np.full(max(sizes), 32, np.uint32)])
    grams, now = [], np.zeros(len(data), np.uint32)
    for k in range(max(sizes)):
        now = (now ^ padded[k:k + len(data)]) * np.uint32(0x01000193)
        now ^= now >> np.uint32(15)
        if k + 1 in sizes:
            grams.append((now * np.uint32(2 * k + 0x9E3779B1)) >> np.uint32(32 - (buckets.bit_length() - 1)))
    return grams, starts


@dataclass
class LanguageModel:
    """Scores per subword (embedding times softmax weights), with the fitted temperature and the
    lowest score at which a prediction is accepted."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sizes: tuple[int, ...]
    temperature: float = 1.0
    accept: float = 0.0

    def logits(self, texts: list[bytes | None]) -> np.ndarray:
        grams, starts = subwords(texts, len(self.scores), self.sizes)
        total = sum(np.stack([np.add.reduceat(column[g], starts, dtype=np.float64) for column in self.scores.T], 1)
                    for g in grams)
        length = np.diff(np.append(starts, len(grams[0])))
        return total / (length * len(grams))[:, None] + self.bias

    def predict(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The place of the likeliest language in ``languages`` and its calibrated probability."""
        p = softmax(self.logits(texts) / self.temperature)
        return p.argmax(1), p.max(1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def lower(texts: list[str | None]) -> list[bytes | None]:
    return [t.lower().encode() if t is not None else None for t in texts]


def fit_language_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "lang",
                       most: int = 4000, buckets: int = 1 << 15, width: int = 16,
                       sizes: tuple[int, ...] = (2, 4), epochs: int = 6, lost: float = 0.001) -> LanguageModel | None:
    """Fit on a sample of at most about ``most`` labelled rows, spread over the languages.

    Each sampled text is read whole and counted on the executors. A text's vector is the mean of
    its subwords' embeddings; they and a linear softmax are learned by stochastic gradient
    descent. A fifth of the sample is held back for calibration: it sets the temperature
    that makes the probabilities fit, and the score below which predictions are rejected, such
    that no more than the share ``lost`` of right ones is. ``None`` without labelled texts.
    """
    def counted(batches):
        for batch in batches:
            for part in slices(batch, text):
                places, amounts = [], []
                for one in lower(part.column(text).to_pylist()):
                    place, amount = np.unique(np.concatenate(subwords([one], buckets, sizes)[0]), return_counts=True)
                    places.append(place.astype(np.int32))
                    amounts.append((amount / amount.sum()).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(label), pa.array(places, pa.list_(pa.int32())), pa.array(amounts, pa.list_(pa.float32()))],
                    ["label", "places", "amounts"])

    labelled = docs.select(doc_id, text, label).filter(F.col(text).isNotNull())
    sample = bounded_sample(labelled, doc_id, label, most).select(text, label)
    table = sample.mapInArrow(counted, "label string, places array<int>, amounts array<float>").toArrow()
    if not table.num_rows:
        return None
    given = table.column("label").to_pylist()
    languages = sorted(set(given))
    rows = sorted(zip(map(languages.index, given), (np.array(x.values.to_numpy()) for x in table.column("places")),
                      (np.array(x.values.to_numpy()) for x in table.column("amounts"))), key=lambda r: (r[0], len(r[1]), r[2].sum()))
    random = np.random.default_rng(6)
    rows = [rows[k] for k in random.permutation(len(rows))]
    held, learned = rows[::5], [r for k, r in enumerate(rows) if k % 5] or rows

    embedding = random.uniform(-0.5, 0.5, (buckets, width)) / width
    weights, bias = np.zeros((width, len(languages))), np.zeros(len(languages))
    steps, step = epochs * len(learned), 0
    for _ in range(epochs):
        for k in random.permutation(len(learned)):
            truth, place, amount = learned[k]
            vector = amount @ embedding[place]
            error = softmax(vector @ weights + bias)
            error[truth] -= 1
            rate = 2.0 * (1 - step / steps) + 0.01
            back = weights @ error
            weights -= rate * np.outer(vector, error)
            bias -= 0.05 * rate * error
            embedding[place] -= 10 * rate * np.outer(amount, back)
            step += 1

    scores = embedding @ weights
    logits = np.array([a @ scores[p] + bias for _, p, a in held])
    truth = np.array([t for t, _, _ in held])
    at = np.arange(len(held))
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(softmax(logits / t)[at, truth] + 1e-12).mean())
    p = softmax(logits / temperature)
    right = p[at, truth][p.argmax(1) == truth]
    accept = min(0.5, float(np.quantile(right, lost))) if len(right) else 0.0
    return LanguageModel(languages, scores.astype(np.float32), bias, sizes, float(temperature), accept)


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``lang_accepted``, from the whole text alone.

    A null text, or one without a letter, is ``und`` with score 0 and not accepted, as is every text
    when there is no model. Columns with the new names are replaced.
    """
    def predict(part):
        texts = part.column(text).to_pylist()
        known = np.array([model is not None and t is not None and LETTER.search(t) is not None for t in texts], bool)
        if model is None:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts)), known]
        best, score = model.predict(lower(texts))
        score = np.where(known, score, 0.0)
        return [[model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score,
                known & (score >= model.accept)]

    return add_columns(docs, text, "lang_pred string, score double, lang_accepted boolean", predict)
