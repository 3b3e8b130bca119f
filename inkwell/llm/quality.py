"""A quality classifier that weighs a document's own evidence with that of its site."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from inkwell.llm.rules import repeated_words
from inkwell.llm.sampling import bounded_sample
from inkwell.llm.staging import staged
from inkwell.llm.words import add_columns, slices, utf8, word_hashes

KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".,;:'\"()-?",
         "!#*$%&|<>@^~=_+{}[]\\/`"]
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _kind, _characters in enumerate(KINDS):
    KIND_OF[list(_characters.encode())] = _kind


def measures(texts: list[bytes | None]) -> np.ndarray:
    """Shares of kinds of characters, repeated words and runs, and the length of words, per text."""
    kinds = np.array([np.bincount(KIND_OF[np.frombuffer(t or b"", np.uint8)], minlength=len(KINDS) + 1) for t in texts])
    size = np.maximum(1, kinds.sum(1))
    hashes, starts = word_hashes(texts)
    n_words, n_repeat = repeated_words(texts)
    again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[:len(hashes) + 1]
    inner = np.minimum(starts[:-1] + 1, starts[1:])
    words = np.maximum(1, n_words)
    shares = np.concatenate([kinds / size[:, None], ((again[starts[1:]] - again[inner]) / words)[:, None],
                             (n_repeat / words)[:, None]], 1)
    length = np.log1p(np.stack([size / words, n_words], 1))
    return np.concatenate([np.sqrt(shares), length, length ** 2], 1)


@dataclass
class TextClassifier:
    """A logistic regression on the measures of a text."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probability(self, texts: list[bytes | None]) -> np.ndarray:
        x = np.clip((measures(texts) - self.mean) / self.spread, -8, 8) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def fit_text_classifier(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        label: str = "quality", most: int = 20_000, ridge: float = 1.0) -> TextClassifier | None:
    """Fit on at most about ``most`` labelled texts, read whole. ``None`` without labels of both
    kinds. The sample's ids are few enough to be sent to all executors."""
    sample = bounded_sample(labels.select(F.col(doc_id).alias("labelled id"), F.col(label).cast("int").alias("label")),
                            "labelled id", "label", most)
    chosen = docs.select(doc_id, text).join(F.broadcast(sample.dropDuplicates(["labelled id"])),
                                            F.col(doc_id) == F.col("labelled id")).select(text, "label")

    def measured(batches):
        for batch in batches:
            for part in slices(batch, text):
                rows = measures(utf8(part.column(text)))
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(list(rows))], ["label", "x"])

    table = chosen.mapInArrow(measured, "label int, x array<double>").toArrow()
    y = table.column("label").to_numpy().astype(float) if table.num_rows else np.empty(0)
    if len(np.unique(y)) != 2:
        return None
    x = np.array(table.column("x").to_pylist())
    order = np.lexsort([*x.T, y])
    x, y = x[order], y[order]
    mean, spread = x.mean(0), x.std(0) + 1e-6
    x = np.concatenate([np.ones((len(x), 1)), np.clip((x - mean) / spread, -8, 8)], 1)
    penalty = np.diag([0.0] + [ridge] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -12, 12)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty + 1e-9 * np.eye(len(weights)),
                               x.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -2, 2)
    return TextClassifier(mean, spread, weights)


def with_site_quality(docs: DataFrame, classifier: TextClassifier | None, host: str = "source", path: str = "lang",
                      text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with ``evidence`` (the classifier's probability that the text is good), ``site_quality``
    (the share of good texts to expect from its place), ``quality_score`` (both combined) and
    ``quality_kept``, whether that reaches ``least``.

    Places are nested: a path in a host in the whole corpus. Each level's rates are taken as draws from
    a beta distribution around the level above, whose weight in documents is estimated from how much
    the rates differ. A place with few documents is thus drawn towards its host, and a small host towards
    the corpus, while a large one speaks for itself. A document doesn't count as evidence for its own site.
    Sums per place are combined before the shuffle, so a host may hold any share of the rows.

    Nulls are places of their own. A text that is null or without words has evidence 0, tells
    nothing about its site and is rejected. Without a classifier, every other text has evidence 0.5 and is
    kept. Columns with the new names are replaced.
    """
    def judge(part):
        texts = utf8(part.column(text))
        some = np.array([bool(t and t.strip()) for t in texts], bool)
        return [np.where(some, classifier.probability(texts) if classifier else 0.5, 0.0)]

    docs = docs.drop("site_quality", "quality_score", "quality_kept")
    judged = add_columns(docs, text, "evidence double", judge)
    places = staged(judged.filter("evidence > 0").groupBy(F.col(host).alias("host"), F.col(path).alias("path"))
                    .agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "places")
    hosts = places.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    base, host_weight = _prior(hosts, F.col("host_good"), F.col("host_n"))
    path_weight = _weight_in_hosts(places)
    sites = (places.join(hosts.withColumnRenamed("host", "its host"), F.col("host").eqNullSafe(F.col("its host")))
             .select(*[F.col(c).alias(f"site {c}") for c in ("host", "path", "n", "good", "host_n", "host_good")]))

    own = F.col("evidence")
    from_host = (host_weight * base + F.col("site host_good") - own) / (host_weight + F.col("site host_n") - 1)
    site = (path_weight * from_host + F.col("site good") - own) / (path_weight + F.col("site n") - 1)
    return (judged.join(sites, F.col(host).eqNullSafe(F.col("site host")) & F.col(path).eqNullSafe(F.col("site path")), "left")
            .withColumn("site_quality", F.when(own > 0, F.least(F.greatest(site, F.lit(0.001)), F.lit(0.999))))
            .withColumn("quality_score", F.when(own > 0, odds_of(own, F.col("site_quality"), base)).otherwise(0.0))
            .withColumn("quality_kept", F.col("quality_score") >= least)
            .select(*[c for c in judged.columns if c != "evidence"], "evidence", "site_quality", "quality_score", "quality_kept"))


def odds_of(own: Column, site: Column, base: float) -> Column:
    """The probability from a text's own evidence, found on balanced samples, and its site's rate
    in place of the corpus's."""
    odds = own / (1 - own) * (site / (1 - site)) * ((1 - base) / base)
    return odds / (1 + odds)


def _prior(groups: DataFrame, good: Column, n: Column) -> tuple[float, float]:
    """The overall rate and the weight, in documents, of the prior around it, by moments."""
    row = groups.agg(F.sum(good), F.sum(n), F.sum(good * good / n), F.count("*")).first()
    total, count = row[0] or 0.0, row[1] or 0
    if not count:
        return 0.5, 1.0
    base = min(0.999, max(0.001, total / count))
    between = (row[2] - total * total / count) - base * (1 - base) * (row[3] - 1)
    return base, float(min(1e6, max(1.0, base * (1 - base) * count / between if between > 0 else 1e6)))


def _weight_in_hosts(places: DataFrame) -> float:
    """The weight, in documents, of a host's rate as the prior of its paths: the less the paths of one host
    differ from each other, the higher. How much hosts differ doesn't count."""
    rate = F.col("good") / F.col("n")
    hosts = (places.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("paths"),
                                        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("squares")).filter("paths > 1"))
    noise = rate * (1 - rate)
    row = hosts.agg(F.sum(noise * F.col("n")), F.sum(F.col("squares") - F.col("good") * rate),
                    F.sum(noise * (F.col("paths") - 1))).first()
    if not row[0]:
        return 1.0
    between = row[1] - row[2]
    return float(min(1e6, max(1.0, row[0] / between if between > 0 else 1e6)))
