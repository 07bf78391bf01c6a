"""Toxicity as a severity: cumulative-link ordinal regression over word features.

A document has a grade from 0 (harmless) to 3. One weight per feature is shared
by all grades, and ordered thresholds cut the weighted sum into grades, so the
model also learns from how grades follow each other. The result is the
expected grade.

Features are the distinct words of a text and their beginnings, which stand
for all inflected forms. Only features whose frequency differs between toxic
and harmless documents beyond chance are kept.

Defined cases: a NULL or empty text has no features and gets the severity of
harmless text; without toxic labels every severity is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.checkpoints import checkpointed
from staffline.llm.memo import Memo

GRADES = 3
#: Labelled documents used at most, chosen by the hash of their id.
SAMPLE = 40_000
_words = re.compile(r"\w+").findall


def features_of(word: str) -> list[str]:
    """The word and its beginnings of 4 and 5 letters."""
    return [word, *(f"{word[:n]}*" for n in (4, 5) if len(word) > n)]


@dataclass
class Severity:
    """Weights of the features and the thresholds between the grades."""

    weights: dict[str, float]
    thresholds: list[float]
    _known: Memo | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "thresholds": self.thresholds, "_known": None}

    def found(self, text: str) -> set[str]:
        """The model's features that occur in a text."""
        if self._known is None:
            self._known = Memo(lambda word: tuple(f for f in features_of(word) if f in self.weights))
        known = self._known
        return {f for word in set(_words(text.lower())) for f in known[word]}

    def expected(self, text: str) -> tuple[float, float]:
        """The expected grade, and the probability of a grade above 0."""
        total = sum(self.weights[f] for f in self.found(text))
        above = [1 / (1 + np.exp(np.clip(t - total, -60, 60))) for t in self.thresholds]
        return float(sum(above)), float(above[0]) if above else 0.0


def telling_features(labelled: DataFrame, limit: int = 2000) -> list[str]:
    """Features more frequent in toxic documents than chance explains, the most telling first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic].update({f for w in set(_words(text.lower())) for f in features_of(w)})
        for toxic, found in counts.items():
            yield pd.DataFrame({"feature": list(found), "n": list(found.values()), "toxic": toxic}).astype({"feature": object, "n": "int64"})

    docs = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = docs.get(1, 0), docs.get(0, 0)
    if not bad or not good:
        return []
    n = {t: F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)) for t in (0, 1)}
    counted = checkpointed(labelled.mapInPandas(count, "feature string, n long, toxic int").groupBy("feature").agg(n[1].alias("a"), n[0].alias("b")))
    a, b = F.col("a"), F.col("b")

    def part(seen: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / ((a + b) * share))).otherwise(0.0)

    surprise = 2 * (part(a, bad / (bad + good)) + part(b, good / (bad + good)))
    beyond_chance = 2 * float(np.log(max(counted.count(), 2)))
    telling = counted.filter(a * good > b * bad).withColumn("surprise", surprise).filter(F.col("surprise") > beyond_chance)
    return [r.feature for r in telling.orderBy(F.desc("surprise"), "feature").limit(limit).collect()]


def fit(rows: list[list[int]], grades: np.ndarray, width: int, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient ascent on the likelihood; ``rows`` lists the features of each document."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([np.asarray(r, np.int64) for r in rows]) if len(doc) else np.zeros(0, np.int64)
    weights = np.ones(width)
    cuts = np.arange(1.0, GRADES + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -60, 60)))
    seen = np.bincount(feature, minlength=width) + 10.0
    for _ in range(steps):
        total = np.bincount(doc, weights[feature], len(rows))
        edges = np.concatenate(([-np.inf], cuts, [np.inf]))
        low, high = sigmoid(edges[grades] - total), sigmoid(edges[grades + 1] - total)
        likely = np.maximum(high - low, 1e-9)
        d_low, d_high = low * (1 - low) / likely, high * (1 - high) / likely
        weights += 0.5 * (np.bincount(feature, (d_low - d_high)[doc], width) - 0.02 * weights) / seen
        for k in range(GRADES):
            slope = d_high[grades == k].sum() - d_low[grades == k + 1].sum()
            cuts[k] += 0.5 * slope / (np.isin(grades, (k, k + 1)).sum() + 10)
        cuts = np.maximum.accumulate(cuts + np.arange(GRADES) * 1e-6)
    return weights, cuts


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Severity:
    """Fit on the texts of at most ``sample`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The labels only say whether a text is toxic. Toxic texts get grade 1, 2 or
    3 by thirds of how many telling features they hold.
    """
    labels = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    few = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(few), "doc_id")
    features = telling_features(chosen)
    if not features:
        return Severity({}, [])
    number = {f: i for i, f in enumerate(features)}
    probe = Severity(dict.fromkeys(features, 1.0), [])

    def hits(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [number[f] for f in sorted(probe.found(t))])

    rows = chosen.select(F.pandas_udf(hits, "array<int>")("text").alias("x"), "toxic").toPandas()
    held, toxic = rows["x"].map(len).to_numpy(), rows["toxic"].to_numpy() == 1
    thirds = np.quantile(held[toxic], [1 / 3, 2 / 3])
    grades = np.where(toxic, 1 + (held > thirds[0]) + (held > thirds[1]), 0)
    weights, cuts = fit(list(rows["x"]), grades, len(features))
    return Severity(dict(zip(features, map(float, weights))), list(map(float, cuts)))


def severity_column(spark: SparkSession, model: Severity, text: Column) -> Column:
    """A struct with the expected grade ``severity`` and the probability ``p_toxic`` of a grade above 0."""
    shared = spark.sparkContext.broadcast(model)

    def severity(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.expected(t) for t in texts], columns=["severity", "p_toxic"], dtype="float64")

    return F.pandas_udf(severity, "severity double, p_toxic double")(F.coalesce(text, F.lit("")))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", severity_column(spark, model, F.col("text")).alias("s"))
    return scored.select("doc_id", "s.severity", "s.p_toxic", (F.col("s.p_toxic") >= 0.5).alias("toxic"))
