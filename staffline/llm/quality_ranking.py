"""Document quality learned from preferences: a Bradley-Terry model over style features.

Labelled documents form preference pairs, a good one over a bad one. All of
them take part: they are dealt into small groups, and each group pairs its good
documents with its bad ones. The model gives each document a score so that the
difference of two scores is the log-odds of preferring one, which makes training
a logistic regression on feature differences. A quantile of the scores, at the share of bad documents, becomes
the threshold, and scores are mapped so that it lies at the same point for
every corpus.

Defined cases: a NULL or empty text gets the score of a text without words;
without labels of both kinds every text scores the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.checkpoints import stored

#: The score from which a document counts as good.
THRESHOLD = 0.7
#: Documents of the rarer kind in a group, on average; a group without any (one in 3,000) makes no pairs.
GROUP = 8


def style(text: str) -> list[float]:
    """Features of how a text is written; none depends on its language or topic."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    letters = max(sum(map(len, words)), 1)
    distinct = len(set(words))
    lowered = text.lower()
    upper = size - sum(map(str.__eq__, lowered, text)) if len(lowered) == len(text) else 0
    return [
        np.log1p(len(words)),
        distinct / n,
        distinct / n**0.8,
        sum(map(str.__eq__, words, words[1:])) / n,
        upper / letters,
        text.count("!") / n,
        text.count("|") / n,
        sum(map(text.count, "#*$%&<>")) / n,
        sum(map(text.count, ".,;?")) / n,
        text.count("\n") / n,
        letters / n / 10,
    ]


@dataclass
class Ranking:
    """Weights over standardised features, and the raw score at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 with the threshold at ``THRESHOLD``."""
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -60, 60)))


def fit(rows: DataFrame) -> Ranking:
    """Fit the model on preference pairs of all ``rows`` (``doc_id``, style features ``x``, whether ``good``)."""
    width = len(style(""))
    x = [F.col("x")[i] for i in range(width)]
    sums = rows.agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"),
        F.array(*[F.avg(v) for v in x]).alias("mean"), F.array(*[F.stddev_pop(v) for v in x]).alias("scale"),
    ).first()
    if not sums.good or not sums.bad:
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, scale = np.array(sums.mean), np.array(sums.scale) + 1e-6
    even = F.array(*[F.greatest(F.least((v - float(m)) / float(d), F.lit(8.0)), F.lit(-8.0)) for v, m, d in zip(x, mean, scale, strict=True)])
    groups = max(min(sums.good, sums.bad) // GROUP, 1)
    dealt = rows.select("good", even.alias("x"), F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    better, worse = dealt.filter("good").select("group", F.col("x").alias("a")), dealt.filter("NOT good").select("group", F.col("x").alias("b"))
    # A pair read backwards says the same; half of them are, as the regression wants both answers.
    sign = F.when(F.xxhash64("a", "b") % 2 == 0, 1.0).otherwise(-1.0)
    pairs = better.join(worse, "group").select(
        (sign > 0).cast("double").alias("label"), array_to_vector(F.zip_with("a", "b", lambda a, b: (a - b) * sign)).alias("features")
    )
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=0.0005, maxIter=100).fit(pairs)
    weights = model.coefficients.toArray()
    # The threshold lies halfway between the scores on both sides of the quantile.
    raw = dealt.select(sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0)).alias("raw"))
    below = raw.agg(F.percentile_approx("raw", sums.bad / (sums.good + sums.bad), 1_000_000)).first()[0]
    above = raw.filter(F.col("raw") > below).agg(F.min("raw")).first()[0]
    return Ranking(mean, scale, weights, below if above is None else (below + above) / 2)


def style_column(text: Column) -> Column:
    """The style features of a text column."""

    def features(texts: pd.Series) -> pd.Series:
        return texts.map(style)

    return F.pandas_udf(features, "array<double>")(F.coalesce(text, F.lit("")))


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on the texts of all rows of ``labels`` (``doc_id``, ``quality`` 1 good or 0 bad)."""
    return train_on_styles(docs.select("doc_id", style_column(F.col("text")).alias("x")), labels)


def train_on_styles(styles: DataFrame, labels: DataFrame) -> Ranking:
    """``train`` from the style features ``x`` of the documents, so that no text is sent to meet its label."""
    judged = labels.filter("quality IN (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    return fit(stored(styles.join(judged, "doc_id").select("doc_id", "x", "good")))


def score_column(model: Ranking, text: Column) -> Column:
    """The quality score of a text column."""
    return style_score(model, style_column(text))


def style_score(model: Ranking, x: Column) -> Column:
    """The quality score of a column of style features."""

    def score(styles: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(styles.to_list())) if len(styles) else [], dtype="float64")

    return F.pandas_udf(score, "double")(x)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out from training to measure the model."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    styles = stored(docs.select("doc_id", style_column(F.col("text")).alias("x")))  # every text is read once
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored = styles.select("doc_id", held_out.alias("held_out"), style_score(train_on_styles(styles, labels), F.col("x")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
