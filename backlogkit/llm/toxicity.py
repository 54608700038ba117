"""Toxicity severity by cumulative-link ordinal regression on words.

Severity has ordered grades from 0 (none). One weight per word serves every
grade: the chance of a grade above g is the logistic of the text's score minus
threshold g, with thresholds in order. The output is the expected severity.

Labels say only whether a document is toxic. The grade of a toxic one is taken
from how many different words it has that mark toxic documents. Words
of a few letters more than a common beginning share a feature through it, so
unseen forms of a known word count too.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents to learn from, at most, and the words kept as features.
TRAINING_DOCUMENTS = 12_000
FEATURES = 4000
GRADES = 4
#: Different telling words from which a toxic document has grade 2, and 3.
GRADE_WORDS = (3, 6)
BEGINNING = 5
#: Deviations from its expected count in toxic documents from which a word is a feature.
BEYOND_CHANCE = 5.0
#: Chance of any severity from which a text counts as toxic.
TOXIC_FROM = 0.3

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text, without digits and punctuation."""
    return (text or "").encode().translate(_FOLD).split()


def features_of(words: Iterable[bytes]) -> set[bytes]:
    """The distinct words and, marked by a star, their beginnings."""
    distinct = set(words)
    return distinct | {w[:BEGINNING] + b"*" for w in distinct if len(w) > BEGINNING}


@dataclass
class SeverityModel:
    """Word weights shared by all grades, and the ordered thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Chance that the severity is above grade 0, 1, ..."""
        found = features_of(text_words(text)) & self.weights.keys()
        score = sum(sorted(self.weights[w] for w in found))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def telling_words(texts: DataFrame, most: int = FEATURES) -> dict[bytes, float]:
    """The features whose share of toxic documents differs most from that of others, with the log ratio.

    ``texts`` has text and toxic (0 or 1). Counting is left to Spark; only the chosen words come back.
    """

    @F.pandas_udf("array<binary>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([list(features_of(text_words(t))) for t in texts], dtype=object)

    toxic = F.col("toxic") == 1
    sizes = texts.agg(F.count_if(toxic) + 1, F.count_if(~toxic) + 1).first()
    counts = texts.select("toxic", F.explode(found("text")).alias("word")).groupBy("word") \
        .agg(F.count_if(toxic).alias("bad"), F.count_if(~toxic).alias("good")).where("bad >= 5 or good >= 50")
    ratio = F.log((F.col("bad") + 0.5) / sizes[0]) - F.log((F.col("good") + 0.5) / sizes[1])
    expected = (F.col("bad") + F.col("good")) * (sizes[0] / (sizes[0] + sizes[1]))
    surprise = F.abs(F.col("bad") - expected) / F.sqrt(expected)
    chosen = counts.select("word", ratio.alias("ratio"), surprise.alias("weight")).where(F.col("weight") >= BEYOND_CHANCE) \
        .orderBy(F.col("weight").desc(), "word").limit(most).collect()
    return {bytes(r["word"]): r["ratio"] for r in sorted(chosen, key=lambda r: bytes(r["word"]))}


def fit(ratios: dict[bytes, float], held: list[np.ndarray], toxic: np.ndarray, rounds: int = 600) -> SeverityModel:
    """Learn weights and thresholds from the places in ``ratios`` of each text's features, and whether it is toxic."""
    telling = np.array([ratio > 3 and not word.endswith(b"*") for word, ratio in ratios.items()], bool)
    grades = np.where(toxic, 1 + np.searchsorted(GRADE_WORDS, [telling[h].sum() for h in held], side="right"), 0)
    places = {w: i for i, w in enumerate(ratios)}
    owner, place = np.repeat(np.arange(len(held)), list(map(len, held))), np.concatenate([*held, np.empty(0, "i8")])
    reached = grades[:, None] > np.arange(GRADES - 1)
    weights, first = np.zeros(len(places)), 0.0
    gaps = np.zeros(GRADES - 2)  # logarithms: thresholds stay in order
    moments = {}

    def move(name: str, value: np.ndarray, slope: np.ndarray, step: int) -> np.ndarray:
        mean, square = moments.get(name, (0.0, 0.0))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        moments[name] = mean, square
        return value - 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)

    for step in range(1, rounds + 1):
        score = np.bincount(owner, weights[place], minlength=len(held))
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        miss = (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30))) - reached) / len(held)
        by_text, by_threshold = miss.sum(axis=1), -miss.sum(axis=0)
        slope = np.bincount(place, by_text[owner], minlength=len(places)) + 2e-6 * weights
        weights = move("weights", weights, slope, step)
        gap_slope = np.array([by_threshold[i + 1:].sum() for i in range(GRADES - 2)]) * np.exp(gaps)
        first, gaps = move("first", first, by_threshold.sum(), step), move("gaps", gaps, gap_slope, step)
    thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
    return SeverityModel({w: float(weights[i]) for w, i in places.items()}, thresholds)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> SeverityModel | None:
    """Fit a model on up to ``most`` labelled documents, drawn by a hash of their id; None if one class is missing."""
    labelled = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic")) \
        .where(F.col("toxic").isin(0, 1)).distinct()
    sample = labelled.orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(most)

    texts = docs.select("doc_id", F.col("text").cast("string")).join(sample, F.col("doc_id") == F.col("labelled_id"))
    ratios = telling_words(texts)
    places = {w: i for i, w in enumerate(ratios)}

    @F.pandas_udf("array<int>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(places[w] for w in features_of(text_words(t)) & places.keys()) for t in texts], dtype=object)

    rows = texts.select("doc_id", "toxic", measured("text").alias("held")).limit(2 * most).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"]))
    toxic = np.array([r["toxic"] for r in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    return fit(ratios, [np.array(r["held"], "i8") for r in rows], toxic)


def severity(text: Column, model: SeverityModel | None) -> Column:
    """A struct for a text column: expected ``severity`` (0 to 3), the likeliest ``grade``, and ``toxic``.

    Null and empty texts are scored as a text without words. Without a model all are 0 and not toxic.
    """

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def graded(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.above(t) if model else np.zeros(GRADES - 1) for t in texts]).reshape(-1, GRADES - 1)
        chances = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]), axis=1)
        return pd.DataFrame({"severity": above.sum(axis=1), "grade": chances.argmax(axis=1).astype("i4"),
                             "toxic": above[:, 0] >= TOXIC_FROM})

    return graded(text.cast("string"))


def grade_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.select("doc_id", severity(F.col("text"), model).alias("severity")).select("doc_id", "severity.*")
