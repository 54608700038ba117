"""Quality classifier by attention over the passages of a document.

A document is a bag of passages with one label. Every passage is encoded from
simple measures of its text; a gated attention layer, learned from document
labels alone, weighs the passages, and a logistic layer scores their weighted
mean. A short stretch of junk in a long text can so decide its score.

The model is small (some hundred numbers) and is fitted on a bounded sample of
labelled documents; scoring runs over all texts, whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASSAGE_WORDS = 80
#: Labelled documents to learn from, at most, and passages of each, evenly spread. Scores use all passages.
TRAINING_DOCUMENTS, TRAINING_PASSAGES = 6000, 300
ENCODED, GATES = 12, 8
GOOD_FROM = 0.3

_KINDS = bytes(97 if 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 46 if b in b".,;:'\"?()-" else
               200 if b > 127 else 32 if b in b" \t\n\r\v\f" else 35 for b in range(256))
FEATURES = 14


def passage_measures(words: list[bytes]) -> list[float]:
    """Measures of one passage: lengths, repetition, character kinds, word ends."""
    count = len(words)
    if not count:
        return [0.0] * FEATURES
    kinds = b" ".join(words).translate(_KINDS)
    size = len(kinds)
    small, capital = kinds.count(b"a"), kinds.count(b"A")
    marked = kinds.count(b"# ") + kinds.endswith(b"#")
    alone = kinds.count(b" # ")
    letters = small + capital + kinds.count(b"\xc8")
    return [1.0, min(count / PASSAGE_WORDS, 1.0), min(size / count / 10, 3.0), len(set(words)) / count,
            sum(map(bytes.__eq__, words, words[1:])) / count, letters / size, capital / size, kinds.count(b"0") / size,
            kinds.count(b".") / size, kinds.count(b"#") / size, marked / count, alone / count,
            sum(len(w) <= 3 for w in words) / count, kinds.count(b". ") / count]


def document_measures(text: str | None) -> np.ndarray:
    """One row of measures per passage; a text without words is one empty passage."""
    words = (text or "").encode().split()
    return np.array([passage_measures(words[i:i + PASSAGE_WORDS]) for i in range(0, len(words) or 1, PASSAGE_WORDS)])


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the scoring layer."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def run(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Score documents whose passages lie one after another, each from its index in ``starts``."""
        w = self.weights
        x = (passages - self.centre) / self.spread
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(encoded @ w["content"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        pull = np.exp(np.clip(content * gate @ w["pull"], -30, 30))
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        attention = pull / np.add.reduceat(pull, starts)[owner]
        meaning = np.add.reduceat(attention[:, None] * encoded, starts)
        score = 1 / (1 + np.exp(-np.clip(meaning @ w["score"] + w["score_bias"][0], -30, 30)))
        return {"x": x, "encoded": encoded, "content": content, "gate": gate, "owner": owner, "attention": attention,
                "meaning": meaning, "score": score}

    def slopes(self, run: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, owner, encoded = self.weights, run["owner"], run["encoded"]
        miss = (run["score"] - labels) / len(labels)
        d_meaning = miss[:, None] * w["score"]
        d_attention = (d_meaning[owner] * encoded).sum(axis=1)
        mean = np.add.reduceat(run["attention"] * d_attention, starts)
        d_pull = run["attention"] * (d_attention - mean[owner])
        d_mixed = d_pull[:, None] * w["pull"]
        d_content = d_mixed * run["gate"] * (1 - run["content"] ** 2)
        d_gate = d_mixed * run["content"] * run["gate"] * (1 - run["gate"])
        d_encoded = run["attention"][:, None] * d_meaning[owner] + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoded *= 1 - encoded ** 2
        return {"encode": run["x"].T @ d_encoded, "encode_bias": d_encoded.sum(axis=0), "content": encoded.T @ d_content,
                "gate": encoded.T @ d_gate, "pull": (run["content"] * run["gate"]).T @ d_pull,
                "score": run["meaning"].T @ miss, "score_bias": np.array([miss.sum()])}


def fit(bags: list[np.ndarray], labels: np.ndarray, rounds: int = 60, batch: int = 256, seed: int = 11) -> AttentionModel:
    """Learn from passage measures of documents and their labels (0 or 1), by Adam over shuffled batches."""
    draw = np.random.default_rng(seed)
    everything = np.concatenate(bags)
    shapes = {"encode": (FEATURES, ENCODED), "encode_bias": (ENCODED,), "content": (ENCODED, GATES),
              "gate": (ENCODED, GATES), "pull": (GATES,), "score": (ENCODED,), "score_bias": (1,)}
    weights = {name: draw.normal(0, 0.3, shape) * (not name.endswith("bias")) for name, shape in shapes.items()}
    model = AttentionModel(everything.mean(axis=0), everything.std(axis=0) + 1e-3, weights)
    first = {name: np.zeros(shape) for name, shape in shapes.items()}
    second = {name: np.zeros(shape) for name, shape in shapes.items()}
    step = 0
    for _ in range(rounds):
        order = draw.permutation(len(bags))
        for chosen in np.split(order, range(batch, len(order), batch)):
            starts = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
            slopes = model.slopes(model.run(np.concatenate([bags[i] for i in chosen]), starts), starts, labels[chosen])
            step += 1
            for name, slope in slopes.items():
                slope = slope + 1e-4 * weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope ** 2
                weights[name] -= 0.01 * first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Documents kept away from learning: a fifth, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Fit a model on up to ``most`` labelled documents that aren't held out; None if one class is missing.

    The sample is drawn by a hash of the id, so it is spread over all documents and the same in every run.
    """
    labelled = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("quality")) \
        .where(F.col("quality").isin(0, 1) & ~held_out(F.col("labelled_id"))).distinct()
    sample = labelled.orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality").limit(most)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        bags = [document_measures(t) for t in texts]
        return pd.Series([bag[::-(-len(bag) // TRAINING_PASSAGES)].ravel() for bag in bags])

    rows = (docs.select(F.col("doc_id"), F.col("text").cast("string")).join(sample, F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", "quality", measured("text").alias("measures")).limit(2 * most).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    marks = np.array([r["quality"] for r in rows], "f8")
    if len(set(marks)) < 2:
        return None
    return fit([np.array(r["measures"]).reshape(-1, FEATURES) for r in rows], marks)


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """Chance (0 to 1) that a text is good. Null and empty texts are scored as an empty passage.

    Without a model (no labels of both classes) every text scores 0.5.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        bags = [document_measures(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return pd.Series(model.run(np.concatenate(bags), starts)["score"])

    return scored(text.cast("string"))


def good_documents(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` that score at least ``good_from``; all columns stay as they are."""
    return docs.where(quality_score(F.col("text"), train(docs, labels)) >= good_from)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and verdict of every document, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
