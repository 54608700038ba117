"""Quality rules: how far a document's characters and common words are from its language.

For each language a reference is built over all documents that pass the basic
rules: the mean histogram of character classes and that of common words. A
document is rejected when its Jensen-Shannon distance to the nearest reference
is too large: its own language, or one whose common words are listed, as some
documents carry a wrong label. Short documents have unsteady histograms, so
characters and words count only from minimum lengths on. In a language without
a reference only the basic rules decide.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common words of some languages; all languages are measured by them.
COMMON_WORDS = {
    "en": "the of and to in a is that for was on with as by it are be this from at or an not have which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so",
    "fr": "de la le et les des en un une que est pour dans qui par sur au pas plus ne se ce il du avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más o pero es",
}
VOCABULARY = [w.encode() for w in dict.fromkeys(" ".join(COMMON_WORDS.values()).split())]

#: Character classes by UTF-8 byte: control, space, small letter, capital, digit, punctuation, symbol, other script.
CLASSES = 8
BYTE_CLASS = np.array([1 if b in b" \t\n\v\f\r" else 0 if b < 32 or b == 127 else 7 if b > 127 else
                       2 if 97 <= b <= 122 else 3 if 65 <= b <= 90 else 4 if 48 <= b <= 57 else
                       5 if b in b".,;:'\"?!()-" else 6 for b in range(256)], "u1")
SYMBOLS = "#*$%&|<>"

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Words from which the distances of character classes, and of common words, count.
CLASS_GUARD, WORD_GUARD = 50, 100
#: A language has a reference if so many documents pass the basic rules, and so many languages have one, the largest first.
REFERENCE_DOCUMENTS, REFERENCES = 30, 1000
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.24, 0.345

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside = np.zeros(len(words), bool)
    again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    for shift in range(3):
        inside[shift:len(windows) + shift] |= again
    return int(inside.sum())


def measure(text: str | None) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The counts named in :data:`MEASURES` and the histograms of character classes and common words."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    classes = np.bincount(BYTE_CLASS[np.frombuffer(data, "u1")], minlength=CLASSES).astype("f8")
    found = Counter(data.lower().split())
    common = [found[w] for w in VOCABULARY]
    counts = [len(words), len(text) - int(classes[1]), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
              _repeated_words(words)]
    return counts, classes, np.array([*common, len(words) - sum(common)], "f8")


def base_failed(n_words: int, n_repeat_words: int, min_words: int = MIN_WORDS) -> bool:
    return n_words < min_words or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


def distance(histogram: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distances (0 to 1) of a distribution to each row of ``references``."""
    middle = (histogram + references) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        p = np.broadcast_to(p, middle.shape)
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.maximum((divergence(histogram) + divergence(references)) / 2, 0))


def language_references(docs: DataFrame) -> dict[str, np.ndarray]:
    """Mean histograms (classes, then common words) of the languages in ``lang``, over all documents.

    Documents that fail the basic rules, or have no ``lang``, don't count.
    """
    width = CLASSES + len(VOCABULARY) + 1

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros(width + 1))
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts, classes, words = measure(text)
                if not base_failed(counts[0], counts[4]):
                    sums[lang] += np.concatenate([[1.0], classes / classes.sum(), words / words.sum()])
        yield pd.DataFrame({"lang": list(sums), "sums": pd.Series(list(sums.values()), dtype=object)}, dtype=object)

    known = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")
    sums = known.mapInPandas(summed, "lang string, sums array<double>").groupBy("lang") \
        .agg(*[F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width + 1)])
    largest = sums.where(F.col("sum_0") >= REFERENCE_DOCUMENTS).orderBy(F.col("sum_0").desc(), "lang").limit(REFERENCES)
    return {lang: np.array(rest) / documents for lang, documents, *rest in largest.collect()}


def judged(text: Column, lang: Column, references: dict[str, np.ndarray], min_words: int = MIN_WORDS) -> Column:
    """A struct of the counts, ``base_failed``, both distances and ``kept`` for a text column.

    Null and empty texts have zero counts and fail, unless ``min_words`` is 0. Without a reference for its language,
    or without a language, the basic rules alone decide on a text, and its distances are 0.
    """
    listed = [references[lang] for lang in COMMON_WORDS if lang in references]
    tables = {lang: np.array([reference, *listed]) for lang, reference in references.items()}

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES)
                  + ", base_failed boolean, class_distance double, word_distance double, kept boolean")
    def verdicts(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lang in zip(texts, langs):
            counts, classes, words = measure(text)
            failed = base_failed(counts[0], counts[4], min_words)
            by_class = by_word = 0.0
            if counts[0] and lang in tables:
                by_class = float(distance(classes / classes.sum(), tables[lang][:, :CLASSES]).min())
                by_word = float(distance(words / words.sum(), tables[lang][:, CLASSES:]).min())
            far = counts[0] >= CLASS_GUARD and by_class > MAX_CLASS_DISTANCE or counts[0] >= WORD_GUARD and by_word > MAX_WORD_DISTANCE
            rows.append((*counts, failed, by_class, by_word, not (failed or far)))
        return pd.DataFrame(rows, columns=[*MEASURES, "base_failed", "class_distance", "word_distance", "kept"])

    return verdicts(text.cast("string"), lang.cast("string"))


def within_quality_rules(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that pass the rules; all columns stay as they are."""
    return docs.where(judged(F.col("text"), F.col("lang"), language_references(docs), min_words)["kept"])


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The counts, distances and verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    verdict = judged(F.col("text"), F.col("lang"), language_references(docs))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")
