"""The stages of the corpus pipeline: which rows each one keeps, on small made-up documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = ("the of harbour winter and to music a garden in stone is river that walks slowly over bright for lantern on with as by it "
         "boat are this from at meadow or an not have which window").split()
REPEATS, FIRST, COPIES, PRIVATE, SHORT = 1000, 1001, (1002, 1003), 1004, 1005


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good prose, bad prose (every third text has symbols hung on its words), and one document for each rule."""
    draw = np.random.default_rng(21)
    texts = {}
    for i in range(300):
        words = draw.choice(WORDS, draw.integers(80, 300)).tolist()
        texts[i] = " ".join(w + "&&&" for w in words) if i % 3 == 0 else " ".join(words)
    prose = " ".join(draw.choice(WORDS, 200))
    texts |= {REPEATS: "the winter garden is " * 60, FIRST: prose, **dict.fromkeys(COPIES, prose.replace(" of ", "  Of ")), SHORT: "A boat on the river.",
              PRIVATE: " ".join(draw.choice(WORDS, 150)) + " write to ann.lee@mail.example.org"}  # an invented address
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "en", "made up", len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def ids(docs):
    return {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_each_stage_drops_only_its_own(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    bad = set(range(0, 300, 3))
    assert ids(docs) - ids(corpus_pipeline.classify_quality(spark, docs, tables)) - {REPEATS} == bad
    good = docs.where(~F.col("doc_id").isin(sorted(bad)))
    assert ids(good) - ids(corpus_pipeline.apply_quality_rules(spark, good, tables)) == {REPEATS}
    once = corpus_pipeline.drop_near_copies(spark, good, tables)
    assert ids(good) - ids(once) == set(COPIES) and once.columns == docs.columns
    changed = corpus_pipeline.replace_personal_data(spark, good, tables).join(good.select("doc_id", F.col("text").alias("before")), "doc_id")
    assert ids(changed.where("text != before")) == {PRIVATE}
    assert ids(corpus_pipeline.pack_sequences(spark, good, tables)) == ids(good)


def test_all_stages_together(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert ids(packed) == {i for i in range(300) if i % 3} | {FIRST, PRIVATE, SHORT}
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.where("tokens != end or tokens > 1024").count() == 0
