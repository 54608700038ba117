"""Benchmark passages found through the index against a plain search, on small invented rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from backlogkit.llm import decontamination


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        parts = plain_words(item)
        for window in [parts[i:i + 10] for i in range(max(1, len(parts) - 9))] if parts else []:
            for start in range(len(words) - len(window) + 1):
                if words[start:start + len(window)] == window:
                    hit |= set(range(start, start + len(window)))
                    names.add(name)
    return len(words), sorted(hit), sorted(names)


def corpus():
    """Texts of few words, so that they share many beginnings, with passages of the items put in."""
    draw = np.random.default_rng(8)
    prose = lambda n, words="red sun Sea über a1 b".split(): " ".join(draw.choice(words, n))
    items = [(str(i), prose(n)) for i, n in enumerate([30, 12, 10, 9, 4, 3, 1, 25])]
    items += [("8", items[0][1]), ("9", "..."), ("10", None), ("", "no name has this one")]
    texts = [None, "", "--", "sea", items[6][1], "no NAME-has\nthis one. " * 3]
    for i in range(60):
        parts = [prose(draw.integers(0, 60), "red sun sea moon star cloud".split())]
        parts += [items[draw.integers(8)][1].upper().replace("Ü", "ü") for _ in range(i % 3)]
        texts.append(", ".join([*parts, prose(draw.integers(0, 20))]))
    return [*texts, texts[-1], texts[7]], items


@pytest.mark.parametrize("shard_words", [7, 200, 10 ** 6])
def test_passages_match_a_plain_search(shard_words):
    texts, items = corpus()
    found = decontamination.Passages(items).search(texts, shard_words)
    for text, (count, spans, names) in zip(texts, found, strict=True):
        hit = [i for a, b in spans.tolist() for i in range(a, b)]
        assert (count, hit, sorted(names)) == plain_search(text, items), text
        assert all(a[1] < b[0] for a, b in zip(spans.tolist(), spans.tolist()[1:]))


def test_suffixes_are_in_order():
    draw = np.random.default_rng(1)
    symbols = np.append(np.tile(draw.integers(1, 3, 40), 5), 0)
    order = decontamination.suffix_order(symbols)
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


@pytest.mark.parametrize("block_bytes", [10 ** 6, 150])
def test_large_benchmarks_are_searched_in_blocks(spark, block_bytes):
    texts, items = corpus()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate([*texts, texts[9]])], "doc_id long, text string, items string, name string")
    benchmark = spark.createDataFrame([(name or None, text, 1) for name, text in [*items, items[1]]], "item_id string, text string, n int")
    rows = decontamination.with_passages(docs, benchmark, block_bytes).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        found = row["found"]
        hit = [i for a, b in found["spans"] for i in range(a, b)]
        assert (found["n_words"], hit, found["items"]) == plain_search(row["text"], items)
    assert decontamination.with_passages(docs.limit(0), benchmark).count() == 0
    assert [r["found"]["items"] for r in decontamination.with_passages(docs, benchmark.limit(0)).distinct().collect()] == [[]] * len(texts) + [[]]
