"""Find benchmark passages in training documents, through an FM-index of each shard of the corpus.

A task gathers the documents it reads into shards of about a million words and indexes each: the words sorted by
what follows them, held as a wavelet tree, and the place of every eighth word. A phrase is then searched from its
last word to its first. Each step narrows the range of index rows whose text goes on with the phrase, by counting
a word before both ends of the range, so the cost depends on the phrase and not on the shard. The places of the rows
that are left follow by stepping back through the text to the nearest kept place.

Nothing is shuffled. The phrases go to every task, in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Words of a shard, about, and how many words apart the places are that the index keeps.
SHARD_WORDS, PLACES_APART = 1_000_000, 8
#: Benchmark text that is searched for at once, in bytes.
BLOCK_BYTES = 16 << 20

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    """Words of letters and digits, A-Z in lower case; none for null."""
    return (text or "").encode().translate(_FOLD).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The places of ``symbols`` in the order of what stands from there on. The last symbol must occur once.

    Places are sorted by three symbols first; those that are still alike are sorted by twice as many each time.
    """
    size = len(symbols)
    ahead = np.concatenate([symbols, np.zeros(2, "i8")]).astype("i8")
    key = ahead[:-2] << 42 | ahead[1:-1] << 21 | ahead[2:]
    order = np.argsort(key)
    key, rank, span = key[order], np.empty(size, "i8"), 3
    places = np.arange(size)  # rows of `order` that the key stands for
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(new, places, 0))
        rank[order[places]] = first
        alike = ~(new & np.concatenate([new[1:], [True]]))
        places, first = places[alike], first[alike]
        if not len(places):
            return order
        tied = order[places]
        key = first * size + rank[tied + span]
        again = np.argsort(key)
        order[places], key, span = tied[again], key[again], 2 * span


class ShardIndex:
    """An FM-index over texts given as lists of words."""

    def __init__(self, texts: Sequence[list[bytes]]):
        self.vocabulary: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        sizes = np.fromiter(map(len, texts), "i8", len(texts))
        self.ends = np.cumsum(sizes + 1) - 1  # each text is closed by an end of its own
        self.starts = self.ends - sizes
        symbols = np.zeros(self.ends[-1] + 1, "i8")
        inside = np.ones(len(symbols), bool)
        inside[self.ends] = False
        symbols[inside] = np.fromiter(map(self.vocabulary.__getitem__, chain.from_iterable(texts)), "i8", sizes.sum())
        distinct = symbols + (len(texts) - 1)
        distinct[self.ends] = np.arange(len(texts))
        order = suffix_order(distinct)
        #: Rows before the first whose text begins with a word.
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(self.vocabulary) + 1))])
        offset = np.arange(len(symbols)) - np.repeat(self.starts, sizes + 1)
        kept = offset[order] % PLACES_APART == 0
        self.kept = np.concatenate([[0], np.cumsum(kept, dtype="i4")])
        self.places = order[kept]
        # The word before each row's place, as a wavelet tree: per bit, how many zeros stand before each row.
        left = symbols[order - 1].astype("i4")
        self.bits = range(len(self.vocabulary).bit_length() - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            zero = left >> bit & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero, dtype="i4")]))
            left = np.concatenate([left[zero], left[~zero]])

    def _down(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where ``row`` gets to when the rows are sorted by ``word``, bit by bit."""
        for bit, zeros in zip(self.bits, self.zeros):
            before = zeros[row]
            row = np.where(word >> bit & 1, zeros[-1] + row - before, before)
        return row

    def count_before(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``word`` stands among the words before ``row``."""
        return self._down(word, row) - self._down(word, np.zeros_like(row))

    def word_at(self, row: np.ndarray) -> np.ndarray:
        """The word before the text of a row."""
        word = np.zeros_like(row)
        for zeros in self.zeros:
            before = zeros[row]
            one = zeros[row + 1] == before
            word = word << 1 | one
            row = np.where(one, zeros[-1] + row - before, before)
        return word

    def find(self, phrases: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: the phrase's number, the text's number and the first word's place in it."""
        known = self.vocabulary.get
        number = np.array([i for i, p in enumerate(phrases) if p and all(map(known, p))], "i8")
        words = [[known(w) for w in reversed(phrases[i])] for i in number]
        sizes = np.fromiter(map(len, words), "i8", len(words))
        table = np.zeros((len(words), sizes.max(initial=0)), "i8")
        for line, word in zip(table, words):
            line[:len(word)] = word
        low, high = np.zeros(len(words), "i8"), np.full(len(words), self.before[-1])
        alive = np.arange(len(words))
        for step in range(table.shape[1]):
            alive = alive[(sizes[alive] > step) & (low[alive] < high[alive])]
            word = table[alive, step]
            low[alive] = self.before[word] + self.count_before(word, low[alive])
            high[alive] = self.before[word] + self.count_before(word, high[alive])
        times = np.maximum(high - low, 0)
        row = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = self._places(row)
        text = np.searchsorted(self.ends, place)
        return np.repeat(number, times), text, place - self.starts[text]

    def _places(self, row: np.ndarray) -> np.ndarray:
        """The places in the shard that rows stand for."""
        place, left, back = np.empty(len(row), "i8"), np.arange(len(row)), 0
        while len(left):
            kept = self.kept[row + 1] > self.kept[row]
            place[left[kept]] = self.places[self.kept[row[kept]]] + back
            left, row, back = left[~kept], row[~kept], back + 1
            word = self.word_at(row)
            row = self.before[word] + self.count_before(word, row)
        return place


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (text, start, stop), those that overlap or touch put together."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    far = np.int64(1) << 40
    reach = np.maximum.accumulate(spans[:, 0] * far + spans[:, 2])
    new = np.ones(len(spans), bool)
    new[1:] = (spans[1:, 0] * far + spans[1:, 1]) > reach[:-1]
    last = np.append(np.flatnonzero(new)[1:], len(spans)) - 1 if len(spans) else []
    return np.column_stack([spans[new, 0], spans[new, 1], reach[last] % far])


class Passages:
    """Benchmark items as the windows of words to search for."""

    def __init__(self, items: Sequence[tuple[str, str | None]], window: int = WINDOW_WORDS):
        owners: dict[tuple[bytes, ...], set[int]] = {}
        self.names = [name for name, _ in items]
        for item, (_, text) in enumerate(items):
            words = text_words(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[start:start + window]), set()).add(item)
        self.windows, self.owners = list(owners), list(owners.values())
        self.sizes = np.fromiter(map(len, self.windows), "i8", len(owners))
        self.longest = int(self.sizes.max(initial=1))

    def search(self, texts: Sequence[str | None], shard_words: int = SHARD_WORDS) -> list[tuple[int, np.ndarray, list[str]]]:
        """Of each text: its number of words, the spans of words to remove, and the names of the items found.

        Equal texts are indexed once. Longer texts than a shard are cut, with an overlap that no window outgrows.
        """
        numbers: dict[str, int] = {}
        order = [numbers.setdefault(t or "", len(numbers)) for t in texts]
        counts, spans, items = [], [np.empty((0, 3), "i8")], set()
        shard: list[tuple[int, int, list[bytes]]] = []
        gathered = 0

        def look() -> None:
            phrase, text, place = ShardIndex([words for _, _, words in shard]).find(self.windows)
            owner, start = (np.array([part[i] for part in shard], "i8")[text] for i in (0, 1))
            spans.append(np.column_stack([owner, start + place, start + place + self.sizes[phrase]]))
            pairs = np.unique(np.column_stack([owner, phrase]), axis=0).tolist()
            items.update((text, item) for text, phrase in pairs for item in self.owners[phrase])

        for number, text in enumerate(numbers):
            words = text_words(text)
            counts.append(len(words))
            for start in range(0, len(words), shard_words):
                part = words[start:start + shard_words + self.longest - 1]
                shard.append((number, start, part))
                gathered += len(part)
                if gathered >= shard_words:
                    look()
                    shard, gathered = [], 0
        if shard:
            look()
        all_spans = merged(np.concatenate(spans))
        edges = np.searchsorted(all_spans[:, 0], np.arange(len(counts) + 1))
        names: list[list[str]] = [[] for _ in counts]
        for text, item in sorted(items):
            names[text].append(self.names[item])
        return [(counts[i], all_spans[edges[i]:edges[i + 1], 1:], names[i]) for i in order]


FOUND = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>"


def found_passages(text: Column, passages: Passages) -> Column:
    """A struct for a text column: ``n_words``, the ``spans`` of words inside benchmark passages, and the ``items``."""

    @F.pandas_udf(FOUND)
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(n_words, [{"start": a, "stop": b} for a, b in spans.tolist()], names)
                    for n_words, spans, names in passages.search(texts.tolist())]
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return searched(text.cast("string"))


def with_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``found``, see :func:`found_passages`, for all items of ``benchmark`` (item_id, text).

    A passage is a window of ten consecutive words of an item, or a whole shorter item. A benchmark above
    ``block_bytes`` is searched for in several passes, between which the documents are written to the checkpoint
    folder. Null, empty and wordless texts contain nothing and are not searched for. Repeated items count once,
    an item without an id has the empty name. Documents keep all their columns and repeated rows.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.col("text").cast("string")) \
        .where("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    block = F.pmod(F.xxhash64("name", "text"), F.lit(blocks))
    parts = []
    for number in range(blocks):
        passages = Passages(sorted(map(tuple, items.where(block == number).collect())))
        docs = docs.withColumn(f"found_{number}", found_passages(F.col("text"), passages))
        docs = docs.checkpoint() if blocks > 1 else docs
        parts.append(f"found_{number}")

    @F.pandas_udf("array<struct<start: long, stop: long>>")
    def joined(lists: pd.Series) -> pd.Series:
        rows = [np.array([(0, s["start"], s["stop"]) for s in spans], "i8").reshape(-1, 3) for spans in lists]
        return pd.Series([[{"start": a, "stop": b} for _, a, b in merged(row).tolist()] for row in rows], dtype=object)

    spans = F.col("found_0.spans") if blocks == 1 else joined(F.concat(*[f"{p}.spans" for p in parts]))
    names = F.array_sort(F.array_distinct(F.concat(*[f"{p}.items" for p in parts])))
    return docs.withColumn("found", F.struct(F.col("found_0.n_words"), spans.alias("spans"), names.alias("items"))).drop(*parts)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = with_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
