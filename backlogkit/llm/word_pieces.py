"""Encode texts into the pieces of a SentencePiece model, and decode them.

The model's own rules normalise a text first. It is then a row of marked words: runs of the space mark, each with the
characters up to the next one. No piece reaches across, so every distinct word
of a batch is encoded once. The words are sorted, which makes them a trie walked
depth-first: the forward states of the letters a word shares with the one before
it are kept, and only its own letters are worked out.

The forward state of a position is the last piece of the best segmentation up to
it. For a unigram model that is the highest sum of scores. A merge (BPE) model
has no sums: its segmentation up to a position is the one whose last two pieces
the merges would leave apart, and there is exactly one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Bytes of words and their pieces that a worker remembers, about; pairs of pieces; and texts it encodes together.
REMEMBERED_BYTES, REMEMBERED_PAIRS, TOGETHER = 160 << 20, 400_000, 1000
#: Bytes that a remembered word takes besides its letters and ids.
OVERHEAD = 150


def _packed(number: int) -> bytes:
    return number.to_bytes(4, "little")


class Pieces:
    """The vocabulary of a SentencePiece model file and both directions of its use."""

    def __init__(self, model_file: str):
        import sentencepiece
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        made = ModelProto.FromString(model.serialized_model_proto())
        kind, rules = made.trainer_spec.model_type, made.normalizer_spec
        if kind not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE) or made.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{model_file}: only unigram and BPE models with leading space marks can be used")
        self.prefixed = rules.add_dummy_prefix
        plain = rules.name == "identity" and self.prefixed and not rules.remove_extra_whitespaces and rules.escape_whitespaces
        self.normalised = (lambda t: MARK + t.replace(" ", MARK)) if plain else model.normalize
        self.ids, self.rank, self.bytes = {}, {}, {}
        self.texts: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.texts.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, -model.get_score(i)
                self.texts.append(piece.replace(MARK, " ").encode())
        self.summed = kind == TrainerSpec.UNIGRAM
        self.unknown_id = model.unk_id()
        self.codes = {piece: _packed(i) for piece, i in self.ids.items()}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        if self.summed:
            self.longest, self.unknown = max(map(len, self.rank)), max(self.rank.values()) + 10
            return
        # Of each piece: what its last (first) letter grows through while it is merged, with the rank of each next step.
        self.right: dict[str, list[tuple[str, float]]] = {}
        self.left: dict[str, list[tuple[str, float]]] = {}
        for piece in sorted(self.ids, key=len):
            halves = self.merge(piece, stop=piece) if len(piece) > 1 else []
            if len(halves) == 2 and halves[0] in self.left and halves[1] in self.right:
                rank = self.rank[piece]
                self.right[piece] = [*self.right[halves[1]][:-1], (halves[1], rank), (piece, float("inf"))]
                self.left[piece] = [*self.left[halves[0]][:-1], (halves[0], rank), (piece, float("inf"))]
            elif len(piece) == 1:
                self.right[piece] = self.left[piece] = [(piece, float("inf"))]
        # Every ending of a piece, and whether it is one itself.
        self.endings = {piece[i:]: piece[i:] in self.left for piece in self.left for i in range(len(piece) - 1)}
        self.apart: dict[tuple[str, str], bool] = {}

    def merge(self, word: str, stop: str | None = None) -> list[str]:
        """Segment ``word`` by merging the best-ranked neighbours first; ``stop`` is a merge not to make."""
        parts = list(word)
        while len(parts) > 1:
            joined = [a + b for a, b in zip(parts, parts[1:])]
            best = min(range(len(joined)), key=lambda i: (self.rank.get(joined[i], float("inf")), i))
            if joined[best] not in self.rank or joined[best] == stop:
                break
            parts[best:best + 2] = [joined[best]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the letters of both pieces ends in just these two.

        Both grow letter by letter towards their meeting point; they join if a piece made of the two parts that
        touch comes before the next step of either, where of equal steps the leftmost is taken first.
        """
        if left not in self.right:  # the beginning, or a character without a piece
            return True
        ours, theirs, rank = self.right[left], self.left[right], self.rank
        i = j = 0
        while True:
            (a, next_a), (b, next_b) = ours[i], theirs[j]
            joined = rank.get(a + b)
            if joined is not None and joined < next_a and joined <= next_b:
                return False
            if next_a == next_b == float("inf"):
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> None:
        """Learn the piece ids of ``words``, sharing the work on common beginnings."""
        endings, apart = self.endings, self.apart
        before = ""
        last, path = [""], [b""]  # up to each letter: the last piece of the segmentation, and the ids of all
        for word in sorted(words):
            if MARK * 2 in word:  # runs of the mark have pieces of equal rank, whose order only merging tells
                self.known[word] = b"".join(map(self.packed, self.merge(word)))
                continue
            shared = 0
            for ours, theirs in zip(before, word):
                if ours != theirs:
                    break
                shared += 1
            del last[shared + 1:], path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best = word[end - 1]
                for start in range(end - 2, -1, -1):
                    piece = word[start:end]
                    whole = endings.get(piece)
                    if whole is None:
                        break
                    if whole:
                        pair = last[start], piece
                        free = apart.get(pair)
                        if free is None:
                            free = apart[pair] = self.stay_apart(*pair)
                        if free:
                            best = piece
                            break
                last.append(best)
                path.append(path[end - len(best)] + self.packed(best))
            self.known[word] = path[-1]
            before = word
        if len(apart) > REMEMBERED_PAIRS:
            apart.clear()

    def encode_words_by_score(self, words: Iterable[str]) -> None:
        """Learn the piece ids of ``words`` in a unigram model: the segmentation with the highest sum of scores."""
        before, rank = "", self.rank
        cost, path = [0.0], [b""]  # up to each letter: the negative sum of scores, and the ids
        for word in sorted(words):
            shared = len(commonprefix([before, word]))
            del cost[shared + 1:], path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                sums = [(cost[start] + rank[word[start:end]], start) for start in range(max(0, end - self.longest), end)
                        if word[start:end] in rank]
                if word[end - 1] not in rank:
                    sums.append((cost[end - 1] + self.unknown, end - 1))
                least, start = min(sums)
                cost.append(least)
                path.append(path[start] + self.packed(word[start:end]))
            self.known[word] = path[-1]
            before = word

    def packed(self, piece: str) -> bytes:
        """The id of a piece as 32 bits; a character without a piece becomes the ids of its bytes, or the unknown id."""
        ids = self.codes.get(piece)
        if ids is None:
            ids = b"".join(_packed(self.bytes[b]) for b in piece.encode()) if self.bytes else _packed(self.unknown_id)
        return ids

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Piece ids of each text. Null and empty texts have none."""
        marked = [MARKED_WORD.findall(self.normalised(t)) if t else [] for t in texts]
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        learn = self.encode_words_by_score if self.summed else self.encode_words
        new = set(chain.from_iterable(marked)) - self.known.keys()
        learn(new)
        self.known_bytes += sum(OVERHEAD + len(word) + len(self.known[word]) for word in new)
        for words in marked:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")
            if not self.bytes and len(ids):  # a run of unknown characters is one piece
                unknown = ids == self.unknown_id
                ids = ids[~(unknown & np.concatenate([[False], unknown[:-1]]))]
            yield ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")[self.prefixed:]


@cache
def pieces_of(model_file: str) -> Pieces:
    """The pieces of a model file, loaded once per worker, so that its tasks share the words they know."""
    return Pieces(model_file)


def encoded(text: Column, model_file: str) -> Column:
    """A struct for a text column: its piece ``ids``, and whether decoding them gives the text back.

    Null and empty texts have no ids. A text that itself holds the space mark comes back with spaces.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pieces_of(model_file)
        for batch in batches:
            done = []
            for start in range(0, len(batch) or 1, TOGETHER):
                texts = batch[start:start + TOGETHER].to_pylist()
                ids = list(pieces.encode(texts))
                back = [pieces.decode(i) == (t or "") for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)], dtype="i4")
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, "i4")])))
                done.append(pa.StructArray.from_arrays([lists, pa.array(back, pa.bool_())], ["ids", "restored"]))
            yield pa.concat_arrays(done)

    return run(text.cast("string"))


def decoded(ids: Column, model_file: str) -> Column:
    """The text of an array of piece ids; null for null."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = pieces_of(model_file)
        for batch in batches:
            yield pd.Series([None if i is None else pieces.decode(i) for i in batch], dtype=object)

    return run(ids)


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.select("doc_id", encoded(F.col("text"), model_file).alias("pieces")) \
        .select("doc_id", F.size("pieces.ids").alias("n_pieces"), "pieces.*")
