"""Pack tokenised documents into fixed-length training sequences.

Every document becomes token ids closed by an end id. A document longer than a
sequence is cut into full pieces; only its first piece may be shorter. Full
pieces fill a sequence alone, the others are placed by bounded-space best fit:
a fixed number of sequences stay open, found through a bitset keyed by free
space, and when room for another is needed the fullest one closes.

Cutting needs no shuffle. The pieces are then regrouped with their ids, so that
each packing task sees many of them; laid out by sequence and offset, the ids
are the training sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 8192
END_ID = 2
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids array<int>"
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


class Encoder:
    """Byte-level BPE ids; the end-of-text marker inside a text keeps its own id."""

    def __init__(self, folder: str):
        import tiktoken

        self._file = os.path.join(folder, "byte_bpe_50k.json")
        with open(self._file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # The file writes every byte as a letter: printable ones as themselves, the others as letters from 256 on.
        printable = [b for b in range(256) if chr(b).isprintable() and b != 32]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if i != END_OF_TEXT_ID}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={END_OF_TEXT: END_OF_TEXT_ID})
        self._plain = None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return np.array(self._fast.encode(text, allowed_special="all"), dtype="<u4")
        except BaseException as error:  # the splitter gives up on very long runs of white space
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
        if self._plain is None:
            from tokenizers import Tokenizer

            self._plain = Tokenizer.from_file(self._file)
        return np.array(self._plain.encode(text, add_special_tokens=False).ids, dtype="<u4")


@cache
def encoder_of(folder: str) -> Encoder:
    """The encoder of a tokenizer folder, loaded once per worker."""
    return Encoder(folder)


def cut_points(total: int, size: int) -> list[int]:
    """Starts of the pieces of ``total`` ids: full pieces at the end, the remainder first."""
    first = total % size or size
    return [0, *range(first, total, size)]


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS,
                     end_id: int = END_ID) -> DataFrame:
    """One row per piece with its place in the document, length and token ids. Null texts are empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(tokenizer_dir)
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            tokens = [np.empty(0, "<i4")]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<i4")
                tokens.append(ids)
                starts = cut_points(len(ids), size)
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    for column, value in zip(columns, (doc_id, piece, start, stop - start)):
                        column.append(value)
            ends = np.cumsum([0, *columns[3]]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


class OpenSequences:
    """Open sequences by free space. ``place`` gives a sequence number and the offset in it."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.open, self.made = size, most, 0, 0
        self.free_bits = 0  # bit f is set while some open sequence has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1  # the tightest fit
            number = self._take(free)
        else:
            free, number = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.most:
                fullest = (self.free_bits & -self.free_bits).bit_length() - 1
                if fullest >= left:  # the one just filled is itself the fullest
                    return number, self.size - free
                self._take(fullest)
            self.by_free[left].append(number)
            self.free_bits |= 1 << left
            self.open += 1
        return number, self.size - free


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Give every piece a sequence and an offset; sequences are gapless from 0 and never shared between tasks.

    Each batch of pieces is placed longest first, which leaves the short ones to fill gaps.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(size, open_sequences)
        for batch in batches:
            lengths = batch.column(3).to_numpy()
            number, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
            for i in np.argsort(-lengths, kind="stable").tolist():
                number[i], offset[i] = sequences.place(int(lengths[i]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number + base), pa.array(offset)],
                                             [*batch.schema.names, "sequence_id", "offset"])

    # Piece and length spread the pieces of rows without an id.
    dealt = pieces.repartition("doc_id", "piece", "length")
    return dealt.sortWithinPartitions("doc_id", "piece").mapInArrow(place, PLACED_SCHEMA)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS,
                     open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Tokenise, cut and pack ``docs`` (doc_id, text): every piece's token ids, and their sequence and offset in it.

    Null and empty texts are one end id. Repeated rows are packed each on its own; a null ``doc_id`` stays
    null. An empty table gives no rows. Other columns are ignored. ``tokenizer_dir`` defaults to the folder
    in the environment variable TOKENIZER_DIR.
    """
    return pack_pieces(tokenised_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], size),
                       size, open_sequences)


def ids_checksum(ids: Column) -> Column:
    """CRC-32 of token ids as little-endian 32-bit numbers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        ends, tokens = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array([zlib.crc32(tokens[start:stop]) for start, stop in zip(ends[:-1], ends[1:])], pa.int64())

    return checksum(ids)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its ids."""
    packed = packed_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", ids_checksum(F.col("ids")).alias("ids_crc32"),
                         "sequence_id", "offset")
