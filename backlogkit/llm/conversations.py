"""Repair the structure of conversations at the least cost: turns that alternate, after at most one system message.

What a repair costs depends only on a conversation's sequence of roles and faults, one letter per row. Many
conversations share such sequences, and different sequences share long parts. So the distinct sequences are written
down as a grammar (Re-Pair): the commonest pair of neighbours becomes a symbol of its own, again and again. Each symbol
has one table: for every state before and after it, the least cost and the edits that lead there. The table of a pair
is the min-plus product of the tables of its two parts, worked out once for all conversations.

A conversation of any length is read by several tasks, each of which writes down the letters of its part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of a row: its role (system, user, assistant, other), in capitals if its text is cut off, or as a digit if
#: the row has to go.
SOUND, CUT_OFF, GONE = "suao", "SUAO", "1234"
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: What a repaired conversation can end in so far. It may be empty or end with the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}

#: The edits of a path: a text, or two such ropes one after the other.
Rope = str | tuple
Path = tuple[int, Rope]
Table = list[list[Path | None]]


def written(rope: Rope) -> str:
    """The edits of a rope from left to right."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += (part[1], part[0])
    return "".join(parts)


def cheaper(one: Path | None, other: Path | None) -> Path | None:
    """The path that costs less; of equal ones that whose edits come first in the alphabet."""
    if one is None or other is None or one[0] != other[0]:
        return min((p for p in (one, other) if p), key=lambda p: p[0], default=None)
    return one if written(one[1]) <= written(other[1]) else other


def onward(before: Sequence[Path | None], table: Table) -> list[Path | None]:
    """The best path to each state, from the best paths to the states before ``table``."""
    after: list[Path | None] = [None] * len(AFTER)
    for path, steps in zip(before, table):
        if path:
            for state, step in enumerate(steps):
                if step:
                    rope = (path[1], step[1]) if path[1] and step[1] else path[1] or step[1]
                    after[state] = cheaper(after[state], (path[0] + step[0], rope))
    return after


def product(left: Table, right: Table) -> Table:
    return [onward(row, right) for row in left]


def _inserts() -> Table:
    """Up to two inserted messages lead from each state to any later one."""
    table: Table = [[None] * len(AFTER) for _ in AFTER]
    for state, then in AFTER.items():
        table[state][AFTER[then]] = (2 * INSERT, "II")
        table[state][then] = (INSERT, "I")
        table[state][state] = (0, "")
    return table


INSERTS = _inserts()


def row_table(letter: str) -> Table:
    """What can be done with a row, after any inserts before it."""
    table: Table = [[None] * len(AFTER) for _ in AFTER]
    more = UNFINISHED if letter in CUT_OFF else 0
    for state, then in AFTER.items():
        table[state][state] = (DELETE, "D")
        if letter not in GONE:
            table[state][then] = (RELABEL + more, "R")
            role = (SYSTEM, USER, ASSISTANT, None)[SOUND.index(letter.lower())]
            if role == then or role == SYSTEM and state == START:
                table[state][role] = (more, "K")
    return product(INSERTS, table)


class Grammar:
    """Sequences of letters with their commonest pairs, and pairs of pairs, as symbols."""

    def __init__(self, sequences: Sequence[str]):
        letters = sorted(set("".join(sequences)))
        self.tables = [row_table(letter) for letter in letters]
        code = {letter: i for i, letter in enumerate(letters)}
        end = -1
        text = np.fromiter((code.get(c, end) for s in sequences for c in s + "\n"), "i8")
        while len(text) > 1:
            inside = np.flatnonzero((text[:-1] != end) & (text[1:] != end))
            pairs, times = np.unique(text[inside] << 32 | text[inside + 1], return_counts=True)
            # A rarer pair saves fewer products than finding it costs.
            if not len(times) or times.max() < max(2, len(text) // 1000):
                break
            left, right = divmod(int(pairs[times.argmax()]), 1 << 32)
            found = np.flatnonzero((text[:-1] == left) & (text[1:] == right))
            if left == right:  # in a run of one symbol every other place begins a pair
                begins = np.concatenate([[True], np.diff(found) != 1])
                order = np.arange(len(found))
                found = found[(order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0]
            text[found] = len(self.tables)
            text = np.delete(text, found + 1)
            self.tables.append(product(self.tables[left], self.tables[right]))
        self.sequences = np.split(text, np.flatnonzero(text == end) + 1)[:-1]

    def repairs(self) -> Iterator[tuple[int, str]]:
        """The least cost of each sequence and the edits, in order: Keep, Relabel, Delete, Insert."""
        for symbols in self.sequences:
            paths: list[Path | None] = [(0, ""), None, None, None]
            for symbol in symbols[:-1].tolist():
                paths = onward(paths, self.tables[symbol])
            paths = onward(paths, INSERTS)
            cost, edits = cheaper(paths[START], paths[ASSISTANT])
            yield cost, written(edits)


def misplaced(sequence: str) -> int:
    """Neighbours whose roles may not follow each other."""
    roles = sequence.translate(str.maketrans(CUT_OFF + GONE, SOUND * 2))
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def repaired_messages(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[str]:
    """The messages, as role:text, that the edits make of ``rows``."""
    state = START
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K" and state == START and role.startswith("s"):
            state = SYSTEM
        else:
            state = AFTER[state]
            role = role if edit == "K" else NAMES[state]
        yield f"{role}:{text}"


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each conversation's edits to the rows that follow them, and digest the messages as they come."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from batch[["conv_id", "audit", "role", "text"]].itertuples(index=False, name=None)

    stream = rows()
    done: list[tuple] = []
    for conv_id, audit, _, _ in stream:  # the edits come before the rows, and use up all of them
        whole, joint = sha256(), ""
        for message in repaired_messages(audit, (row[2:] for row in stream)):
            whole.update((joint + message).encode())
            joint = "\n"
        done.append((conv_id, whole.hexdigest()))
        if len(done) == 10_000:
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
            done = []
    yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])


def repaired(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``rows`` (conv_id, turn, role, text).

    Rows count in the order of their turn, null first, then of role and text. A row's first fault counts: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (the text doesn't end a sentence). ``gaps`` are turns
    missing between the first and last, ``illegal`` neighbours that may not follow each other. Blank and repeated rows
    must be deleted. ``audit`` has the edits in order, ``repaired_sha256`` is the digest of the repaired messages.

    Null roles and texts read as one space. Rows without a conv_id are left out. Conversations that only the table
    ``conversations`` (conv_id) names have no faults and nothing to repair. An empty table gives no rows otherwise.
    Other columns are ignored. A conversation can be as long as its audit fits in one value.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit(" ")), F.coalesce(F.col("text").cast("string"), F.lit(" "))
    said = F.unhex(F.md5(F.concat_ws("\0", role, text)))
    rows = rows.where("conv_id is not null").select("conv_id", F.struct(F.col("turn").isNotNull().alias("given"), "turn").alias("at"),
                                                   role.alias("role"), text.alias("text"), said.alias("said"))
    order = ["conv_id", "at", "role", "said"]
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    lines = rows.select(*order, (end == "").alias("blank"), (~end.isin("", ".", "!", "?")).alias("cut_off")) \
        .groupBy(*order, "blank", "cut_off").agg(F.count("*").alias("copies"))
    first = lines.groupBy("conv_id", "said").agg(F.min("at").alias("first"))
    lines = lines.join(first, ["conv_id", "said"]).withColumn("repeats", F.col("copies") - (F.col("at") == F.col("first")).cast("int"))

    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin(*SOUND[:3]), initial).otherwise(SOUND[3])
    gone = F.translate(letter, SOUND, GONE)
    own = F.when(F.col("blank") | (F.col("repeats") == F.col("copies")), gone) \
        .when(F.col("cut_off"), F.upper(letter)).otherwise(letter)
    letters = lines.select(*order, F.concat(own, F.repeat(gone, (F.col("copies") - 1).cast("int"))).alias("letters"))

    def written_down(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, batch in enumerate(batches):
            parts = batch.groupby("conv_id", sort=False)["letters"].agg("".join).reset_index()
            yield parts.assign(task=TaskContext.get().partitionId(), batch=number)

    id_type = rows.schema["conv_id"].dataType.simpleString()
    parts = letters.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "letters") \
        .mapInPandas(written_down, f"conv_id {id_type}, letters string, task int, batch int")
    sequences = parts.groupBy("conv_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("task", "batch", "letters"))), lambda p: p["letters"]), "").alias("sequence"))

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one_way_out = str.maketrans(GONE, GONE[0] * len(GONE))
            found = list(Grammar([s.translate(one_way_out) for s in batch["sequence"]]).repairs())
            yield batch.assign(illegal=batch["sequence"].map(misplaced), cost=[c for c, _ in found], audit=[a for _, a in found])

    sequences = sequences.checkpoint()
    solutions = sequences.select("sequence").distinct().mapInPandas(solved, "sequence string, illegal long, cost long, audit string")
    audits = sequences.join(solutions, "sequence").drop("sequence").checkpoint()

    blank = F.when(F.col("blank"), F.col("copies")).otherwise(0)
    again = F.when(~F.col("blank"), F.col("repeats")).otherwise(0)
    cut_off = F.when(F.col("cut_off"), F.col("copies") - F.col("repeats")).otherwise(0)
    turn = F.col("at.turn")
    faults = lines.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"),
        F.sum(blank).alias("blank"), F.sum(again).alias("duplicate"), F.sum(cut_off).alias("truncated"))
    nothing = F.lit(None)
    digests = audits.select("conv_id", "audit", *[nothing.cast(rows.schema[c].dataType).alias(c) for c in ("at", "role", "said", "text")]) \
        .unionByName(rows.withColumn("audit", nothing.cast("string"))).repartition("conv_id") \
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), "at", "role", "said") \
        .select("conv_id", "audit", "role", "text").mapInPandas(_digests, f"conv_id {id_type}, repaired_sha256 string")
    found = faults.join(audits, "conv_id").join(digests, "conv_id")
    if conversations is not None:
        found = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
