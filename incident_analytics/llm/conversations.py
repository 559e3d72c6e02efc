"""Repair of conversations whose turns are missing, repeated, blank, cut off or under the wrong role.

A repaired conversation is empty or reads: at most one system turn, then user and assistant in
turn, ending with the assistant. Every turn of the source is kept (K), given the role that is due
(R) or deleted (D), and turns without text are inserted (I); the audit is the string of these
letters. Of the cheapest audits the first in alphabetical order is taken.

An audit is a path through four states, named after the last turn written (none, system, user,
assistant). It is found by divide and conquer in linear space: costs from the front and costs from
the back meet in the middle, the best crossing state splits the task in two, and so on. Long
conversations are cut into chunks first. Each chunk gives a four-by-four table of costs, the chunks'
boundary states follow from these tables alone, and then every chunk is solved by itself.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.llm.storage import saved

#: Edit costs. A kept or re-roled turn whose text is cut off costs CUT_OFF more.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Rows of a chunk: 2 to the power of this.
CHUNK_BITS = 10

NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = ["", "system", "user", "assistant"]
#: The state after the user or assistant turn that is due in each state.
DUE = [USER, USER, ASSISTANT, USER]
#: What must follow the last turn for the conversation to be complete.
ENDINGS = ["", "II", "I", ""]
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

#: A turn is coded by one letter: role initial (other roles last), then sound, cut off or to be deleted.
INITIALS, FAULTS = "sua-", "kcd"
BLANK_CLASS = r"\x20\x09-\x0D"
WORD = re.compile("I*[KRD]")
FAR = 1 << 60


def code(initial: str, fault: str) -> str:
    return chr(65 + 3 * INITIALS.index(initial) + FAULTS.index(fault))


def _steps(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """``(from, to, cost, word)``: the best way past one turn between any two states.

    A word is some insertions followed by what happens to the turn, so no word begins another
    one and audits over the same turns compare word by word.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for inserted in range(3):
            ways = [(state, DELETE, "D")]
            if fault != "d":
                extra = CUT_OFF if fault == "c" else 0
                ways.append((DUE[state], REROLE + extra, "R"))
                if initial == "s" and state == NONE:
                    ways.append((SYSTEM, extra, "K"))
                if initial == "ua"[DUE[state] - USER]:
                    ways.append((DUE[state], extra, "K"))
            for end, cost, letter in ways:
                way = (cost + INSERT * inserted, "I" * inserted + letter)
                best[start, end] = min(best.get((start, end), way), way)
            state = DUE[state]
    return [(*ends, *way) for ends, way in best.items()]


STEPS = {code(i, f): _steps(i, f) for i in INITIALS for f in FAULTS}


@functools.lru_cache(maxsize=200_000)
def forward(codes: str, start: int) -> tuple[tuple[int, int], ...]:
    """For each state after ``codes``: the least cost from ``start``, and the place of its audit in alphabetical order."""
    here = [(FAR, 0)] * 4
    here[start] = (0, 0)
    for letter in codes:
        found: list = [None] * 4
        for a, b, cost, word in STEPS[letter]:
            if here[a][0] < FAR:
                way = (here[a][0] + cost, here[a][1], word)
                if found[b] is None or way < found[b]:
                    found[b] = way
        order = sorted((way[1:], b) for b, way in enumerate(found) if way)
        here = [(FAR, 0)] * 4
        for place, (_, b) in enumerate(order):
            here[b] = (found[b][0], place)
    return tuple(here)


def backward(codes: str, end: int) -> list[int]:
    """For each state before ``codes``: the least cost to ``end``."""
    there = [FAR] * 4
    there[end] = 0
    for letter in reversed(codes):
        before = [FAR] * 4
        for a, b, cost, _ in STEPS[letter]:
            before[a] = min(before[a], cost + there[b])
        there = before
    return there


@functools.lru_cache(maxsize=200_000)
def audit_between(codes: str, start: int, end: int) -> str:
    """The first of the cheapest audits that lead from ``start`` to ``end``."""
    if len(codes) == 1:
        return next(word for a, b, _, word in STEPS[codes] if (a, b) == (start, end))
    half = len(codes) // 2
    front, back = forward(codes[:half], start), backward(codes[half:], end)
    crossing = min(range(4), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return audit_between(codes[:half], start, crossing) + audit_between(codes[half:], crossing, end)


def boundary_states(tables: list[list[tuple[tuple[int, int], ...]]]) -> tuple[list[int], int]:
    """The states between chunks, from the first chunk's start to the last one's end, and the cost of all edits."""
    there = [[INSERT * len(x) for x in ENDINGS]]
    for table in reversed(tables):
        there.append([min(table[a][b][0] + there[-1][b] for b in range(4)) for a in range(4)])
    there.reverse()
    states = [NONE]
    for table, after in zip(tables, there[1:]):
        row = table[states[-1]]
        states.append(min(range(4), key=lambda b: (row[b][0] + after[b], row[b][1])))
    return states, there[0][NONE]


class _Repair:
    """One conversation as it is written out: its audit, and a hash of its lines."""

    def __init__(self):
        self.hash, self.first, self.state = hashlib.sha256(), True, NONE
        self.audit, self.illegal, self.cost, self.last = [], 0, 0, ""
        self.words, self.copies, self.next = [], [], 0

    def line(self, role: str, text: str) -> None:
        self.hash.update(("" if self.first else "\n").encode() + f"{role}:{text}".encode())
        self.first = False

    def insert(self, n: int) -> None:
        for _ in range(n):
            self.state = DUE[self.state]
            self.line(ROLE_NAMES[self.state], "")

    def chunk(self, audit: str, copies: list[int], codes: str, ending: str, cost: int) -> None:
        self.finish()
        self.words, self.copies, self.next = WORD.findall(audit), copies, 0
        initials = self.last + "".join(INITIALS[(ord(c) - 65) // 3] for c in codes)
        self.illegal += sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:]))
        self.last, self.ending, self.cost = initials[-1], ending, self.cost + cost

    def until(self, place: int) -> str | None:
        """Apply the words before the turn at ``place``, and return that turn's."""
        while self.next < len(self.words):
            word, copies = self.words[self.next], self.copies[self.next]
            self.audit.append(word + "D" * (copies - 1))
            self.illegal += copies - 1
            self.cost += DELETE * (copies - 1)
            self.insert(len(word) - 1)
            self.next += 1
            if self.next > place:
                return word
        return None

    def turn(self, place: int, role: str, text: str) -> None:
        letter = self.until(place)[-1]
        if letter == "R":
            role = ROLE_NAMES[DUE[self.state]]
        if letter != "D":
            self.state = SYSTEM if role[:1] == "s" else DUE[self.state]
            self.line(role, text)

    def finish(self) -> None:
        self.until(len(self.words))

    def result(self) -> tuple[str, int, int, str]:
        self.finish()
        self.insert(len(self.ending))
        return "".join(self.audit) + self.ending, self.cost, self.illegal, self.hash.hexdigest()


def _chunk_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each chunk's costs and places for every pair of states, as 32 numbers."""
    for batch in batches:
        tables = [[n for start in range(4) for pair in forward(codes, start) for n in pair] for codes in batch.column("codes").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, pa.list_(pa.int64()))], names=[*batch.schema.names, "costs"])


def _conversation_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows in order, each with whether it opens a conversation."""
    last: object = object()
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv"] != last, row
            last = row["conv"]


def _chunk_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the costs by the chunk's first and last state; a conversation's last chunk gets the total cost and the ending."""
    names = ["conv", "chunk", "first", "codes", "copies", "start", "end", "cost", "ending"]

    def solved(chunks: list[dict]) -> pa.RecordBatch:
        tables = [[tuple(zip(c[8 * a : 8 * a + 8 : 2], c[8 * a + 1 : 8 * a + 8 : 2])) for a in range(4)] for c in (x["costs"] for x in chunks)]
        states, cost = boundary_states(tables)
        for x, start, end in zip(chunks, states, states[1:]):
            x |= {"start": start, "end": end, "cost": 0, "ending": ""}
        chunks[-1] |= {"cost": cost, "ending": ENDINGS[states[-1]]}
        return chunks

    def table(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds[n]) for n in names], names=names)

    chunks, done, kinds = [], [], {}

    def typed(batches):
        for batch in batches:
            kinds.update({f.name: f.type for f in batch.schema} | {"start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "ending": pa.string()})
            yield batch

    for opens, row in _conversation_runs(typed(batches)):
        if opens and chunks:
            done += solved(chunks)
            chunks = []
            if len(done) > 5000:
                yield table(done)
                done = []
        chunks.append(row)
    if chunks:
        yield table(done + solved(chunks))


def _chunk_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = zip(*(batch.column(n).to_pylist() for n in ("codes", "start", "end")))
        audits = pa.array([audit_between(*x) for x in ends], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, audits], names=[*batch.schema.names, "audit"])


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its chunks, each followed by the turns that may stay."""
    names = ["conv", "audit", "cost", "illegal", "repaired_sha256"]
    kinds = [None, pa.string(), pa.int64(), pa.int64(), pa.string()]

    def typed(batches):
        for batch in batches:
            kinds[0] = batch.schema.field("conv").type
            yield batch

    repair, conv, done, first = None, None, [], 0

    def table():
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    for opens, row in _conversation_runs(typed(batches)):
        if opens:
            if repair:
                done.append((conv, *repair.result()))
                if len(done) > 5000:
                    yield table()
                    done = []
            repair, conv = _Repair(), row["conv"]
        if row["audit"] is not None:
            first = row["first"]
            repair.chunk(row["audit"], row["copies"], row["codes"], row["ending"], row["cost"])
        else:
            repair.turn(row["first"] - first, row["role"], row["text"])
    if repair:
        done.append((conv, *repair.result()))
        yield table()


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair, and a hash of the repaired text.

    ``gaps`` counts turn numbers missing between the least and the greatest. ``blank``, ``duplicate`` (role and
    text seen earlier) and ``truncated`` (the last visible character ends no sentence) count each turn once, by
    the first that holds. ``illegal`` counts neighbours whose roles can't follow one another. ``cost`` and
    ``audit`` describe the repair, and ``repaired_sha256`` hashes its lines ``role:text``.

    Turns are taken by number, NULL first; turns of one number by role, then text. A NULL role or text counts as one
    space. Rows with a NULL conversation form one conversation. An empty table gives no rows. Other columns are not read.
    Copies of a row are counted before any shuffle, and a long conversation is spread over many tasks; only
    its final hash runs through the kept texts in order, one row at a time.
    """
    id_type = turns.select(conv_col).schema[0].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(" "))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text")
    ).groupBy("conv", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))

    # The first turn that says a thing is found by a hash of what is said, not by sorting texts.
    said = F.sha2(F.concat_ws("\x1f", F.col("conv").isNull().cast("string"), F.col("conv").cast("string"), F.length("role").cast("string"), "role", "text"), 256)
    rows = rows.withColumn("said", said)
    earliest = rows.groupBy("said").agg(F.min(F.struct("turn")).alias("earliest"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{BLANK_CLASS}]"), "blank")
        .when(~F.struct("turn").eqNullSafe(F.col("earliest")), "duplicate")
        .when(~F.col("text").rlike(f"[.!?][{BLANK_CLASS}]*\\z"), "truncated")
        .otherwise("none")
    )
    order = ["conv", "turn", "role", "text"]
    judged = rows.join(earliest, "said").select(*order, "copies", fault.alias("fault"))
    placed = saved(
        judged.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "conversation-turns",
    )

    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    letter = F.char(65 + 3 * kind + F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0))
    chunk = F.shiftright("place", CHUNK_BITS).alias("chunk")
    chunks = (
        placed.select("conv", chunk, F.struct("place", letter.alias("code"), "copies").alias("row"))
        .groupBy("conv", "chunk").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("conv", "chunk", F.col("rows")[0]["place"].alias("first"), F.array_join("rows.code", "").alias("codes"), F.col("rows.copies").alias("copies"))
    )
    columns = f"conv {id_type}, chunk bigint, first bigint, codes string, copies array<bigint>"
    ends = f"{columns}, start int, end int, cost bigint, ending string"
    solved = (
        chunks.mapInArrow(_chunk_tables, f"{columns}, costs array<bigint>")
        .repartition("conv").sortWithinPartitions("conv", "chunk").mapInArrow(_chunk_ends, ends)
        .repartition("conv", "chunk").mapInArrow(_chunk_audits, f"{ends}, audit string").drop("start", "end")
    )
    may_stay = placed.where("fault in ('none', 'truncated')").select("conv", chunk, F.col("place").alias("first"), "role", "text")
    repaired = (
        solved.unionByName(may_stay, allowMissingColumns=True)
        .repartition("conv").sortWithinPartitions("conv", "chunk", F.col("audit").isNull(), "first")
        .mapInArrow(_written, f"conv {id_type}, audit string, cost bigint, illegal bigint, repaired_sha256 string")
    )

    # Every copy of a blank turn is blank; of another turn all copies but the first are duplicates.
    repeats = F.when(F.col("fault") == "blank", 0).when(F.col("fault") == "duplicate", F.col("copies")).otherwise(F.col("copies") - 1)
    counts = placed.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).cast("bigint").alias("blank"), F.sum(repeats).cast("bigint").alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"),
    )
    both = counts.join(repaired.withColumnRenamed("conv", "same"), F.col("conv").eqNullSafe(F.col("same")))
    return both.select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
