"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation has an optional system turn and then user and assistant turns in
alternation.  Turns are kept, given another role, deleted or inserted so that the edits
cost as little as possible: a shortest path through the four states below.

A conversation of any length is cut into chunks that are worked on side by side.  Each
chunk is run backwards from guessed costs at its end.  Where the chunk after it then turns
out to begin with other costs, only its last turns are run again, until costs differ from
those found before by a constant, which changes no decision.  Edits are then read off
forwards from every state a chunk may begin in, and joined where the chunks meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

CHUNK_ROWS = 200_000

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_WANTED = "uuau"
_UNKNOWN_END = bytes(4)
_END = bytes([0, 2 * INSERT, INSERT, 0])


def _edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: letter, cost and next state, least letter first.

    ``code`` is the initial of the turn's role, or ``-`` for another role; a capital if the
    text is cut short, ``x`` if the turn must go.  Small letters give the assistant role.
    """
    found = [("D", DELETE, state)]
    if code == "x":
        return found
    price = TRUNCATED if code.isupper() or code == "+" else 0
    if code.lower() in _NEXT[state]:
        found.append(("K", price, _NEXT[state][code.lower()]))
    wanted = _WANTED[state]
    found.append(("R" if wanted == "u" else "r", price + REROLE, _NEXT[state][wanted]))
    return found


@lru_cache(maxsize=None)
def _costs(after: bytes, code: str) -> tuple[int, ...]:
    """Least cost from each state before a turn, given the costs after it."""
    costs = [min(cost + after[to] for _, cost, to in _edits(code, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state][_WANTED[state]]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def _before(after: bytes, code: str) -> bytes:
    """The costs before a turn less the smallest of them."""
    costs = _costs(after, code)
    return bytes(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def _chosen(after: bytes, code: str, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, the least in ASCII order, and the state then."""
    costs, letters = _costs(after, code), ""
    while True:
        options = _edits(code, state)
        wanted = _WANTED[state]
        options.insert(1, ("I" if wanted == "u" else "i", INSERT, _NEXT[state][wanted]))
        letter, to = next((letter, to) for letter, cost, to in options
                          if costs[state] == cost + (costs if letter in "Ii" else after)[to])
        letters, state = letters + letter, to
        if letter not in "Ii":
            return letters, state


def run_backwards(codes: str, end: bytes, known: bytes | None = None) -> bytes:
    """Costs before each turn and at the end, four bytes each.

    ``known`` has those found from another end: where the two meet, the rest stays.
    """
    found = [end]
    for at in range(len(codes) - 1, -1, -1):
        end = _before(end, codes[at])
        if known is not None and known[4 * at:4 * at + 4] == end:
            return known[:4 * at + 4] + b"".join(reversed(found))
        found.append(end)
    return b"".join(reversed(found))


def read_forwards(codes: str, costs: bytes, state: int, last: bool) -> tuple[str, int]:
    """The edits of a chunk that begins in ``state``, and the state it ends in."""
    letters = []
    for at, code in enumerate(codes):
        done, state = _chosen(costs[4 * at + 4:4 * at + 8], code, state)
        letters.append(done)
    while last and _END[state]:
        letters.append("I" if _WANTED[state] == "u" else "i")
        state = _NEXT[state][_WANTED[state]]
    return "".join(letters), state


def _run_chunks(chunks: DataFrame) -> DataFrame:
    """Run chunks (conv_id, chunk, start, codes, costs, end) whose ``end`` isn't that of ``costs``."""
    schema = chunks.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            rows["costs"] = [known if known and known[-4:] == end else run_backwards(codes, end, known)
                             for codes, known, end in zip(rows["codes"], rows["costs"], rows["end"])]
            yield pa.RecordBatch.from_pydict(rows, schema=batch.schema)

    return chunks.mapInArrow(run, schema)


def _read_chunks(chunks: DataFrame) -> DataFrame:
    """``edits`` and ``ends``: what each chunk does and where it ends, for each state it may begin in."""
    schema = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int32()), ("start", pa.int64()),
                        ("edits", pa.list_(pa.string())), ("ends", pa.list_(pa.int32()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            ways = [[read_forwards(codes, costs, state, last) for state in range(1 if first else 4)]
                    for codes, costs, first, last in zip(rows["codes"], rows["costs"], rows["first"], rows["last"])]
            yield pa.RecordBatch.from_pydict({
                **{name: rows[name] for name in ("conv_id", "chunk", "start")},
                "edits": [[letters for letters, _ in way] for way in ways],
                "ends": [[state for _, state in way] for way in ways]}, schema=schema)

    return (chunks.select("conv_id", "chunk", "start", "codes", "costs", "first", "last")
            .mapInArrow(read, "conv_id long, chunk int, start long, edits array<string>, ends array<int>"))


def _bare(text: str) -> Column:
    return F.rtrim(F.col(text), F.lit(WHITE_SPACE))


def _ordered(turns: DataFrame, chunk_rows: int) -> DataFrame:
    """Turns with their ``place`` over all conversations; places of one chunk are consecutive."""
    chunks = max(turns.sparkSession.sparkContext.defaultParallelism, -(-turns.count() // chunk_rows))
    # Copies of one row may be many, so their order is fixed too.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    text = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("copy"))
    placed = text.repartitionByRange(chunks, *order).sortWithinPartitions(*order)
    return stored(placed.drop("copy").withColumn("place", F.monotonically_increasing_id()), "turns")


def _faults(placed: DataFrame) -> DataFrame:
    """``fault`` of each place: blank, duplicate of an earlier turn, truncated, or null."""
    said = placed.select(
        "conv_id", "place", F.md5(F.concat_ws("\n", F.length("role").cast("string"), "role", "text")).alias("said"),
        F.left("role", F.lit(1)).alias("initial"),
        F.when(_bare("text") == "", "blank")
        .when(~F.right(_bare("text"), F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    first = said.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    return stored(said.drop("said").join(first, "place", "left").withColumn(
        "fault", F.when((F.col("fault") == "blank") | F.col("first"), F.col("fault"))
        .when(F.col("first").isNull(), "duplicate")).drop("first"), "faults")


def _chunks(faults: DataFrame) -> DataFrame:
    """Chunks of conversations with one letter a turn in ``codes``."""
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.translate(initial, "sua-", "SUA+")).otherwise(initial))
    turns = F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))
    found = (faults.groupBy("conv_id", F.shiftright("place", 33).cast("int").alias("chunk"))
             .agg(F.min("place").alias("start"), F.array_join(F.transform(turns, lambda t: t["code"]), "").alias("codes")))
    along = Window.partitionBy("conv_id").orderBy("chunk")
    return (found.withColumn("first", F.lag("chunk").over(along).isNull())
            .withColumn("last", F.lead("chunk").over(along).isNull())
            .withColumn("costs", F.lit(None).cast("binary"))
            .withColumn("end", F.when(F.col("last"), F.lit(_END)).otherwise(F.lit(_UNKNOWN_END))))


def _edits_by_place(faults: DataFrame) -> DataFrame:
    """``place`` and the cheapest ``edits`` up to and with the turn there."""
    chunks = stored(_run_chunks(_chunks(faults)), "chunks")
    whole = F.col("first") & F.col("last")
    divided = chunks.where(~whole)
    along = Window.partitionBy("conv_id").orderBy("chunk")
    while True:
        divided = divided.withColumn("end", F.coalesce(F.lead(F.substring("costs", 1, 4)).over(along), "end"))
        if divided.where(F.col("end") != F.substring("costs", -4, 4)).isEmpty():
            break
        divided = stored(_run_chunks(divided), "chunks")
    ways = stored(_read_chunks(chunks.where(whole).unionByName(divided)), "edits")
    # The state each chunk of a divided conversation begins in: one small row a chunk.
    steps = F.sort_array(F.collect_list(F.struct("chunk", "start", "ends")))
    states = F.aggregate("steps", F.array(F.lit(0)), lambda found, step: F.concat(
        found, F.array(F.get(step["ends"], F.element_at(found, -1)))))
    begins = (ways.join(divided.select("start"), "start").groupBy("conv_id").agg(steps.alias("steps"))
              .select(F.explode(F.arrays_zip(F.col("steps.start").alias("start"), states.alias("state"))).alias("b"))
              .select("b.start", "b.state").where("start is not null"))
    edits = ways.join(begins, "start", "left").select(
        "start", F.get("edits", F.coalesce("state", F.lit(0))).alias("edits"))
    by_turn = F.regexp_extract_all("edits", F.lit("[Ii]*[^Ii](?:[Ii]+$)?"), F.lit(0))
    return edits.select("start", F.posexplode(by_turn).alias("at", "edits")).select((F.col("start") + F.col("at")).alias("place"), "edits")


def repair_conversations(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """All ``turns`` (conv_id, turn, role, text) with the ``fault`` and ``edits`` of each.

    Turns are taken by number, null numbers first and equal ones in order of role and text;
    ``place`` has that order.  Null roles and texts count as empty.  Faults are ``blank``
    texts, a ``duplicate`` of an earlier turn of the conversation, and ``truncated`` texts,
    which end in none of ``.!?``; the first that holds counts.

    ``edits`` has one letter for each edit up to and with the turn, and for the last turn also
    after it: ``K`` keeps the turn, ``D`` deletes it, ``R`` and ``r`` make it a user or an
    assistant turn, ``I`` and ``i`` insert an empty one.  Of equally cheap edits, those least
    in ASCII order as capitals are taken.
    """
    placed = _ordered(turns, chunk_rows)
    faults = _faults(placed)
    found = faults.select("place", "fault").join(_edits_by_place(faults), "place")
    return placed.join(found, "place")


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns that are left after the edits, by ``place`` and ``step``: conv_id, role, text."""
    letter = F.col("letter")
    role = F.when(letter == "K", F.col("role")).when(letter.isin("R", "I"), "user").otherwise("assistant")
    return (repaired.select("*", F.posexplode(F.split("edits", "")).alias("step", "letter")).where("letter not in ('D', '')")
            .select("conv_id", "place", "step", role.alias("role"), F.when(F.upper(letter) == "I", "").otherwise(F.col("text")).alias("text")))


class _Summary:
    """Counts and digest of one conversation, turn by turn."""

    def __init__(self):
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.least = self.latest = self.initial = None
        self.numbers = 0
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str) -> None:
        if turn is not None and turn != self.latest:
            self.least = turn if self.least is None else self.least
            self.latest, self.numbers = turn, self.numbers + 1
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = role[:1]
        self.audit.append(edits.upper())
        for letter in edits:
            self.counts["cost"] += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[letter.upper()]
            if letter in "KRr" and fault == "truncated":
                self.counts["cost"] += TRUNCATED
            if letter != "D":
                new_role = role if letter == "K" else "user" if letter in "RI" else "assistant"
                line = f"{new_role}:{'' if letter in 'Ii' else text}"
                self.digest.update(f"\n{line}".encode() if self.lines else line.encode())
                self.lines += 1

    def row(self, conv_id: int) -> dict:
        gaps = self.latest - self.least + 1 - self.numbers if self.numbers else 0
        return {"conv_id": conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.audit),
                "repaired_sha256": self.digest.hexdigest()}


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost and digest of its repair.

    ``illegal`` counts neighbours whose roles can't follow each other.  ``repaired_sha256`` is of
    the repaired turns as ``role:text`` lines.  A digest takes its text in order, so one task
    reads a conversation's turns; it holds one batch of them at a time.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            rows = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conv_id != current:
                    if summary is not None:
                        rows.append(summary.row(current))
                    current, summary = conv_id, _Summary()
                summary.add(*turn)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if summary is not None:
            yield pa.RecordBatch.from_pylist([summary.row(current)], schema=schema)

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "turn", "role", "text", "fault", "edits")
            .mapInArrow(summarise, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string, repaired_sha256 string"))
