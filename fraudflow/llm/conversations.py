"""Repair the turns of conversations with the cheapest edits.

A training conversation is an optional system turn, then pairs of user and assistant turns. Turns are kept, get
another role or go, and empty ones are put in, at the least total cost. What the rest of a conversation costs
depends on four states: nothing said yet, or who spoke last. Walking back from the end, only the cost vectors
between blocks of turns are stored. Walking forward, each block computes its own vectors again and emits its edits.
With blocks of the square root of a conversation's length, a task holds no more than that many vectors or turns.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType

from fraudflow.llm.stage import staged

# Turns of a block: the square root of 16 million turns. Longer conversations work too, with more blocks.
BLOCK_TURNS = 4096
SPACES = " \t\n\x0b\f\r"
ROLES = "sua"  # first letters of system, user and assistant
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, REROLE, LEAVE_TRUNCATED = 4, 3, 3, 3

# States: nothing yet, after a system, a user and an assistant turn; the state after the only turn that fits; and the
# cost of a good end.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
END = (0, 2 * INSERT, INSERT, 0)

SPEAKERS = ("", "system", "user", "assistant")
COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]

Costs = tuple[int, ...]


def _kept(role: str, state: int) -> int | None:
    """The state after keeping a turn of this role, or None if it does not fit."""
    if role == "s":
        return SYSTEM if state == START else None
    return FOLLOWS[state] if role and role == ".sua"[FOLLOWS[state]] else None


class Edits:
    """The steps of the dynamic program, remembered: symbols and relative costs take few values."""

    def __init__(self):
        self.known: dict[tuple[str, Costs], tuple[int, Costs, tuple]] = {}

    def back(self, symbol: str, after: Costs) -> tuple[int, Costs, tuple]:
        """From the costs after a turn: how much all grow, the costs before it less that, and per state the least of
        the cheapest edits up to and with this turn and the state they lead to."""
        key = symbol, after
        if key not in self.known:
            self.known[key] = self._solve(symbol, after)
        return self.known[key]

    def _solve(self, symbol: str, after: Costs) -> tuple[int, Costs, tuple]:
        role, fault = divmod(ord(symbol) - ord("a"), 4)
        role = (*ROLES, "")[role]
        options = []
        for state in range(4):
            own = [(DELETE + after[state], "D", state)]
            if fault not in (BLANK, DUPLICATE):
                cost = LEAVE_TRUNCATED if fault == TRUNCATED else 0
                if _kept(role, state) is not None:
                    own.append((cost + after[_kept(role, state)], "K", _kept(role, state)))
                own.append((cost + REROLE + after[FOLLOWS[state]], "R", FOLLOWS[state]))
            options.append(own)
        # Up to two turns can be worth putting in before this one; more would only repeat a state.
        for _ in range(2):
            options = [[*own, *((INSERT + cost, "I" + edits, last) for cost, edits, last in options[FOLLOWS[state]])]
                       for state, own in enumerate(options)]
        best = [min(own) for own in options]
        least = min(cost for cost, _, _ in best)
        return least, tuple(cost - least for cost, _, _ in best), tuple((edits, last) for _, edits, last in best)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Per turn: ``conv_id``, ``turn``, ``place`` (a number that rises in the order of the conversation), ``own`` (a hash of
    role and text) and ``symbol``, a letter for role and fault.

    Turns are dealt by ranges of conversation and turn, so a long conversation spreads over tasks.
    """
    text = F.rtrim("text", F.lit(SPACES))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(*".!?"), FINE).otherwise(TRUNCATED)
    role = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    role = F.when((F.col("role") == "") | (role == 0), len(ROLES)).otherwise(role - 1)
    placed = (turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
              .select("conv_id", "turn", F.xxhash64("role", "text").alias("own"), (role * 4 + fault).alias("code"),
                      F.monotonically_increasing_id().alias("place")))
    placed = staged(placed, "placed-turns")
    first = placed.groupBy("conv_id", "own").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    code = F.when(F.col("first") | (F.col("code") % 4 == BLANK), F.col("code")).otherwise(
        F.col("code") - F.col("code") % 4 + DUPLICATE)
    return placed.join(first, "place", "left").select("conv_id", "turn", "place", F.char(code + ord("a")).alias("symbol"))


def cheapest_edits(ordered: DataFrame) -> DataFrame:
    """Per block of a conversation's turns: ``conv_id``, ``block``, ``turn`` (of its first row), ``edits`` and its counts
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles do not follow each other) and ``cost``.

    Edits are letters: K keeps a turn, R gives it the role that fits, D deletes it, I puts an empty turn in before it
    (or, in the last block, at the end). Of the cheapest sequences the alphabetically first is taken.
    """
    row = F.struct("place", "turn", "symbol")
    blocks = (ordered.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"))
              .agg(F.sort_array(F.collect_list(row)).alias("rows"))
              .select("conv_id", "block", F.col("rows")[0]["turn"].alias("turn"),
                      F.array_join(F.transform("rows", lambda one: one["symbol"]), "").alias("symbols")))
    schema = blocks.schema.add("ahead", ArrayType(LongType())).add("last", "boolean")

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, current, costs = Edits(), None, END
        for batch in batches:
            ahead, last = [], []
            for conversation, symbols in zip(batch["conv_id"].to_pylist(), batch["symbols"].to_pylist()):
                last.append((conversation,) != current)
                if last[-1]:
                    current, costs = (conversation,), END
                ahead.append(costs)
                for symbol in reversed(symbols):
                    _, costs, _ = steps.back(symbol, costs)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ahead, pa.list_(pa.int64())), pa.array(last)],
                                             schema.names)

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, current, state, before = Edits(), None, START, -1
        for batch in batches:
            made, measured = [], []
            for conversation, symbols, ahead, last in zip(*(batch[name].to_pylist() for name in (
                    "conv_id", "symbols", "ahead", "last"))):
                if (conversation,) != current:
                    current, state, before = (conversation,), START, -1
                costs, choices, begun = tuple(ahead), [], state
                grown = 0
                for symbol in reversed(symbols):
                    least, costs, choice = steps.back(symbol, costs)
                    grown += least
                    choices.append(choice)
                edits = []
                for choice in reversed(choices):
                    letters, state = choice[state]
                    edits.append(letters)
                # What this block costs is what the whole rest costs at its start less what is left at its end.
                cost = grown + costs[begun] - ahead[state]
                if last:
                    edits.append("I" * (END[state] // INSERT))
                    cost += END[state]
                made.append("".join(edits))
                codes = np.frombuffer(symbols.encode(), np.uint8) - ord("a")
                roles = np.append(before, codes // 4)
                legal = np.isin(roles[:-1] * 4 + roles[1:], [1, 6, 9])  # system-user, user-assistant, assistant-user
                measured.append([*(int((codes % 4 == fault).sum()) for fault in (BLANK, DUPLICATE, TRUNCATED)),
                                 int((~legal & (roles[:-1] >= 0)).sum()), cost])
                before = int(roles[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["block"], batch["turn"], pa.array(made, pa.string()),
                 *(pa.array([row[k] for row in measured], pa.int64()) for k in range(len(COUNTS)))],
                ["conv_id", "block", "turn", "edits", *COUNTS])

    out = blocks.select("conv_id", "block", "turn").schema.add("edits", "string")
    for name in COUNTS:
        out = out.add(name, "long")
    stored = blocks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block")).mapInArrow(back, schema)
    return stored.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(forward, out)


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns with their ``edit``: another role, or neither role nor text if deleted, and the turns put in.

    Rows of a conversation come out together and in order, so a ``mapInArrow`` that follows can read them as a stream.
    """
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("edits"),
                        F.lit(None).cast("long").alias("block"))
    none = F.lit(None).cast("string")
    marks = edits.select("conv_id", "turn", none.alias("role"), none.alias("text"), "edits", "block")
    # The edits of a block come before the rows of its first turn.
    order = ["conv_id", "turn", F.col("block").isNull(), "block", "role", "text"]
    schema = turns.select("conv_id", "turn").schema.add("edit", "string").add("role", "string").add("text", "string")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, state = None, deque(), START
        for batch in batches:
            out = []
            for conversation, turn, role, text, letters, _ in zip(*(column.to_pylist() for column in batch.columns)):
                if (conversation,) != current:
                    out += put_in(current, len(waiting), state)
                    current, state = (conversation,), START
                    waiting.clear()
                if letters is not None:
                    waiting.extend(letters)
                    continue
                new = 0
                while (letter := waiting.popleft()) == "I":
                    new += 1
                out += put_in(current, new, state)
                for _ in range(new):
                    state = FOLLOWS[state]
                if letter == "D":
                    role = text = None
                elif letter == "K":
                    state = _kept(role[0], state)
                else:
                    state = FOLLOWS[state]
                    role = SPEAKERS[state]
                out.append((conversation, turn, letter, role, text))
            yield table(out)
        yield table(put_in(current, len(waiting), state))

    def put_in(conversation: tuple | None, count: int, state: int) -> list[tuple]:
        made = []
        for _ in range(count):
            state = FOLLOWS[state]
            made.append((*conversation, None, "I", SPEAKERS[state], ""))
        return made

    arrow = to_arrow_schema(schema)

    def table(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], field.type) for k, field in enumerate(arrow)],
                                          schema=arrow)

    return rows.unionAll(marks).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(edit, schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns (conv_id, turn, edit, role, text) and, per block of turns, the edits and counts of faults.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, and a null role or text counts as one
    space. Turns follow each other by number (nulls first), then by role and text. A turn is blank without any
    character but white space, else a duplicate if an earlier one has its role and text, else truncated unless it
    ends in a full stop, question or exclamation mark. Blank and duplicate turns have to go (4), a truncated one may
    stay for 3, and a new role or a new empty turn costs 3. The result is empty or has the first letters s, u and a of
    its roles in the order ``s?(ua)+``.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    edits = staged(cheapest_edits(ordered_turns(turns)), "turn-edits")
    return apply_edits(turns, edits), edits


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the letters of its edits (``audit``) and the SHA-256 of its lines ``role:text``.

    ``repaired`` comes straight from ``apply_edits``. A conversation is read as a stream, whatever its length.
    """
    schema = repaired.select("conv_id").schema.add("audit", "string").add("repaired_sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, letters, lines, begun = None, [], hashlib.sha256(), False
        for batch in batches:
            done = []
            for conversation, edit, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "edit", "role", "text"))):
                if (conversation,) != current:
                    if current:
                        done.append((*current, "".join(letters), lines.hexdigest()))
                    current, letters, lines, begun = (conversation,), [], hashlib.sha256(), False
                letters.append(edit)
                if edit != "D":
                    lines.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                    begun = True
            yield table(done, batch)
        if current:
            yield table([(*current, "".join(letters), lines.hexdigest())], batch)

    def table(done: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in done], batch["conv_id"].type),
                                           *(pa.array([row[k] for row in done], pa.string()) for k in (1, 2))], schema.names)

    return repaired.mapInArrow(digest, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers (``gaps``), faults, the cost and letters of its edits and the digest of
    what they leave."""
    repaired, edits = repair_conversations(turns)
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    counts = edits.groupBy("conv_id").agg(*[F.sum(name).alias(name) for name in COUNTS])
    parts = (conversation_digests(repaired).unionByName(counts, allowMissingColumns=True)
             .unionByName(numbers, allowMissingColumns=True))
    columns = ["gaps", *COUNTS, "audit", "repaired_sha256"]
    return parts.groupBy("conv_id").agg(*[F.max(name).alias(name) for name in columns])
