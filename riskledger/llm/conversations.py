"""Repair of conversations, so that they read as turns of user and assistant.

A conversation may open with one system turn; after it, user and assistant take turns, the user first
and the assistant last. Rows are kept, given another role or deleted, and empty turns are inserted,
at the least total cost. Blank rows and rows seen before in the conversation have to go.

The cheapest edits come from a table of four states, by what the last turn was. One shuffle brings
each conversation to one task, where Spark sorts it. A first pass reads it from its last row to its
first and carries only the four costs of the rest; each row leaves with its best edits, packed in
one number. A second pass, in reading order, follows them. Neither holds more than a batch of rows,
and what a very long conversation leaves behind lies in Spark's sort, which spills to disk.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: A row that breaks off costs this much more if it stays.
TRUNCATED_COST = 1

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: States by the last turn's role; from each, the role that has to follow.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
STATE_AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

WHITE_SPACE = " \t\n\v\f\r"

Step = tuple[int, str]


def _with_inserts(steps: list[Step | None]) -> list[Step]:
    """The best cost and edits from each state when empty turns may come before the given steps."""
    best = []
    for state in FOLLOWS:
        options, at = [], state
        # Three inserted turns lead to a state that one inserted turn leads to as well.
        for count in range(3):
            if steps[at] is not None:
                cost, edits = steps[at]
                options.append((count * COSTS[INSERT] + cost, INSERT * count + edits))
            at = STATE_AFTER[FOLLOWS[at]]
        best.append(min(options))
    return best


#: Cost and edits behind the last row: a conversation ends before its first turn or after an assistant's.
ENDING = _with_inserts([(0, "") if state in (START, AFTER_ASSISTANT) else None for state in FOLLOWS])
ENDING_COSTS = tuple(cost for cost, _ in ENDING)


@cache
def _best_edits(initial: str, problem: str | None, rest: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """For each state before a row: the cost from there on, and the edits up to and at the row.

    ``rest`` is what all rows behind it cost from each state. Costs are given less the least of them.
    Among equal costs the edits that come first in ASCII order win; no choice of edits from
    one state begins with another, so this row's letters decide.
    """
    steps: list[Step | None] = []
    for state in FOLLOWS:
        options = [(COSTS[DELETE] + rest[state], DELETE)]
        if problem not in (BLANK, DUPLICATE):
            stay = TRUNCATED_COST if problem == TRUNCATED else 0
            if initial == FOLLOWS[state] or (initial, state) == ("s", START):
                options.append((COSTS[KEEP] + stay + rest[STATE_AFTER[initial]], KEEP))
            options.append((COSTS[REROLE] + stay + rest[STATE_AFTER[FOLLOWS[state]]], REROLE))
        steps.append(min(options))
    costs, edits = zip(*_with_inserts(steps))
    return tuple(cost - min(costs) for cost in costs), edits


#: What can happen before and at one row: up to two inserted turns, then an edit of the row.
STEPS = [INSERT * count + edit for count in range(3) for edit in (DELETE, KEEP, REROLE)]


def _from_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's place from the end and its best step by state, one decimal digit for each."""
    conversation, rest, place = object(), ENDING_COSTS, 0
    for batch in batches:
        places, steps = [], []
        for own, initial, problem in zip(*(batch[name].to_pylist() for name in ("conversation", "initial", "problem"))):
            if own != conversation:
                conversation, rest, place = own, ENDING_COSTS, 0
            rest, edits = _best_edits(initial, problem, rest)
            place += 1
            places.append(place)
            steps.append(sum(STEPS.index(edit) * 10**state for state, edit in enumerate(edits)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(places, pa.int64()), pa.array(steps, pa.int64())],
            [*batch.schema.names, "from_end", "steps"],
        )


@cache
def _follow(state: int, steps: int, initial: str, is_last: bool) -> tuple[list[tuple[str, str | None]], int]:
    """The edits that a row's steps hold for a state, each with the role it gives, and the state after them.

    Kept and deleted rows are given no role.
    """
    made = []

    def apply(edits: str) -> None:
        nonlocal state
        for edit in edits:
            made.append((edit, ROLES[FOLLOWS[state]] if edit in (REROLE, INSERT) else None))
            if edit != DELETE:
                state = STATE_AFTER[initial if edit == KEEP else FOLLOWS[state]]

    apply(STEPS[steps // 10**state % 10])
    if is_last:
        apply(ENDING[state][1])
    return made, state


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the best edits from the first row on; inserted turns become rows of their own."""
    conversation, state = object(), START
    for batch in batches:
        source, edits, roles = [], [], []
        columns = (batch[name].to_pylist() for name in ("conversation", "steps", "initial", "from_end"))
        for row, (own, steps, initial, from_end) in enumerate(zip(*columns)):
            if own != conversation:
                conversation, state = own, START
            made, state = _follow(state, steps, initial, from_end == 1)
            for edit, role in made:
                source.append(row)
                edits.append(edit)
                roles.append(role)
        rows, edit = batch.take(pa.array(source, pa.int64())), pa.array(edits, pa.string())
        is_new = pc.equal(edit, INSERT)
        old = {name: pc.if_else(is_new, pa.scalar(None, rows[name].type), rows[name]) for name in ("turn", "role", "problem")}
        new_role = pc.if_else(pc.equal(edit, KEEP), rows["role"], pa.array(roles, pa.string()))
        text = pc.if_else(is_new, "", rows["text"])
        yield pa.RecordBatch.from_pydict(
            {"conversation": rows["conversation"], **old, "text": text, "edit": edit, "new_role": new_role}
        )


def _problem(copy: Column) -> Column:
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    return F.when(last == "", BLANK).when(copy > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)


def plan_repairs(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest edits that make every conversation regular, one row for each edit.

    Returns ``conversation``, ``turn``, ``role``, ``text``, ``problem`` (blank, duplicate or truncated, the
    first that holds), ``edit`` (K keep, R give another role, D delete, I insert an empty turn) and
    ``new_role``, which is null for deleted rows. An inserted turn has no turn number and no old role.
    Rows of one conversation are in one partition, one after the other, in reading order: by turn with
    nulls first, then by role and text. Null roles and texts count as one space. Rows with a null
    conversation form one conversation. Among equally cheap edits, those whose letters come first count.
    """
    blank = F.lit(" ")
    rows = rows.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), blank).alias("role"),
        F.coalesce(F.col(text), blank).alias("text"),
    )
    # Every later step needs a conversation in one task, so this is the only shuffle.
    placed = rows.repartition("conversation")
    alike = Window.partitionBy("conversation", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    placed = placed.withColumn("copy", F.row_number().over(alike))
    placed = placed.withColumn("problem", _problem(F.col("copy"))).withColumn("initial", F.substring("role", 1, 1))
    backwards = placed.sortWithinPartitions("conversation", *[F.desc_nulls_last(c) for c in ("turn", "role", "text", "copy")])
    schema = backwards.drop("copy").schema
    stepped = backwards.drop("copy").mapInArrow(_from_the_end, schema.add("from_end", "long").add("steps", "long"))
    forwards = stepped.sortWithinPartitions("conversation", F.desc("from_end"))
    kind = {field.name: field.dataType.simpleString() for field in schema}
    planned = forwards.mapInArrow(
        _in_order,
        f"conversation {kind['conversation']}, turn {kind['turn']}, role string, problem string, text string, "
        "edit string, new_role string",
    )
    return planned.withColumnRenamed("conversation", conversation)


def repaired_turns(plan: DataFrame) -> DataFrame:
    """The turns that a plan leaves, in its order, with their new roles."""
    key = plan.columns[0]
    return plan.filter(F.col("edit") != DELETE).select(key, "turn", F.col("new_role").alias("role"), "text")


class _Summary:
    """Figures of one conversation, taken row by row in reading order."""

    def __init__(self, conversation: object):
        self.conversation = conversation
        self.first_turn = self.last_turn = None
        self.turns = self.illegal = self.cost = 0
        self.problems = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.is_first = hashlib.sha256(), True

    def add(self, turn: int | None, role: str | None, text: str, problem: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if problem == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1
            if problem:
                self.problems[problem] += 1
            self.illegal += self.before is not None and self.before + role[:1] not in LEGAL_PAIRS
            self.before = role[:1]
        if edit != DELETE:
            self.digest.update(f"{'' if self.is_first else chr(10)}{new_role}:{text}".encode())
            self.is_first = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        audit = "".join(self.audit)
        return (self.conversation, gaps, *self.problems.values(), self.illegal, self.cost, audit, self.digest.hexdigest())


SUMMARY_COLUMNS = {
    "gaps": "long",
    BLANK: "long",
    DUPLICATE: "long",
    TRUNCATED: "long",
    "illegal": "long",
    "cost": "long",
    "audit": "string",
    "repaired_sha256": "string",
}


def summarise_repairs(plan: DataFrame) -> DataFrame:
    """One row for each conversation of a plan, read in the plan's own order.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: rows with
    that problem; illegal: neighbouring rows whose roles do not follow one another; cost and audit:
    total cost and letters of the edits; repaired_sha256: digest of the repaired role:text lines.
    """
    key = plan.columns[0]
    names = [key, "turn", "role", "text", "problem", "edit", "new_role"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for own, rows in itertools.groupby(zip(*(batch[name].to_pylist() for name in names)), lambda row: row[0]):
                if current is None or own != current.conversation:
                    done += [current.row()] if current else []
                    current = _Summary(own)
                for row in rows:
                    current.add(*row[1:])
            yield summaries(done, batch[key].type)
        if current:
            yield summaries([current.row()], batch[key].type)

    def summaries(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.string() if c in ("audit", "repaired_sha256") else pa.int64() for c in SUMMARY_COLUMNS]]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [key, *SUMMARY_COLUMNS])

    columns = ", ".join(f"{name} {kind}" for name, kind in SUMMARY_COLUMNS.items())
    return plan.select(*names).mapInArrow(summed, f"`{key}` {plan.schema[key].dataType.simpleString()}, {columns}")
