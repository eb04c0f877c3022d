"""Repair the structure of conversations at the lowest cost in edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.common import stored
from gridpulse.llm.edit_grammar import ASSISTANT, EMPTY, INSERT, LETTERS, NEXT, SYSTEM, USER, SharedPlans, finish, start
from gridpulse.llm.ordering import numbered

#: Turns of one conversation that travel as one row; a longer conversation has several.
BLOCK_TURNS = 4096
EDITS = "conv_id long, block long, audit string, cost long, illegal long, edits array<struct<place: long, step: int, edit: string, role: string>>"


@dataclass
class Repair:
    """What was wrong with each conversation, and its turns after the repair."""

    report: DataFrame
    turns: DataFrame


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def turn_digest() -> Column:
    """A digest that turns of one conversation share when role and text agree."""
    role, text = _filled("role"), _filled("text")
    return F.md5(F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), F.length(role).cast("string"), F.lit(":"), role, text))


def turn_letters(turns: DataFrame) -> DataFrame:
    """Each turn's ``place`` in the order of all turns, its first fault, and its letter for the repair."""
    text, role = _filled("text"), _filled("role")
    words = r"[^\x20\x09-\x0D]"
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.substring(text, 1, 50).alias("beginning"),
        turn_digest().alias("line"),
        (~text.rlike(words)).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"),
    )
    rows = numbered(rows, "conv_id", "turn", "role", "beginning", "line")
    first = rows.groupBy("line").agg(F.min("place").alias("first"))
    again = ~F.col("blank") & (F.col("place") > F.col("first"))
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("open"), "truncated")
    initial = F.substring("role", 1, 1)
    code = F.lit(None).cast("string")
    for c, (r, condition) in LETTERS.items():
        same_role = ~initial.isin("s", "u", "a") if r == "?" else initial == r
        same = F.coalesce(F.col("fault"), F.lit("sound")) == condition if condition != "void" else F.col("fault").isin("blank", "duplicate")
        code = F.when(same_role & same, c).otherwise(code)
    found = rows.join(first, "line").withColumn("fault", fault).withColumn("letter", code)
    return found.select("conv_id", "turn", "place", "line", "fault", "letter")


def _edits_of(conv_id: int | None, blocks: list[tuple[int, int, str]], audit: str) -> Iterator[dict]:
    """The rows of one conversation: its audit dealt back to its blocks, edit by edit."""
    state, at, before = EMPTY, 0, ""
    for number, (block, first, sequence) in enumerate(blocks):
        edits, cost, illegal, begin = [], 0, 0, at
        for offset, code in enumerate(sequence):
            role, condition = LETTERS[code]
            illegal += bool(before) and before + role not in ("su", "ua", "au")
            before, step = role, 0
            while True:
                edit = audit[at]
                new = None
                if edit != "D":
                    state = SYSTEM if edit == "K" and role == "s" else NEXT[state]
                    new = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}[state] if edit != "K" else None
                cost += {"K": 0, "R": 3, "D": 4, "I": INSERT}[edit] + (3 if edit in "KR" and condition == "truncated" else 0)
                edits.append({"place": first + offset, "step": step, "edit": edit, "role": new})
                at, step = at + 1, step + 1
                if edit != "I":
                    break
        if number == len(blocks) - 1:
            for step, edit in enumerate(audit[at:], step):
                state, cost = NEXT[state], cost + INSERT
                edits.append({"place": first + offset, "step": step, "edit": edit, "role": "user" if state == USER else "assistant"})
            at = len(audit)
        yield {"conv_id": conv_id, "block": block, "audit": audit[begin:at], "cost": cost, "illegal": illegal, "edits": edits}


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan the edits of conversations whose blocks arrive in order.

    Of a conversation only its letters and the plans so far are held.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()),
                        ("edits", pa.list_(pa.struct([("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string())])))])
    open_id, blocks, plans = None, [], start()

    def write(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "block", "first", "sequence")]
        shared, done = SharedPlans(list(dict.fromkeys(columns[-1]))), []
        for conv_id, block, first, sequence in zip(*columns):
            if blocks and conv_id != open_id:
                done += _edits_of(open_id, blocks, finish(plans)[1].read())
                blocks = []
            plans = shared.after(sequence, plans if blocks else None)
            open_id = conv_id
            blocks.append((block, first, sequence))
            if len(done) >= 1000:
                yield write(done)
                done = []
        yield write(done)
    if blocks:
        rows = _edits_of(open_id, blocks, finish(plans)[1].read())
        for row in rows:
            yield write([row])


def repair_conversations(turns: DataFrame) -> Repair:
    """Make the roles of each conversation alternate, at the lowest total cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered
    by ``turn``, missing ones first, then by role and text. A missing role or
    text counts as one space. The first fault of a turn counts: ``blank`` (no
    characters but blanks), ``duplicate`` (role and text came earlier in the
    conversation), ``truncated`` (its last character is not ``.``, ``!`` or ``?``).

    After the repair a conversation is empty, or has ``user`` and ``assistant``
    in turns, after at most one ``system``; roles are told by their initials.
    Edits: K keeps a turn for nothing, R gives it the role ``user`` or
    ``assistant`` for 3, D deletes it for 4 and is the only one for blank and
    duplicate turns, I inserts an empty turn for 3. Each truncated turn that
    stays costs 3 more. Of equally cheap repairs, the first in the alphabet counts.

    ``report`` has one row per conversation: ``conv_id``, ``gaps`` (numbers
    missing between its turns), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` (the edits in order). ``turns`` of the result are those that
    remain: ``conv_id``, ``place`` and ``step`` (their order), ``edit``, ``role``, ``text``.
    """
    letters = stored(turn_letters(turns), "conversations-letters")
    block = F.floor(F.col("place") / BLOCK_TURNS)
    in_order = F.array_sort(F.collect_list(F.struct("place", "letter")))
    blocks = letters.groupBy("conv_id", block.alias("block")).agg(F.min("place").alias("first"), in_order.alias("rows"))
    blocks = blocks.select("conv_id", "block", "first", F.array_join("rows.letter", "").alias("sequence"))
    ordered = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    edits = stored(ordered.mapInArrow(_plan, EDITS), "conversations-edits")

    turn = F.col("turn")
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0))
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = letters.groupBy("conv_id").agg(gaps.alias("gaps"), *faults)
    pieces = F.array_sort(F.collect_list(F.struct("block", "audit")))
    plans = edits.groupBy(F.col("conv_id").alias("id")).agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(pieces["audit"], "").alias("audit"))
    report = counts.join(plans, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    left = edits.select("conv_id", F.explode("edits").alias("e")).select("conv_id", "e.*").where("edit <> 'D'")
    inserted = left.where("edit = 'I'").withColumn("text", F.lit(""))
    texts = turns.select(turn_digest().alias("line"), _filled("role").alias("own_role"), _filled("text").alias("text"))
    # Copies of a turn are deleted, so a digest stands for one remaining turn at most.
    lines = left.where("edit <> 'I'").join(letters.select("place", "line"), "place")
    own = texts.join(lines, "line").dropDuplicates(["line"]).withColumn("role", F.coalesce("role", "own_role"))
    return Repair(report, own.select(*inserted.columns).union(inserted))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_id, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is not None and conv_id == open_id:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((open_id, digest.hexdigest()))
                open_id, digest = conv_id, hashlib.sha256()
            digest.update(line.encode())
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([d[0] for d in done], pa.int64()), "digest": pa.array([d[1] for d in done], pa.string())})
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([open_id], pa.int64()), "digest": pa.array([digest.hexdigest()], pa.string())})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, written ``role:text`` and joined by line feeds.

    The turns of a conversation stream through one task, which holds one at a time.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(_digest, "conv_id long, digest string")
