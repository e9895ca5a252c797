"""Repair of conversations whose turns are blank, repeated, cut off or out of order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from saleslake.llm.scratch import Scratch

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# Turns that are put in order together; a long conversation is dealt out in blocks of so many.
BLOCK = 4096

# What the repaired conversation ends with so far; only the first and the last may end it.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {"s": {_NOTHING: _SYSTEM}, "u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_TO_END = {_NOTHING: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}

# A turn is one letter: its role's initial (s, u, a or other) by its first fault.
_INITIALS, _FAULTS = "suax", ("none", "blank", "duplicate", "truncated")
_KINDS = {chr(65 + 4 * f + i): (_FAULTS[f], initial) for f in range(4) for i, initial in enumerate(_INITIALS)}

Costs = tuple[int, int, int, int]
Choice = tuple[int, str, str, int]


@cache
def _turn(kind: str, later: Costs) -> tuple[Costs, tuple[Choice, ...]]:
    """Go back over one turn: from the costs behind it, by state, to those before it.

    Costs are taken relative to the lowest, so that few vectors exist.  Also
    returns for each state the cheapest choice, the ASCII-least of equal ones:
    cost, edits, what becomes of the turn, next state.
    """
    fault, initial = _KINDS[kind]
    extra = CUT_OFF if fault == "truncated" else 0
    choices = []
    for state in range(4):
        options = [(DELETE + later[state], "D", DELETE, "D", state)]
        if fault in ("none", "truncated"):
            filled = _ASSISTANT if state == _USER else _USER
            for inserted, cost, at in (("", extra, state), ("I", extra + INSERT, filled)):
                expected = _ASSISTANT if at == _USER else _USER
                fates = [("R", cost + REROLE, "A" if expected == _ASSISTANT else "U", expected)]
                if at in _FOLLOWS.get(initial, ()):
                    fates.append(("K", cost, "K", _FOLLOWS[initial][at]))
                # In lower case: a turn was inserted before this one.
                options += [(c + later[after], inserted + e, c, fate.lower() if inserted else fate, after) for e, c, fate, after in fates]
        choices.append(min(options))
    lowest = min(c[0] for c in choices)
    return tuple(c[0] - lowest for c in choices), tuple(c[2:3] + c[1:2] + c[3:] for c in choices)


def cheapest_edits(kinds: str) -> tuple[int, str, str]:
    """Cost, edits and the fate of each turn for the cheapest repair of a conversation.

    Cost vectors are kept only at about the square root of the number of turns;
    the forward walk computes those between two checkpoints again.
    """
    width = isqrt(len(kinds)) + 1
    starts = range(0, len(kinds), width)
    later: Costs = tuple(INSERT * len(_TO_END[s]) for s in range(4))
    checkpoints = [later]
    for start in reversed(starts[1:]):
        for kind in reversed(kinds[start : start + width]):
            later = _turn(kind, later)[0]
        checkpoints.append(later)
    total, state, edits, fates = 0, _NOTHING, [], []
    for start in starts:
        later, block = checkpoints.pop(), []
        for kind in reversed(kinds[start : start + width]):
            later, choices = _turn(kind, later)
            block.append(choices)
        for choices in reversed(block):
            cost, edit, fate, state = choices[state]
            total += cost
            edits.append(edit)
            fates.append(fate)
    edits.append(_TO_END[state])
    return total + INSERT * len(edits[-1]), "".join(edits), "".join(fates)


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    initials = str.maketrans({k: initial for k, (_, initial) in _KINDS.items()})
    for batch in batches:
        rows = []
        for conversation, blocks in zip(batch.column("conversation").to_pylist(), batch.column("blocks").to_pylist(), strict=True):
            kinds = "".join(b["kinds"] for b in blocks)
            cost, edits, fates = cheapest_edits(kinds)
            roles = kinds.translate(initials)
            row = {f: sum(kinds.count(k) for k, (fault, _) in _KINDS.items() if fault == f) for f in _FAULTS[1:]}
            at, planned = 0, []
            for b in blocks:
                planned.append({"first": b["first"], "fates": fates[at : at + len(b["kinds"])]})
                at += len(b["kinds"])
            illegal = max(len(roles) - 1, 0) - sum(roles.count(pair) for pair in ("su", "ua", "au"))
            rows.append(row | {"conversation": conversation, "illegal": illegal, "cost": cost, "audit": edits, "planned": planned})
        yield pa.RecordBatch.from_pylist(rows, schema=_PLAN)


_BLOCK = pa.struct([("first", pa.int64()), ("fates", pa.string())])
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_PLAN = pa.schema([("conversation", pa.binary()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("planned", pa.list_(_BLOCK))])
_PLAN_SQL = f"conversation binary, {', '.join(f'{c} bigint' for c in _COUNTS)}, audit string, planned array<struct<first:bigint,fates:string>>"


def _digest(*columns: str) -> Column:
    """A key that also tells nulls apart from all values."""
    parts = [F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def _kind(repeated: Column) -> Column:
    """The letter in ``_KINDS`` of a turn."""
    fault = F.when(F.col("last") == "", 1).when(repeated, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    initial = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    return F.char((65 + 4 * fault + initial).cast("bigint"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that give each conversation of ``turns`` (conv_id, turn, role, text) a legal form.

    A legal conversation is empty, or an optional system turn and then pairs of
    a user and an assistant turn; a role counts by its initial.  A turn may be
    kept, get the role user or assistant (cost 1) or be deleted (2), and empty
    user and assistant turns may be inserted (5).  Blank turns and those whose
    role and text came before in the conversation have to be deleted; keeping
    one that doesn't end in ``.``, ``!`` or ``?`` costs 5 more.

    Returns two tables.  The first has a row for each conversation: conv_id,
    gaps (turn numbers missing between the smallest and the largest), turns that
    are blank, duplicate or truncated (by the first of these that fits),
    illegal (neighbours that may not follow each other), cost and audit, the
    initials of the edits in order (Keep, Rerole, Delete, Insert; the ASCII-least
    of equally cheap ones).  The second has the repaired turns: conv_id, place
    (ascending in a conversation), turn (null if inserted), role and text.

    Turns go by number, null first; those with equal numbers go by a digest of
    role and text.  A null text is blank, a null role has no initial, and rows
    with a null conv_id are one conversation.  Other columns are ignored.

    Conversations of any length are dealt out over tasks to order, compare and
    rewrite their turns.  Only one letter per turn comes together in one place,
    to choose the edits.
    """
    scratch = Scratch(turns.sparkSession, "conversation-repair")
    keys = {"conversation": _digest("conv_id"), "content": _digest("role", "text")}
    stripped = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    described = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.substring(F.coalesce("role", F.lit("")), 1, 1).alias("initial"), F.substring(stripped, -1, 1).alias("last"), *[k.alias(n) for n, k in keys.items()])
    order = ["conversation", "turn", "content"]
    numbered = described.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    numbered = scratch.save(numbered, "numbered")

    block = F.floor(F.col("place") / BLOCK)
    repeated = numbered.groupBy("conversation", "content").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    judged = numbered.join(repeated, ["conversation", "content"], "left").select("conversation", "place", _kind(F.coalesce(F.col("place") > F.col("earliest"), F.lit(False))).alias("kind"))
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "kind"))), lambda t: t["kind"]), "")
    blocks = judged.groupBy("conversation", block).agg(F.min("place").alias("first"), letters.alias("kinds"))
    whole = blocks.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("first", "kinds"))).alias("blocks"))
    planned = scratch.save(whole.mapInArrow(_plan, _PLAN_SQL), "planned")

    spans = numbered.groupBy("conversation").agg(F.first("conv_id").alias("conv_id"), (F.max("turn") - F.min("turn") + 1).alias("span"), F.count_distinct("turn").alias("numbers"))
    gaps = F.coalesce(F.col("span") - F.col("numbers"), F.lit(0)).alias("gaps")
    report = planned.join(spans, "conversation").select("conv_id", gaps, *_COUNTS, "audit")

    fates = planned.select("conversation", F.explode("planned").alias("p")).select("conversation", F.floor(F.col("p.first") / BLOCK).alias("block"), "p.*")
    fate = F.expr("substring(fates, cast(place - first + 1 as int), 1)")
    staying = numbered.withColumn("block", block).join(fates, ["conversation", "block"]).select("conversation", "content", "conv_id", "turn", "place", fate.alias("fate")).where("fate <> 'D'")
    # Of equal turns of a conversation at most one stays, so its text can be any one's.
    texts = turns.select("role", "text", *[k.alias(n) for n, k in keys.items()]).dropDuplicates(list(keys))
    role = F.when(F.upper("fate") == "U", "user").when(F.upper("fate") == "A", "assistant").otherwise(F.col("role"))
    own = staying.join(texts, list(keys)).select("conv_id", (2 * F.col("place") + 1).alias("place"), "turn", role.alias("role"), "text", F.col("fate").isin("k", "u", "a").alias("filled"))
    counterpart = F.when(F.col("role").startswith("u"), "assistant").otherwise("user")
    blank = lambda place, role: F.struct("conv_id", place.alias("place"), F.lit(None).cast("bigint").alias("turn"), role.alias("role"), F.lit("").alias("text"))
    itself = F.struct("conv_id", "place", "turn", "role", "text")
    repaired = own.select(F.explode(F.when(F.col("filled"), F.array(blank(F.col("place") - 1, counterpart), itself)).otherwise(F.array(itself))).alias("t")).select("t.*")
    # A last user turn without an answer gets an empty one.
    unanswered = planned.where("audit like '%I'").join(spans, "conversation").select(blank(F.lit(2**63 - 1), F.lit("assistant")).alias("t")).select("t.*")
    return report, repaired.union(unanswered)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """conv_id and transcript_sha256 for each conversation of ``turns`` (conv_id, place, role, text).

    A transcript is a line ``role:text`` for each turn, by place.  Turns are
    hashed as they stream by, so no conversation is held in memory.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id"), batch.column("line").cast(pa.binary()).to_pylist(), strict=True):
                if running and conv_id == current:
                    running.update(b"\n" + line)
                    continue
                if running:
                    done.append((current, running.hexdigest()))
                current, running = conv_id, hashlib.sha256(line)
            yield _digests(done, batch.schema.field("conv_id").type)
        if running:
            yield _digests([(current, running.hexdigest())], current.type)

    def _digests(done: list[tuple[pa.Scalar, str]], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c.as_py() for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv_id", "transcript_sha256"])

    lines = turns.select("conv_id", "place", F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(digest, f"conv_id {kind}, transcript_sha256 string")
