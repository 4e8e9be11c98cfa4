"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn, and then alternates between
user and assistant until an assistant has spoken last.  Every turn can be kept
(free), given another role (1) or deleted (2), and an empty turn can be
inserted anywhere (5).  Blank turns and repeated ones must go; one that breaks
off in the middle costs 5 more if it stays.

The states of a repair form a lattice: how many turns are done, and who spoke
last.  Two searches cross it from both ends, each always going on from its
cheapest state, until no cheaper or equally cheap way can still be found where
they meet.  A long conversation is cut into blocks that are searched on
different machines, for every speaker before and after the block; the blocks
are then chained.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

RETYPE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
BLOCK = 512

# Who spoke last: nobody yet, system, user or assistant.
NOBODY, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND_ENDS = (NOBODY, ASSISTANT)
# Who may speak after each of them, by the first letter of the role.
FOLLOWS = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
# Who speaks after each of them when an edit may choose the role.
CHOSEN = {NOBODY: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = ("su", "ua", "au")

PATHS = "array<struct<before: int, after: int, cost: bigint, audit: string>>"


def _steps(roles: str, faults: str, done: int, last: int) -> Iterator[tuple[int, str, int, int]]:
    """``cost, edit, done, last`` of every edit that is open in a state."""
    yield INSERT, "I", done, CHOSEN[last]
    if done < len(roles):
        yield DELETE, "D", done + 1, last
        if faults[done] in ".t":
            extra = BROKEN_OFF if faults[done] == "t" else 0
            yield RETYPE + extra, "R", done + 1, CHOSEN[last]
            if (last, roles[done]) in FOLLOWS:
                yield extra, "K", done + 1, FOLLOWS[last, roles[done]]


def _steps_back(roles: str, faults: str, done: int, last: int) -> Iterator[tuple[int, str, int, int]]:
    """The same edits, by the state that they lead to."""
    for at in (done, done - 1):
        for before in STATES if at >= 0 else ():
            yield from ((cost, edit, at, before) for cost, edit, d, s in _steps(roles, faults, at, before) if (d, s) == (done, last))


def cheapest_edits(roles: str, faults: str, before: int, ends: Sequence[int]) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair, the least string among equals.

    ``roles`` has one letter per turn (s, u, a, or another); ``faults`` has b
    or d for a turn that must go, t for one that breaks off, or a dot.  There
    must be a turn.  None if no repair leads from ``before`` to an end.
    """
    n = len(roles)
    # Among equal costs the state with the fewest edges still to come from the
    # search's own side goes first, so its string is final when it is taken.
    heaps = [[(0, 0, "", before)], [(0, -n, "", e) for e in ends]]
    settled: list[dict[tuple[int, int], tuple[int, str]]] = [{}, {}]
    found = None
    heapq.heapify(heaps[1])
    while heaps[0] and heaps[1] and (found is None or heaps[0][0][0] + heaps[1][0][0] <= found[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, done, audit, last = heapq.heappop(heaps[side])
        done = abs(done)
        if (done, last) in settled[side]:
            continue
        settled[side][done, last] = cost, audit
        for more, edit, d, s in (_steps_back if side else _steps)(roles, faults, done, last):
            if (d, s) in settled[1 - side]:
                rest, other = settled[1 - side][d, s]
                crossing = cost + more + rest, other + edit + audit if side else audit + edit + other
                found = crossing if found is None else min(found, crossing)
            if (d, s) not in settled[side]:
                heapq.heappush(heaps[side], (cost + more, -d if side else d, edit + audit if side else audit + edit, s))
    return found


def _block_paths(roles: str, faults: str, first: bool, last: bool) -> list[dict]:
    """The cheapest repair of a block for each speaker before it and after it; a last block has any sound end."""
    ends = [SOUND_ENDS] if last else [(s,) for s in STATES]
    found = [(b, e[0], cheapest_edits(roles, faults, b, e)) for b in ((NOBODY,) if first else STATES) for e in ends]
    return [{"before": b, "after": a, "cost": f[0], "audit": f[1]} for b, a, f in found if f]


class _Chain(NamedTuple):
    cost: int
    audit: str
    earlier: _Chain | None


def _less(one: _Chain, other: _Chain) -> bool:
    if one.cost != other.cost:
        return one.cost < other.cost
    audits: tuple[list[str], list[str]] = [], []
    a, b = one, other
    while a is not b:  # what both have in common is not compared
        audits[0].append(a.audit)
        audits[1].append(b.audit)
        a, b = a.earlier, b.earlier
    return "".join(reversed(audits[0])) < "".join(reversed(audits[1]))


def chain_blocks(blocks: Iterable[Sequence[dict]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from the repairs of its blocks."""
    best = {NOBODY: _Chain(0, "", None)}
    for paths in blocks:
        after: dict[int, _Chain] = {}
        for p in paths:
            if p["before"] in best:
                earlier = best[p["before"]]
                new = _Chain(earlier.cost + p["cost"], p["audit"], earlier)
                if p["after"] not in after or _less(new, after[p["after"]]):
                    after[p["after"]] = new
        best = after
    (end,) = best.values()
    cost, pieces = end.cost, []
    while end is not None:
        pieces.append(end.audit)
        end = end.earlier
    return cost, "".join(reversed(pieces))


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The input under fixed names; null roles and texts are one space."""
    content = F.coalesce(F.col(text), F.lit(" "))
    return turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        content.alias("text"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )


def _ordered() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("digest").asc()]


def repair_plans(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    One row per conversation with ``gaps`` (turn numbers missing between its
    first and last), the turns that are ``blank``, ``duplicate`` (role and text
    seen earlier) or ``truncated`` (not ended by ``.``, ``!`` or ``?``), each
    turn counted for its first fault, ``illegal`` changes of speaker, and the
    ``cost`` and ``audit`` of the repair: one letter per edit in order, K keep,
    R other role, D delete, I insert; among equally cheap ones the least string.

    Turns go by number, null first, and within a number by role and text.  Null
    roles and texts count as one space.  Turns without a conversation form one
    of their own.  Other columns are ignored; an empty table gives no rows.
    """
    filled = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.substring("role", 1, 1)
    rows = _turns(turns, conversation, turn, role, text).select(
        "conversation",
        "turn",
        "role",
        "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(~filled, "b").when(ended, ".").otherwise("t").alias("fault"),
    )
    # Ranges of the order, so that a long conversation is spread over many tasks.
    ranged = rows.repartitionByRange(F.col("conversation").asc_nulls_first(), *_ordered()).sortWithinPartitions(F.col("conversation").asc_nulls_first(), *_ordered())
    ordered = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    firsts = ordered.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    marked = ordered.join(firsts, "place", "left").withColumn("fault", fault)

    def letters(column: str) -> Column:
        return F.array_join(F.transform("turns", lambda t: t[column]), "").alias(column + "s")

    blocks = marked.groupBy("conversation", F.expr(f"place div {BLOCK}").alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns"))
    extent = stored(
        ordered.groupBy("conversation").agg(
            F.min("place").alias("from"),
            F.max("place").alias("to"),
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        ),
        "conversations",
    )

    @F.pandas_udf(PATHS)
    def paths(initials: pd.Series, faults: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([_block_paths(*row) for row in zip(initials, faults, first, last, strict=True)])

    @F.pandas_udf("struct<illegal: bigint, cost: bigint, audit: string>")
    def chained(found: pd.Series) -> pd.DataFrame:
        out = []
        for blocks in found:
            speakers = "".join(b["edges"] for b in blocks)
            illegal = sum(b["illegal"] for b in blocks) + sum(speakers[i : i + 2] not in SOUND_PAIRS for i in range(1, len(speakers) - 1, 2))
            out.append((illegal, *chain_blocks(b["paths"] for b in blocks)))
        return pd.DataFrame(out, columns=["illegal", "cost", "audit"])

    same = blocks["conversation"].eqNullSafe(extent["conversation"])
    lettered = blocks.join(extent, same).select(extent["conversation"], "gaps", "block", "turns", letters("initial"), letters("fault"), F.expr(f"block = `from` div {BLOCK}").alias("first"), F.expr(f"block = `to` div {BLOCK}").alias("last"))
    pairs = F.expr("transform(sequence(1, length(initials)), i -> substr(initials, i, 2))")
    illegal = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin(*SOUND_PAIRS)))
    searched = lettered.select(
        "conversation",
        "gaps",
        *[(F.length("faults") - F.length(F.replace("faults", F.lit(k)))).cast("long").alias(name) for k, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
        F.struct("block", illegal.alias("illegal"), F.concat(F.left("initials", F.lit(1)), F.right("initials", F.lit(1))).alias("edges"), paths("initials", "faults", "first", "last").alias("paths")).alias("found"),
    )
    whole = searched.groupBy("conversation").agg(F.max("gaps").alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], F.sort_array(F.collect_list("found")).alias("found"))
    return whole.withColumn("found", chained("found")).select(F.col("conversation").alias(conversation), "gaps", "blank", "duplicate", "truncated", "found.*")


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str | None]]:
    """``conversation, role, text`` of every turn after repair, and a row without role after each conversation."""
    current, edits, at, last = None, "", 0, NOBODY

    def inserted() -> Iterator[tuple[object, str, str]]:
        nonlocal at, last
        while edits[at : at + 1] == "I":
            at, last = at + 1, CHOSEN[last]
            yield current, ROLES[last], ""

    started = False
    for batch in batches:
        for conversation, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "audit", "role", "text")), strict=True):
            if audit is not None:
                if started:
                    yield from inserted()
                    yield current, None, None
                current, edits, at, last, started = conversation, audit, 0, NOBODY, True
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit != "D":
                last = FOLLOWS[last, role[0]] if edit == "K" else CHOSEN[last]
                yield current, role if edit == "K" else ROLES[last], text
    if started:
        yield from inserted()
        yield current, None, None


def _apply(turns: DataFrame, plans: DataFrame, names: tuple[str, str, str, str], edit: Callable, columns: str) -> DataFrame:
    """Run ``edit`` over each plan followed by its conversation's turns in order, of which no task holds more than a batch."""
    rows = _turns(turns, *names).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col(names[0]).alias("conversation"), "audit")
    together = heads.unionByName(rows, allowMissingColumns=True).repartition("conversation")
    sorted_rows = together.sortWithinPartitions(F.col("conversation").asc_nulls_first(), F.col("audit").isNull(), *_ordered())
    kind = turns.schema[names[0]].dataType.simpleString()
    return sorted_rows.select("conversation", "audit", "role", "text").mapInArrow(edit, f"conversation {kind}, {columns}").withColumnRenamed("conversation", names[0])


def _batches(rows: Iterable[tuple], names: Sequence[str], kind: pa.DataType, others: Sequence[pa.DataType], most: int = 1000) -> Iterator[pa.RecordBatch]:
    def batch(some: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in some], t) for i, t in enumerate((kind, *others))], list(names))

    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == most:
            yield batch(kept)
            kept = []
    if kept:
        yield batch(kept)


def repaired_turns(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every conversation after the edits of ``repair_plans``, numbered from 0."""

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def rows() -> Iterator[tuple]:
            place = 0
            for c, r, t in _repaired(_after(first, batches)):
                if r is None:
                    place = 0
                else:
                    yield c, place, r, t
                    place += 1

        yield from _batches(rows(), ("conversation", "turn", "role", "text"), first.schema.field("conversation").type, (pa.int64(), pa.string(), pa.string()))

    done = _apply(turns, plans, (conversation, turn, role, text), edit, "turn bigint, role string, text string")
    return done.toDF(conversation, turn, role, text)


def repaired_digests(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation the ``sha256`` of its repaired turns as ``role:text`` lines."""

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def rows() -> Iterator[tuple]:
            digest, between = hashlib.sha256(), b""
            for c, r, t in _repaired(_after(first, batches)):
                if r is None:
                    yield c, digest.hexdigest()
                    digest, between = hashlib.sha256(), b""
                else:
                    digest.update(between + f"{r}:{t}".encode())
                    between = b"\n"

        yield from _batches(rows(), ("conversation", "sha256"), first.schema.field("conversation").type, (pa.string(),))

    return _apply(turns, plans, (conversation, turn, role, text), edit, "sha256 string")


def _after(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others
