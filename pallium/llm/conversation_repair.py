"""Repairing the turn structure of chats at the least cost.

A repaired chat is empty, or an optional system turn and then user and assistant
in turn, ending with the assistant. Turns may be kept, given the other role,
deleted or inserted, each at a price; blank and repeated turns must go.

Chats are read in order and solved in stretches of bounded length. A stretch that
holds a whole chat is solved at once. One that a task's end or the bound cut off is
solved for every role that it may start and end at, and the cheapest chain of
stretches makes the repair. So one endless chat neither meets in one task nor fills
its memory; only its audit, one letter per edit, does.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pallium.llm.tables import BLANKS, written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off costs if it stays.
TRUNCATED = 3
#: Turns that are solved at once, at most.
STRETCH = 5000

# Where a repaired chat may stand: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STANDS = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)
#: Any stand can take any other's part for at most one deletion and two insertions more.
ALIGNING = PRICE[DELETE] + 2 * PRICE[INSERT]

Turn = tuple[str, str, str]  # role, text, fault


def fault(text: str, seen: bool) -> str:
    """The first of: blank, duplicate, truncated; or nothing."""
    body = text.strip(BLANKS)
    if not body:
        return "blank"
    return "duplicate" if seen else "" if body[-1] in ".!?" else "truncated"


def _next(stand: int) -> int:
    return ASSISTANT if stand == USER else USER


def edits(stand: int, turn: Turn | None) -> Iterator[tuple[str, int, int, bool]]:
    """(letter, price, next stand, whether the turn is used up) in the order of letters; without a turn, insertions."""
    if turn:
        yield DELETE, PRICE[DELETE], stand, True
    yield INSERT, PRICE[INSERT], _next(stand), False
    if turn and turn[2] not in ("blank", "duplicate"):
        extra = TRUNCATED if turn[2] else 0
        if turn[0][:1] == ("a" if stand == USER else "u"):
            yield KEEP, PRICE[KEEP] + extra, _next(stand), True
        elif turn[0][:1] == "s" and stand == START:
            yield KEEP, PRICE[KEEP] + extra, SYSTEM, True
        yield REROLE, PRICE[REROLE] + extra, _next(stand), True


def suffix_bounds(turns: list[Turn], ends: Iterable[int]) -> list[float]:
    """For each place, the least cost of repairing all turns from there on if any role may come first."""
    def with_insertions(cost: list[float]) -> list[float]:
        for _ in range(2):
            cost = [min(c, PRICE[INSERT] + cost[_next(s)]) for s, c in enumerate(cost)]
        return cost

    cost = with_insertions([0 if s in ends else math.inf for s in STANDS])
    bounds = [min(cost)]
    for turn in reversed(turns):
        cost = with_insertions([min(price + cost[to] for _, price, to, used in edits(s, turn) if used) for s in STANDS])
        bounds.append(min(cost))
    return bounds[::-1]


def cheapest(turns: list[Turn], start: int = START, ends: Iterable[int] = COMPLETE) -> tuple[int, str] | None:
    """The least cost of a repair and its edits' letters, the first in order if several cost the same.

    Depth-first branch and bound. Edits are tried in the order of their letters, so
    of two ways to a node the earlier one has the smaller audit, and a later one
    must be cheaper to go on. Ways that can't beat the incumbent are cut.
    """
    bounds = suffix_bounds(turns, ends)
    # The incumbent's cost starts just above what the best repair can cost at most.
    best, found = bounds[0] + ALIGNING + 1, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, start, 0, None)]
    while stack:
        at, stand, cost, way = stack.pop()
        if cost + bounds[at] >= best or cost >= reached.get((at, stand), math.inf):
            continue
        reached[at, stand] = cost
        if at == len(turns) and stand in ends:
            best, found = cost, way
        turn = turns[at] if at < len(turns) else None
        stack += [(at + used, to, cost + price, (letter, way))
                  for letter, price, to, used in reversed(list(edits(stand, turn)))]
    if best > bounds[0] + ALIGNING:
        return None
    audit = []
    while found:
        letter, found = found
        audit.append(letter)
    return best, "".join(reversed(audit))


def repaired_turns(turns: list[tuple[str, str]], audit: str, stand: int = START) -> list[tuple[str, str]]:
    """(role, text) of the turns that the edits in ``audit`` leave."""
    found, left = [], iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = "assistant" if stand == USER else "user"
        found.append((role, text))
        stand = SYSTEM if stand == START and role[:1] == "s" else _next(stand)
    return found


def _in_order(chats: DataFrame) -> DataFrame:
    """(id, turn, role, text, copies, seen) in sorted ranges; equal rows are one row with its number of copies."""
    order = F.struct(F.col("turn").isNotNull(), "turn")
    rows = chats.groupBy("id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "said", F.sha2("text", 256))
    first = rows.groupBy(F.col("id").alias("of"), F.col("role").alias("by"), F.col("said").alias("what")).agg(
        F.min(order).alias("first"))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("said") == F.col("what"))
    return rows.join(first, same).select("id", "turn", "role", "text", "copies", (F.col("first") < order).alias("seen")) \
        .repartitionByRange("id", "turn", "role", "text").sortWithinPartitions("id", "turn", "role", "text")


_TURNS = "array<struct<role:string,text:string>>"
_STRETCH = (f"id long, number long, whole boolean, turns {_TURNS}, lowest long, highest long, distinct long, "
            "first string, last string, blank long, duplicate long, truncated long, illegal long, "
            "ways array<struct<start:int,end:int,cost:long,audit:string>>")


def _legal(before: str, after: str) -> bool:
    return before[:1] + after[:1] in ("su", "ua", "au")


def _solved(number: int, key: int | None, rows: list[tuple], opens: bool, closes: bool) -> dict:
    """One stretch: its faults, and its cheapest repair, or one for each start and end if more of the chat may be elsewhere."""
    turns = [(role, text, fault(text, seen)) for _, role, text, seen in rows]
    whole = opens and closes
    if whole:
        ways = [(START, START, cheapest(turns))]
    else:
        ways = [(s, e, cheapest(turns, s, (e,))) for s in ((START,) if opens else STANDS) for e in STANDS]
    numbers = {turn for turn, *_ in rows} - {None}
    count = [f for _, _, f in turns].count
    return {"id": key, "number": number, "whole": whole, "turns": [{"role": r, "text": t} for r, t, _ in turns],
            "lowest": min(numbers, default=None), "highest": max(numbers, default=None), "distinct": len(numbers),
            "first": turns[0][0], "last": turns[-1][0],
            "blank": count("blank"), "duplicate": count("duplicate"), "truncated": count("truncated"),
            "illegal": sum(not _legal(a[0], b[0]) for a, b in zip(turns, turns[1:])),
            "ways": [{"start": s, "end": e, "cost": way[0], "audit": way[1]} for s, e, way in ways if way]}


def _stretches(rows: DataFrame, longest: int) -> DataFrame:
    """Solved stretches of at most ``longest`` turns, numbered in the order of ``rows``."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, key, held, opens = TaskContext.get().partitionId() << 32, None, [], None
        done: list[dict] = []

        def flush(closes: bool) -> None:
            nonlocal number, held
            if held:
                done.append(_solved(number, key, held, bool(opens), closes))
                number, held = number + 1, []

        for batch in batches:
            for of, turn, role, text, copies, seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if opens is None or of != key:
                    before = opens is not None
                    flush(True)
                    key, opens = of, before
                for copy in range(copies):
                    if len(held) == longest:
                        flush(False)
                        opens = False
                    held.append((turn, role, text, seen or copy > 0))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
                done = []
        flush(False)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=arrow)

    way = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    arrow = pa.schema([("id", pa.int64()), ("number", pa.int64()), ("whole", pa.bool_()), ("turns", pa.list_(turn_type)),
                       ("lowest", pa.int64()), ("highest", pa.int64()), ("distinct", pa.int64()),
                       ("first", pa.string()), ("last", pa.string()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                       ("truncated", pa.int64()), ("illegal", pa.int64()), ("ways", pa.list_(way))])
    return rows.mapInArrow(solve, _STRETCH)


def _chained(stretches: pa.Table) -> pa.Table:
    """The cheapest chain through a chat's stretches: per stretch, where it starts and its edits."""
    rows = stretches.sort_by("number").to_pylist()
    best = {START: (0, "", [])}
    for row in rows:
        onward: dict[int, tuple] = {}
        for way in row["ways"]:
            if way["start"] in best:
                cost, audit, steps = best[way["start"]]
                found = (cost + way["cost"], audit + way["audit"], [*steps, (way["start"], way["audit"])])
                onward[way["end"]] = min(onward.get(way["end"], found), found)
        best = onward
    cost, _, steps = min(best[s] for s in COMPLETE if s in best)
    return pa.table({"number": [r["number"] for r in rows], "start": pa.array([s for s, _ in steps], pa.int32()),
                     "audit": [a for _, a in steps], "cost": [cost if i == 0 else 0 for i in range(len(rows))]})


def repaired(chats: DataFrame, chat_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
             longest: int = STRETCH) -> DataFrame:
    """One row per chat with its faults, the cheapest repair and the repaired turns.

    Turns are taken by number, nulls first, then by role and text; a null role or
    text reads as one blank, and a chat with a null id is one chat. ``gaps`` counts
    the numbers missing between the first and the last turn; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal``
    counts neighbours whose roles can't follow each other. ``audit`` has one letter
    per edit. Other columns are not looked at.
    """
    rows = chats.select(F.col(chat_id).cast("long").alias("id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    stretches = written(_stretches(_in_order(rows), longest), "chat-stretches")
    way = F.col("ways")[0]
    at_once = stretches.where("whole").select("*", F.lit(START).alias("start"), way.audit.alias("audit"), way.cost.alias("cost"))
    cut = stretches.where("not whole")
    chain = cut.select("id", F.col("number"), "ways").groupBy("id").applyInArrow(
        _chained, "number long, start int, audit string, cost long")
    chained = cut.join(chain, "number").select(*at_once.columns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, start, audit = (batch.column(n).to_pylist() for n in ("turns", "start", "audit"))
            left = [[{"role": r, "text": t} for r, t in repaired_turns([(x["role"], x["text"]) for x in held], a, s)]
                    for held, s, a in zip(turns, start, audit, strict=True)]
            place = batch.schema.get_field_index("turns")
            yield batch.set_column(place, "turns", pa.array(left, batch.schema.field(place).type))

    solved = at_once.unionByName(chained).drop("ways", "whole")
    solved = solved.mapInArrow(apply, solved.schema)
    # Where a chat was cut, the turns on both sides may share a number or be illegal neighbours.
    before = Window.partitionBy("id").orderBy("number")
    pair = F.concat(F.substring(F.lag("last").over(before), 1, 1), F.substring("first", 1, 1))
    seams = solved.select("*", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).cast("long").alias("seam"),
                          F.coalesce(F.lag("highest").over(before) == F.col("lowest"), F.lit(False)).cast("long").alias("shared"))
    parts = F.array_sort(F.collect_list(F.struct("number", "audit", "turns")))
    return seams.groupBy("id").agg(
        F.coalesce(F.max("highest") - F.min("lowest") + 1 - F.sum("distinct") + F.sum("shared"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        (F.sum("illegal") + F.sum("seam")).alias("illegal"), F.sum("cost").alias("cost"), parts.alias("parts")).select(
            F.col("id").alias(chat_id), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
            F.array_join("parts.audit", "").alias("audit"), F.flatten("parts.turns").alias("turns"))
