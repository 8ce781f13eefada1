"""The chat repair against all possible edits, whole and in stretches. All chats are made up for the tests."""

import itertools
import random
import re

import pytest

from pallium.llm import conversation_repair as repair

LEGAL = re.compile("(s?(ua)+)?")


def every_repair(turns):
    """(cost, audit, repaired turns) of all ways with up to two insertions at a place."""
    inserted = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    options = []
    for role, text, fault in turns:
        stays = 3 if fault == "truncated" else 0
        own = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            own += [(stays, "K", [(role, text)])] + [(3 + stays, "R", [(r, text)]) for r in ("user", "assistant")]
        options += [[(3 * len(r), "I" * len(r), [(x, "") for x in r]) for r in inserted], own]
    options.append([(3 * len(r), "I" * len(r), [(x, "") for x in r]) for r in inserted])
    for parts in itertools.product(*options):
        left = [turn for part in parts for turn in part[2]]
        if LEGAL.fullmatch("".join(r[:1] or "?" for r, _ in left)):
            yield sum(p[0] for p in parts), "".join(p[1] for p in parts), left


def random_chat(rng, n):
    rows = [(rng.choice([None, *range(n)]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]),
             rng.choice(["Yes.", "No!", "and then", "", None, "Why?", "Fine. "])) for _ in range(n)]
    return rows + rows[:1] if rng.random() < 0.2 else rows


def in_order(rows):
    """Turns with their faults, in the order in which they are judged."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    return [(r, x, repair.fault(x, any(b[2:] == (r, x) for b in rows[:i]))) for i, (_, _, r, x) in enumerate(rows)]


def test_search_finds_the_cheapest_and_first_repair():
    rng = random.Random(3)
    for _ in range(150):
        turns = in_order(random_chat(rng, rng.randrange(4)))
        cost, audit, left = min(every_repair(turns))
        assert repair.cheapest(turns) == (cost, audit)
        assert repair.repaired_turns([t[:2] for t in turns], audit) == left


def test_long_chats_take_time_in_proportion():
    turns = [("assistant" if i % 7 else "user", f"Reply {i}.", "") for i in range(5000)]
    cost, audit = repair.cheapest(turns)
    left = repair.repaired_turns([t[:2] for t in turns], audit)
    assert LEGAL.fullmatch("".join(r[0] for r, _ in left)) and cost == sum(repair.PRICE[a] for a in audit)


@pytest.mark.parametrize("longest", [1, 3, 5000])
def test_stretches_make_the_same_repair(spark, longest):
    rng = random.Random(5)
    chats = {i: random_chat(rng, rng.randrange(1, 12)) for i in [None, *range(30)]}
    rows = [(i, *row, "x") for i, chat in chats.items() for row in chat]
    found = {r.conv_id: r for r in repair.repaired(spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, id string"), longest=longest).collect()}
    assert len(found) == len(chats)
    for i, chat in chats.items():
        turns, got, numbers = in_order(chat), found[i], {t for t, _, _ in chat} - {None}
        faults = [f for _, _, f in turns]
        cost, audit = repair.cheapest(turns)
        assert (got.cost, got.audit) == (cost, audit)
        assert [tuple(t) for t in got.turns] == repair.repaired_turns([t[:2] for t in turns], audit)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_no_chats(spark):
    assert repair.repaired(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
