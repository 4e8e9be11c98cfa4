"""Conversation repair against a plain search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re

from tessera.llm import conversations as conv

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(roles, faults, before=conv.NOBODY, ends=conv.SOUND_ENDS):
    """Least (cost, audit) by dynamic programming over sets of ways, inserts at most twice in a row."""
    best = {before: (0, "")}

    def better(table, state, way):
        if state not in table or way < table[state]:
            table[state] = way
            return True
        return False

    def insert(table):
        changed = True
        while changed:
            changed = any([better(table, conv.CHOSEN[s], (c + conv.INSERT, a + "I")) for s, (c, a) in list(table.items())])

    for role, fault in zip(roles, faults, strict=True):
        insert(best)
        after = {}
        for last, (cost, audit) in best.items():
            better(after, last, (cost + conv.DELETE, audit + "D"))
            if fault in ".t":
                extra = conv.BROKEN_OFF * (fault == "t")
                better(after, conv.CHOSEN[last], (cost + conv.RETYPE + extra, audit + "R"))
                if (last, role) in conv.FOLLOWS:
                    better(after, conv.FOLLOWS[last, role], (cost + extra, audit + "K"))
        best = after
    insert(best)
    ways = [best[e] for e in ends if e in best]
    return min(ways) if ways else None


def test_cheapest_edits_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(4000):
        n = rng.randint(1, 12)
        roles = "".join(rng.choice("suuuaaa-") for _ in range(n))
        faults = "".join(rng.choice(".....tbd") for _ in range(n))
        assert conv.cheapest_edits(roles, faults, conv.NOBODY, conv.SOUND_ENDS) == plain_repair(roles, faults)
        before, end = rng.choice(conv.STATES), rng.choice(conv.STATES)
        assert conv.cheapest_edits(roles, faults, before, (end,)) == plain_repair(roles, faults, before, (end,))


def test_blocks_give_the_repair_of_the_whole():
    rng = random.Random(4)
    for _ in range(600):
        parts = [rng.randint(1, 6) for _ in range(rng.randint(1, 6))]
        roles = "".join(rng.choice("suuaaa") for _ in range(sum(parts)))
        faults = "".join(rng.choice("....tb") for _ in range(sum(parts)))
        blocks, at = [], 0
        for i, n in enumerate(parts):
            blocks.append(conv._block_paths(roles[at : at + n], faults[at : at + n], i == 0, i == len(parts) - 1))
            at += n
        assert conv.chain_blocks(blocks) == plain_repair(roles, faults)


def plain_report(rows):
    """One conversation's report and repaired turns; ``rows`` are (turn, role, text) in order."""
    seen, roles, faults = set(), "", ""
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults += "b" if not words else "d" if (role, text) in seen else "." if words[-1] in ".!?" else "t"
        seen.add((role, text))
        roles += role[0] if role[:1] in tuple("sua") else "-"
    cost, audit = plain_repair(roles, faults)
    out, left, last = [], iter(rows), conv.NOBODY
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            last = conv.FOLLOWS[last, role[0]] if edit == "K" else conv.CHOSEN[last]
            out.append((role if edit == "K" else conv.ROLES[last], text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit), out


def test_tables_with_a_long_conversation_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(conv, "BLOCK", 16)
    rng = random.Random(9)
    # Made-up turns; conversation 1 holds most of them and spans many blocks.
    rows = []
    for c, n in [(1, 700), (2, 1), (3, 9), (None, 6), *[(k, rng.randint(1, 9)) for k in range(10, 60)]]:
        for t in range(n):
            if rng.random() < 0.1:
                continue
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.2 else ("user", "assistant")[t % 2]
            text = rng.choice(["Fine.", "", " \n", "cut off in the", f"Reply {t}.", f"Reply {t}!", f"So {t}? ", None])
            rows += [(c, t if rng.random() < 0.95 else None, role if rng.random() < 0.97 else rng.choice([None, "system", "tool"]), text)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(5)
    plans = conv.repair_plans(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    repaired = {}
    for r in sorted(conv.repaired_turns(turns, plans).collect(), key=lambda r: r.turn):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    groups = {}
    for c, t, role, text in rows:
        groups.setdefault(c, []).append((t, role or " ", " " if text is None else text))
    for c, some in groups.items():
        some.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        report, out = plain_report(some)
        assert found[c] == report
        assert repaired.get(c, []) == out
        assert SOUND.fullmatch("".join(role[0] for role, _ in out))
    digests = {r.conv_id: r.sha256 for r in conv.repaired_digests(turns, plans).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired.get(c, [])).encode()).hexdigest() for c in groups}
    assert conv.repair_plans(turns.limit(0)).count() == 0
