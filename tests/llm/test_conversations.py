"""Conversation repair and the prefix trie, against plain versions on small made-up chats."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from matchmart.llm import conversation_repair as repair
from matchmart.llm import prefix_trie
from matchmart.llm.ordered import in_order, joined_sha256


def every_repair(rows):
    """All edits of up to two inserts between turns, by brute force: the cheapest, then the least audit."""
    best = None

    def go(place, roles, cost, audit, inserts):
        nonlocal best
        if not re.fullmatch("s?(ua)*u?", roles) or (best and cost > best[0]):
            return
        if place == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserts < 2:
            for role in "ua":
                go(place, roles + role, cost + 2, audit + "I", inserts + 1)
        if place < len(rows):
            initial, fault = rows[place]
            go(place + 1, roles, cost + 3, audit + "D", 0)
            if fault not in "bd":
                extra = fault == "t"
                go(place + 1, roles + initial, cost + extra, audit + "K", 0)
                for role in "ua":
                    go(place + 1, roles + role, cost + extra + 2, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best


def test_cheapest_edits_match_brute_force(monkeypatch):
    pick = random.Random(3)
    for piece in (256, 2):
        monkeypatch.setattr(repair, "PIECE_TURNS", piece)
        for _ in range(250):
            rows = [(pick.choice("suua-a"), pick.choice("...tbd")) for _ in range(pick.randrange(6))]
            initials, faults = ("".join(r[i] for r in rows) for i in (0, 1))
            assert repair.cheapest_edits(initials, faults) == every_repair(rows), rows


def test_long_conversation_is_searched_in_pieces():
    cost, audit = repair.cheapest_edits("ua" * 3000 + "u", "." * 6001)
    assert (cost, audit) == (2, "K" * 6001 + "I")


def test_repaired_turns(spark):
    # Made-up chats: one is sound, one opens with a repeated turn, one has no usable turn.
    turns = spark.createDataFrame([
        (1, 0, "user", "Hello.", 0), (1, 1, "assistant", "Good day!", 0),
        (2, 0, "user", "Why?", 0), (2, 0, "user", "Why?", 0), (2, 3, "assistant", "So it is", 0),
        (2, 4, "user", "Ah.", 0), (3, None, None, None, 0), (3, 2, "user", " \t\n", 0)],
        "conv_id long, turn long, role string, text string, audit int")
    plan = repair.repair_plan(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in plan.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 1, 6, "KDKKI"), 3: (0, 2, 0, 0, 1, 6, "DD")}
    rows = repair.repaired_turns(turns, plan)
    assert [tuple(r) for r in rows.orderBy("conv_id", "place").collect()] == [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Good day!"), (2, 1, "user", "Why?"),
        (2, 2, "assistant", "So it is"), (2, 3, "user", "Ah."), (2, 4, "assistant", "")]
    assert repair.repair_plan(turns.limit(0)).count() == 0
    assert repair.repaired_turns(turns.limit(0), plan.limit(0)).count() == 0


def test_hashes_of_joined_values(spark):
    rows = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, 1, None), (None, 1, "é"), (1, 2, None)],
                                 "key long, place long, value string")
    found = dict(map(tuple, joined_sha256(in_order(rows, "key", "place"), "key", "value", ", ").collect()))
    assert found == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {1: "a, c", 2: "", None: "é"}.items()}


def plain_trie(chats):
    """Every node by its path, from all conversations at once."""
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    children = lambda node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
               sum(not children(n) for n in below(node)),
               sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
               hashlib.sha256(ends.encode()).hexdigest())


def test_prefix_trie_matches_plain_version(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPLITTER_TURNS", 3)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PART", 4)
    pick = random.Random(5)
    # Made-up chats of few different turns; a third are copies of one, some have no turn at all.
    chats = {i: [(pick.choice(["user", ""]), pick.choice(["", "é", "no"])) for _ in range(pick.randrange(7))]
             for i in range(-3, 120)}
    chats.update({i: [("user", "no")] * 2 for i in range(0, 120, 3)})
    rows = [(c, p, r, t or None, "x") for c, turns in chats.items() for p, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_trie(chats), key=repr)
    assert found.count() == len(set(found.select("conv_id", "depth").collect()))
    assert prefix_trie.prefix_trie(turns.limit(0), ids.limit(0)).count() == 0
