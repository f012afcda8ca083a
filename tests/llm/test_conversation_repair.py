"""Conversation repair compared with a search through all edits, whole and cut into stretches."""

import heapq
import random
import re

from scorelake.llm.conversation_repair import plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, mark string, part int"


def ordered(rows):
    kind = lambda role: "sua".find(role[0]) if role and role[0] in "sua" else 3
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, kind(r[1] or "")))


def search(rows):
    """Cheapest edits, then first letters in ASCII order, by widening all sequences of edits in order of cost."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = (text or "").strip(" \t\n\x0b\f\r")
        key = (role or "", text or "")
        faults.append("blank" if not body else "duplicate" if key in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(key)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, at, roles, turns = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        steps = [("I", 5, at, c, (name, "")) for c, name in (("u", "user"), ("a", "assistant"))]
        if at < len(rows):
            role, text = rows[at][1] or "", rows[at][2] or ""
            steps.append(("D", 2, at + 1, "", None))
            if faults[at] in ("", "truncated"):
                more = 5 if faults[at] else 0
                steps.append(("K", more, at + 1, role[:1] or " ", (role, text)))
                steps += [("R", 1 + more, at + 1, c, (name, text)) for c, name in (("u", "user"), ("a", "assistant"))]
        for letter, price, to, added, turn in steps:
            if re.fullmatch("(s?(ua)*u?)?", roles[-1:].replace("a", "ua") + added):
                heapq.heappush(heap, (cost + price, letters + letter, to, roles + added, turns + ((turn,) if turn else ())))
    initials = [(r[1] or " ")[0] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, turns


def made_up_chats(seed, count, longest):
    """Invented chats with missing, repeated and unfinished turns."""
    rng = random.Random(seed)
    chats = {}
    for conv in range(count):
        rows = []
        for turn in range(rng.randrange(1, longest)):
            role = rng.choice(["user", "assistant"] * 6 + ["system", "tool", "", None])
            text = rng.choice([f"Text {turn}.", f"Text {turn}.", f"no end {turn}", "Same!", " \n", None, "Ends in space? \n"])
            rows.append((turn if rng.random() < 0.97 else None, role, text))
        if len({r[0] for r in rows}) == len(rows):
            chats[conv] = rows
    return chats


def compare(spark, chats, parts):
    data = [(conv, *row, "kept out", 0) for conv, rows in chats.items() for row in rows]
    turns = spark.createDataFrame(data, SCHEMA).repartition(3)
    plan = plan_repairs(turns, parts)
    report = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in repair_report(plan).collect()}
    new = {}
    for r in repaired_turns(turns, plan).orderBy("part", "place").collect():
        new.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(report) == set(chats)
    for conv, rows in chats.items():
        *counts, turns_now = search(ordered(rows))
        assert report[conv] == tuple(counts), rows
        assert tuple(new.get(conv, [])) == turns_now, rows
    return plan


def test_equals_search(spark):
    compare(spark, made_up_chats(1, 300, 9), 2)


def test_long_conversations_cut_into_stretches(spark):
    chats = made_up_chats(2, 60, 60)
    # One chat of unfinished turns only, whose costs no pass can settle at once, and one of copies.
    chats[900] = [(i, "user" if i % 2 else "assistant", f"unfinished {i}") for i in range(40)] + [(40, "user", "Done."), (41, "user", "Done!")]
    chats[901] = [(i, "user", "Same.") for i in range(50)]
    chats[None] = [(0, "user", "No id."), (1, "assistant", "None.")]
    plan = compare(spark, chats, 40)
    assert plan.groupBy("conv_id").count().where("count > 1").count() > 10


def test_copies_of_a_turn_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    assert [tuple(r) for r in repair_report(plan_repairs(turns)).collect()] == [(1, 0, 1, 0, 1, 2, "KDK")]
    assert plan_repairs(turns.limit(0)).count() == 0
