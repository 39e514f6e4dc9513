"""Conversation repair against a search of every sequence of edits. All turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

from policyflow.llm.conversation_repair import cheapest, conversation_digests, outcomes, repair, searches

SCHEMA = "conv_id long, turn long, role string, text string, at string, window string"


def every_repair(turns, limit):
    """(cost, letters, outcome) of all ways to repair the turns that cost `limit` at most."""
    found, open_ways = [], [(0, "", "", 0)]
    while open_ways:
        cost, letters, made, i = open_ways.pop()
        if cost > limit:
            continue
        turn = turns[i] if i < len(turns) else None
        options = [("I", 2, "u", i), ("I", 2, "a", i)]
        if turn:
            options.append(("D", 3, "", i + 1))
            if turn not in "1234":
                more = turn.isupper()
                options += [("K", more, turn.lower(), i + 1), ("R", 2 + more, "u", i + 1), ("R", 2 + more, "a", i + 1)]
        elif made.removeprefix("s") == "ua" * (len(made) // 2) and made != "s":
            found.append((cost, letters, made))
        for letter, more, role, after in options:
            spoken = (made + role).removeprefix("s")
            if spoken == ("ua" * len(turns) * 3)[: len(spoken)]:
                open_ways.append((cost + more, letters + letter, made + role, after))
    return found


def test_first_of_the_cheapest_edits():
    rng = random.Random(1)
    for n in range(300):
        turns = "".join(rng.choices("suaoUA12", weights=[1, 4, 4, 1, 1, 1, 1, 1], k=1 + n % 6))
        cost, path = cheapest([searches(turns)])
        best = min(every_repair(turns, cost))
        assert len(outcomes(turns, *path[0])[0]) == len(turns)
        assert best[0] == cost and best[1].startswith(path[0][1]) and set(best[1][len(path[0][1]) :]) <= {"I"}, turns
        for cut in range(1, len(turns)):
            again, parts = cheapest([searches(turns[:cut]), searches(turns[cut:])])
            assert (again, "".join(x for _, x in parts)) == (cost, path[0][1]), turns


def test_long_and_odd_conversations(spark):
    rng = random.Random(2)
    rows, texts = [], ["Yes.", "Why?", "I see", " ", None, "So it is!"]
    for conv, size in enumerate([1, 2, 5, 9, 300, 700]):
        for turn in range(size):
            text = f"{turn} {rng.choice(texts)}" if rng.random() < 0.7 else rng.choice(texts)
            rows.append((conv, None if rng.random() < 0.05 else 2 * turn, rng.choice(["user", "assistant", "system", "tool", None]), text, "x", "y"))
    rows.append(rows[-1])
    report, turns = repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r["conv_id"]: r for r in report.collect()}
    made = {}
    for r in turns.orderBy("conv_id", "at", "part").collect():
        made.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = dict(tuple(r) for r in conversation_digests(turns).collect())
    assert set(digests) == set(made)
    for conv in range(6):
        own = sorted((r[1:4] for r in rows if r[0] == conv), key=lambda r: tuple((x is not None, x) for x in r))
        said, shape, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in own:
            letter = (role or "o")[0].replace("t", "o")
            fault = "blank" if not (text or "").strip() else "duplicate" if (role, text) in said else "" if text[-1] in ".!?" else "truncated"
            said.add((role, text))
            faults |= {fault: faults[fault] + 1} if fault else {}
            shape += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        # Deleted turns are alike whatever their role.
        cost, path = cheapest([searches(shape[i : i + 50].replace("x", "1")) for i in range(0, len(shape), 50)])
        letters = "".join(x for _, x in path)
        audit = got[conv]["audit"]
        assert (got[conv]["cost"], audit[: len(letters)]) == (cost, letters) and set(audit[len(letters) :]) <= {"I"}
        assert {f: got[conv][f] for f in faults} == faults
        numbers = {t for t, *_ in own if t is not None}
        assert got[conv]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        roles = [role for role, _ in made.get(conv, [])]
        rest = roles[1:] if roles[:1] == ["system"] else roles
        assert rest == ["user", "assistant"] * (len(rest) // 2)
        if made.get(conv):
            assert digests[conv] == sha256("\n".join(f"{r}:{t}" for r, t in made[conv]).encode()).hexdigest()


def test_empty_table(spark):
    report, turns = repair(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and turns.collect() == [] and conversation_digests(turns).collect() == []
