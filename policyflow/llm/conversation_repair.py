"""Repair of conversations whose turns are damaged, by iterative-deepening A*.

A sound conversation may open with a system turn, and then a user and an assistant take turns. Blank and repeated turns have
to go; other turns can be kept, given to the other speaker or deleted, and turns without text can be put in between. The
cheapest edits win, and of equally cheap ones those that come first when written with one letter for each edit.

The search goes depth first through the edits in that order and gives up where the cost so far and the least that the rest
must cost exceed a bound, which rises until a path is found; the first one is the answer. A table remembers the states that
failed and with how much left to spend, so none is searched twice in vain.

A conversation of any length is searched in windows of consecutive turns, each for every state it can begin and end in, and
the windows' answers are put together from the last one back. So no task searches more than a window at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.texts import SPACES, small_side
from policyflow.session import checkpoint_root, written

#: Most turns that are searched at once.
WINDOW = 64

#: What the edits cost: delete a turn, insert an empty one, keep one, give one to the other speaker. Turns that break off and stay cost more.
COSTS, BROKEN_OFF = {"D": 3, "I": 2, "K": 0, "R": 2}, 1

#: Who has spoken last: nobody, the system, the user, the assistant. From each state, who may speak next, and the state after.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}

#: Turns to insert before a conversation can end in a state.
CLOSING = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}


def _speaker(state: int) -> str:
    """Whether the user or the assistant may speak next."""
    return "a" if state == USER else "u"


def search(turns: str, start: int, goal: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one state to another, or None if none do.

    A turn is the first letter of its role, `s`, `u`, `a` or `o` for any other, as a capital if its text breaks off; turns
    that must be deleted are digits. Every insertion comes before a turn.
    """
    least = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        least[i] = least[i + 1] + (COSTS["D"] if turns[i].isdigit() else BROKEN_OFF if turns[i].isupper() else 0)
    failed: dict[tuple[int, int], int] = {}

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        turn, other = turns[i], _speaker(state)
        yield "D", COSTS["D"], i + 1, state
        yield "I", COSTS["I"], i, NEXT[state][other]
        if not turn.isdigit():
            more = BROKEN_OFF if turn.isupper() else 0
            if turn.lower() in NEXT[state]:
                yield "K", COSTS["K"] + more, i + 1, NEXT[state][turn.lower()]
            yield "R", COSTS["R"] + more, i + 1, NEXT[state][other]

    def deepen(i: int, state: int, left: int) -> str | None:
        if i == len(turns):
            return "" if state == goal else None
        if failed.get((i, state), -1) >= left:
            return None
        for letter, cost, after, then in edits(i, state):
            if cost + least[after] <= left:
                rest = deepen(after, then, left - cost)
                if rest is not None:
                    return letter + rest
        failed[i, state] = left
        return None

    opens = start == START and goal == SYSTEM and "s" in turns.lower()
    if goal in (START, SYSTEM) and start != goal and not opens:
        return None
    # Deleting every turn, after two insertions at most, always leads to a state that can be reached.
    for bound in range(least[0], COSTS["D"] * len(turns) + 2 * COSTS["I"] + 1):
        found = deepen(0, start, bound)
        if found is not None:
            return bound, found
    return None


@lru_cache(maxsize=100_000)
def searches(turns: str) -> tuple[str | None, ...]:
    """`search` for each state to begin in and each to end in, as `cost letters`."""
    found = [search(turns, start, goal) for start in NEXT for goal in NEXT]
    return tuple(f"{x[0]} {x[1]}" if x else None for x in found)


def cheapest(windows: list[tuple[str | None, ...]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest edits of a whole conversation, and for each window the state it begins in and its letters.

    Letters of one window from one state differ before either ends, so the first window in which two ways differ decides
    which comes first.
    """
    ahead = {state: COSTS["I"] * len(more) for state, more in CLOSING.items()}
    choices = []
    for window in reversed(windows):
        best = {}
        for start in NEXT:
            ways = []
            for goal in NEXT:
                if window[4 * start + goal]:
                    cost, letters = window[4 * start + goal].split(" ")
                    ways.append((int(cost) + ahead[goal], letters, goal))
            best[start] = min(ways)
        ahead = {start: way[0] for start, way in best.items()}
        choices.append(best)
    state, path = START, []
    for best in reversed(choices):
        path.append((state, best[state][1]))
        state = best[state][2]
    return ahead[START], path


def outcomes(turns: str, state: int, letters: str) -> tuple[list[str], int]:
    """What each turn becomes, and the state after the last.

    `u` and `a` are inserted turns, `=` is the turn itself, `U` and `A` are the turn with another role; a deleted turn is "".
    """
    out = []
    for turn, edit in zip(turns, re.findall("I*[DKR]", letters), strict=True):
        made = ""
        for letter in edit:
            speaker = turn.lower() if letter == "K" else _speaker(state)
            if letter != "D":
                made += {"I": speaker, "K": "=", "R": speaker.upper()}[letter]
                state = NEXT[state][speaker]
        out.append(made)
    return out, state


def _in_order(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, `at`, which counts on within a conversation, and `window`.

    Sorting by range spreads a very long conversation over many tasks; `arrival` also spreads a turn that is repeated very often.
    """
    rows = conversations.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("arrival"))
    order = ["conv_id", "turn", "role", "text", "arrival"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    return written(placed.drop("arrival").withColumn("window", F.floor(F.col("at") / WINDOW)), "turns")


def _with_fault(rows: DataFrame) -> DataFrame:
    """Adds `fault`, the first that a turn has: `blank`, `duplicate`, `truncated` or null."""
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    marked = rows.withColumn("said", F.right(said, F.lit(1))).withColumn("mark", F.xxhash64("role", "text"))
    first = marked.where("said != ''").groupBy("conv_id", "mark").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = first.where("n > 1").drop("n").checkpoint()
    fault = (
        F.when(F.col("said") == "", "blank")
        .when(F.col("first") < F.col("at"), "duplicate")
        .when(~F.col("said").isin(".", "!", "?"), "truncated")
    )
    return marked.join(small_side(repeated), ["conv_id", "mark"], "left").withColumn("fault", fault).drop("said", "mark", "first", "text")


def _shape(role: Column, fault: Column) -> Column:
    """The letter of a turn, as `search` takes it."""
    initial = F.substring(F.coalesce(role, F.lit("")), 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), F.translate(known, "suao", "1234")).when(fault == "truncated", F.upper(known)).otherwise(known)


def _illegal(turns: str) -> int:
    """Neighbours that don't follow each other in a sound conversation."""
    known = turns.lower().translate(str.maketrans("1234", "suao"))
    return sum(a + b not in {"su", "ua", "au"} for a, b in zip(known, known[1:]))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of the repaired ones.

    `conversations` has (conv_id, turn, role, text). Turns are taken by `turn`, nulls first, then by role and text. A turn
    is blank if its text is null or has only white space, else a duplicate if an earlier turn of the conversation has the
    same role and text, else truncated if it ends in none of `.!?`.

    The report has conv_id; gaps, the turn numbers missing between the first and the last; how many turns are blank,
    duplicate and truncated; illegal, the neighbours that don't follow each other in a sound conversation; cost; and audit,
    the letters of the cheapest edits. The turns have conv_id, at and part, which order them, role and text. Conversations of
    which nothing is left have a report only. Other columns are not read, and an empty table gives empty results.
    """
    checkpoint_root(conversations.sparkSession)
    rows = _in_order(conversations)
    faults = _with_fault(rows)
    turn = F.struct("at", _shape(F.col("role"), F.col("fault")).alias("letter"))
    sorted_turns = F.array_sort(F.collect_list(turn))
    counted = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    windows = faults.groupBy("conv_id", "window").agg(sorted_turns.alias("turns"), *counted)

    @F.pandas_udf("array<string>")
    def searched(turns: pd.Series) -> pd.Series:
        return turns.map(lambda t: list(searches(t)))

    shape = F.array_join("turns.letter", "")
    solved = windows.select("conv_id", "window", shape.alias("shape"), searched(shape).alias("ways"), "blank", "duplicate", "truncated")
    totals = [F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")]
    whole = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "shape", "ways"))).alias("w"), *totals)

    @F.pandas_udf("struct<cost:long,audit:string,illegal:long,made:array<array<string>>>")
    def put_together(shapes: pd.Series, ways: pd.Series) -> pd.DataFrame:
        out = []
        for own, found in zip(shapes, ways, strict=True):
            cost, path = cheapest([tuple(w) for w in found])
            made = []
            for turns, (state, letters) in zip(own, path, strict=True):
                became, end = outcomes(turns, state, letters)
                made.append(became)
            made[-1][-1] += CLOSING[end]
            audit = "".join(letters for _, letters in path) + "I" * len(CLOSING[end])
            out.append((cost, audit, _illegal("".join(own)), made))
        return pd.DataFrame(out, columns=["cost", "audit", "illegal", "made"])

    answers = written(whole.withColumn("answer", put_together("w.shape", "w.ways")).select("conv_id", "w.window", "blank", "duplicate", "truncated", "answer.*"), "repairs")
    numbers = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1).alias("span"), F.count_distinct("turn").alias("n"))
    gaps = numbers.select("conv_id", F.coalesce(F.col("span") - F.col("n"), F.lit(0)).alias("gaps"))
    report = answers.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    became = answers.select("conv_id", F.explode(F.arrays_zip("window", "made")).alias("x")).select("conv_id", "x.window", "x.made")
    begins = rows.groupBy("conv_id", "window").agg(F.min("at").alias("begin"))
    placed = rows.join(became.join(begins, ["conv_id", "window"]), ["conv_id", "window"])
    made = placed.select("conv_id", "at", "role", "text", F.get("made", (F.col("at") - F.col("begin")).cast("int")).alias("made")).where("made != ''")
    parts = made.select("conv_id", "at", "role", "text", F.posexplode(F.split("made", "")).alias("part", "as"))
    role = F.when(F.lower("as") == "u", "user").when(F.lower("as") == "a", "assistant").otherwise(F.col("role"))
    return report, parts.select("conv_id", "at", "part", role.alias("role"), F.when(F.col("as").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the repaired turns, written as `role:text` with a line break between them.

    A digest is worked out turn by turn, so a conversation need not fit into memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = None, sha256(), []
        for batch in batches:
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if conv == current:
                    state.update(b"\n")
                else:
                    done += [(current, state.hexdigest())] if current is not None else []
                    current, state = conv, sha256()
                state.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
            done = []
        if current is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "sha256"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    return ordered.select("conv_id", "role", "text").mapInPandas(digest, f"conv_id {id_type}, sha256 string")
