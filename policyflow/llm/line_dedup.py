"""Line dedup by aligning pairs of documents.

Passages that recur across documents are removed from all but the first. A passage is a run of lines with enough words.

Pairs are found by shared lines: every passage is made up of shortest runs, those that reach the number of words from one
of its lines on, or back from one, and each document is paired with the first that holds one of its runs. The lines of a
pair are aligned by patience diff: lines that both have once are matched in the longest order that both keep, then what lies
between them in the same way. Aligned blocks with enough words are deleted from the later document.

An alignment keeps one order, so it passes over a passage that stands elsewhere in the first document, or twice. Runs that
are still there after it and have an earlier holder are deleted too. A document has at most two runs for each line, so the
work grows with the text, not with the number of documents that overlap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.texts import bind, row_key, small_side, word_count
from policyflow.session import checkpoint_root

#: Fewest words in a run of lines that is deleted.
LEAST_WORDS = 40


def shortest_runs(places: Sequence[int], words: Sequence[int], least_words: int) -> Iterator[tuple[int, int]]:
    """First and last index of the shortest runs with enough words from each line on and back from each line.

    Lines follow each other in a run if their places do.
    """
    start = begun = total = 0
    for end, n in enumerate(words):
        if end and places[end] != places[end - 1] + 1:
            start, begun, total = end, end, 0
        total += n
        while start < end and total - words[start] >= least_words:
            total -= words[start]
            start += 1
        if total >= least_words:
            yield from ((i, end) for i in range(min(begun, start), start + 1))
            begun = start + 1


def patience_matches(mine: Sequence[int], theirs: Sequence[int]) -> list[tuple[int, int]]:
    """Places of lines that a patience diff matches in two documents, in order."""
    found, open_parts = [], [(0, len(mine), 0, len(theirs))]
    while open_parts:
        a, b, c, d = open_parts.pop()
        while a < b and c < d and mine[a] == theirs[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and mine[b - 1] == theirs[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        count_a, count_b = Counter(mine[a:b]), Counter(theirs[c:d])
        at = {line: j for j, line in enumerate(theirs[c:d], c) if count_b[line] == 1 and count_a[line] == 1}
        # The longest run of common lines that both documents have in the same order.
        ends, before = [], {}
        for i, line in enumerate(mine[a:b], a):
            if line in at:
                k = bisect_left(ends, at[line], key=lambda e: e[1])
                before[i] = ends[k - 1] if k else None
                ends[k : k + 1] = [(i, at[line])]
        anchor = ends[-1] if ends else None
        while anchor:
            open_parts.append((anchor[0], b, anchor[1], d))
            b, d = anchor
            anchor = before[anchor[0]]
            if not anchor:
                open_parts.append((a, b, c, d))
    return sorted(found)


def aligned_blocks(mine: Sequence[tuple[int, int, int]], theirs: Sequence[tuple[int, int]], least_words: int) -> list[int]:
    """Lines of `mine`, by index, in blocks with enough words that are aligned with `theirs`.

    Lines are (place, line), with the number of words after it in `mine`. A block is made up of lines that follow each other
    in both documents.
    """
    out, block, last = [], [], None
    for i, j in [*patience_matches([x[1] for x in mine], [x[1] for x in theirs]), (None, None)]:
        place = None if i is None else (mine[i][0], theirs[j][0])
        if last is None or place != (last[0] + 1, last[1] + 1):
            out += block if sum(mine[k][2] for k in block) >= least_words else []
            block = []
        block.append(i)
        last = place
    return out


def _shared_lines(docs: DataFrame) -> DataFrame:
    """(row, doc_id, place, at, line, words) for lines that two documents hold or more.

    `at` counts all lines from 0, `place` those with a word. Writing the shared lines before they are joined leaves the
    join free to split the rows of a very common line.
    """
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))),
        lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"),
    )
    rows = docs.where("text is not null").select("doc_id", row_key().alias("row"), F.posexplode(lines).alias("place", "x"))
    hashed = rows.select("row", "doc_id", "place", "x.at", F.xxhash64("x.line").alias("line"), word_count(F.col("x.line")).alias("words"))
    holders = hashed.groupBy("line").agg(F.min("row").alias("low"), F.max("row").alias("high"))
    shared = holders.where("low != high").select("line").checkpoint()
    return hashed.join(small_side(shared), "line")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(row, lines): the lines, counted from 0, to delete from documents whose `row_key` is `row`."""
    checkpoint_root(docs.sparkSession)
    line = F.struct("place", "at", "line", "words")
    texts = _shared_lines(docs).distinct().groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(line)).alias("lines")).checkpoint()

    @F.pandas_udf("array<struct<run:long,lines:array<int>>>")
    def runs_of(places: pd.Series, ats: pd.Series, lines: pd.Series, words: pd.Series) -> pd.Series:
        out = []
        for place, at, line, n in zip(places, ats, lines, words, strict=True):
            runs = shortest_runs(place.tolist(), n.tolist(), least_words)
            out.append([{"run": _key(line[i : k + 1]), "lines": at[i : k + 1]} for i, k in runs])
        return pd.Series(out, dtype=object)

    found = runs_of("lines.place", "lines.at", "lines.line", "lines.words")
    runs = texts.select("doc_id", "row", F.explode(found).alias("x")).select("doc_id", "row", "x.*").checkpoint()
    holders = runs.groupBy("run").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.min("row").alias("low"), F.max("row").alias("high"))
    first = holders.where("low != high").select("run", F.col("first.row").alias("first_row")).checkpoint()
    later = runs.join(small_side(first), "run").where("row != first_row").checkpoint()

    @F.pandas_udf("array<int>")
    def aligned(ats: pd.Series, places: pd.Series, lines: pd.Series, words: pd.Series, their_places: pd.Series, their_lines: pd.Series) -> pd.Series:
        out = []
        for at, place, line, n, other_place, other in zip(ats, places, lines, words, their_places, their_lines, strict=True):
            common = np.isin(other, line)
            mine = list(zip(place.tolist(), line.tolist(), n.tolist(), strict=True))
            theirs = list(zip(other_place[common].tolist(), other[common].tolist(), strict=True))
            out.append(at[aligned_blocks(mine, theirs, least_words)])
        return pd.Series(out, dtype=object)

    pairs = later.select("row", "first_row").distinct()
    mine, theirs = (texts.select(F.col("row").alias(name), F.col("lines").alias(lines)) for name, lines in (("row", "mine"), ("first_row", "theirs")))
    columns = ["mine.at", "mine.place", "mine.line", "mine.words", "theirs.place", "theirs.line"]
    met = pairs.join(theirs, "first_row").join(mine, "row").select("row", aligned(*columns).alias("lines"))
    blocks = met.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("gone")).checkpoint()
    left = later.join(small_side(blocks), "row", "left").where(F.size(F.array_except("lines", F.coalesce("gone", F.array().cast("array<int>")))) > 0)
    found = left.select("row", "lines").unionByName(blocks.where("size(gone) > 0").select("row", F.col("gone").alias("lines")))
    return found.select("row", F.explode("lines").alias("line")).groupBy("row").agg(F.collect_set("line").alias("lines"))


def _key(lines: np.ndarray) -> int:
    """One number for a run of lines."""
    return int.from_bytes(blake2b(lines.tobytes(), digest_size=8).digest(), "little", signed=True)


def without_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` with repeated passages deleted from `text`, and the columns n_lines and n_removed.

    A passage is a run of whole lines with `least_words` words or more that an earlier document, by doc_id, has too. The
    first document that holds a line always keeps it. n_lines counts the lines of the text as it was, n_removed those
    deleted. Null texts stay null and have no lines. Rows with the same id and text count as one document and are
    treated alike. Columns that are already named so are replaced; others pass unchanged.
    """
    found = repeated_passages(docs, least_words).select("row", "lines").checkpoint()
    # The document is one column while it is joined, so no name of its own can clash.
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    joined = rows.join(small_side(found).alias("found"), F.col("key") == F.col("found.row"), "left")
    lines, gone = F.split("doc.text", "\n"), F.col("found.lines")
    # Working out the places that stay spares a search of all deleted ones for every line.
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    rest = bind(lines, lambda own: F.array_join(F.transform(places, lambda i: F.get(own, i)), "\n"))
    return joined.select(
        *[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c.lower() not in {"text", "n_lines", "n_removed"}],
        F.when(gone.isNull(), F.col("doc.text")).otherwise(rest).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_removed"),
    )
