"""Mixing sources to target weights.

Each source gets a budget of words. Its documents are put in a random but repeatable order by a hash key, and the
budget runs along that order: past whole rounds of the source it repeats them, and it ends at an exact word.
What decides is therefore one cut per source, found by prefix sums in two levels: over equal ranges of the hash key,
then over the documents of the one range in which the budget ends. No source is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.texts import small_side, with_columns_free, word_count
from policyflow.session import checkpoint_root

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)

#: Most times that a source may be repeated.
MOST_EPOCHS = 3

#: Bits of the hash key that name its range: a source of 10^10 documents has 150,000 in each of the 65,536 ranges.
RANGE_BITS = 16


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_epochs: int = MOST_EPOCHS, share: float = 1.0
) -> DataFrame:
    """Adds to (source, source_size) each source's `target` in words.

    `share` of all words is dealt out by weight. A target stops at `most_epochs` times its source's size, and what
    is over goes to the other sources by weight until none is above. In order of size per weight the capped sources
    come first, so one running sum finds the level at which the others share. Needs one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.lit([float(w) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    cap = most_epochs * F.col("source_size")
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (share * F.col("total") - earlier("cap")) / (F.col("all_weights") - earlier("weight"))
    return (
        sizes.withColumns({"weight": weight, "cap": cap})
        .withColumns(
            {
                "fill": F.col("cap") / F.col("weight"),
                "total": F.sum("source_size").over(everything),
                "all_weights": F.sum("weight").over(everything),
            }
        )
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _order_key(seed: int) -> Column:
    """A repeatable random key from 0 to 2^63 - 1."""
    return F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit(2**63 - 1))


def _cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: whole `epochs` of it, then `rest` words up to the document at (cut_key, cut_id, cut_size).

    `part` is what that document gives in the last round; rows that repeat it share this.
    """
    budget = F.round("target").cast("long")
    goal = targets.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long").alias("epochs"),
    ).withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    running = Window.partitionBy("source").orderBy("range")
    start = ranges.withColumn("start", F.sum("size").over(running) - F.col("size"))
    inside = (F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("size"))
    last = start.join(goal, F.col("source").eqNullSafe(F.col("of"))).where(inside).select("of", F.col("range").alias("at"), "start", "rest")
    near = (
        rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .groupBy("of", "start", "rest", "key", "doc_id", "size")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    running = Window.partitionBy("of").orderBy("key", "doc_id", "size")
    own = F.col("size") * F.col("copies")
    cut = (
        near.withColumn("from", F.col("start") + F.sum(own).over(running) - own)
        .where((F.col("from") <= F.col("rest")) & (F.col("rest") < F.col("from") + own))
        .select(
            F.col("of").alias("cut_of"),
            F.struct("key", "doc_id", "size").alias("cut"),
            F.floor((F.col("rest") - F.col("from")) / F.col("copies")).alias("part"),
        )
    )
    return goal.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")


def mixed_words(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """Per row of `docs`: doc_id, its size in words, source_size, the source's target, and the words taken of it.

    `taken` counts repeats: it is `size` for every whole epoch, plus `size` again for documents before the source's
    cut, or the first few words of the document in which the budget ends. Null and blank texts have no words and
    give none; the null source is one like others and comes last. Rows with the same id and size at the cut share it
    evenly. The same rows give the same mix in any order or partitioning. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    key = _order_key(seed)
    rows = (
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))
        .withColumn("range", F.shiftright("key", 63 - RANGE_BITS))
        .checkpoint()
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = _cuts(rows, source_targets(sizes, weights, most_epochs)).checkpoint()
    here = F.struct("key", "doc_id", "size")
    last = F.when(F.col("cut").isNull() | (here > F.col("cut")), 0).when(here == F.col("cut"), F.col("part")).otherwise(F.col("size"))
    return rows.join(small_side(cuts), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"),
        "source",
    )


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """The documents of the mix: a row for every epoch in which a document is taken, with the columns of `docs`.

    Where a budget ends inside a document, that row's text ends after the last word taken. A column `n_chars` is
    brought up to date. Documents that the mix takes no word of are left out.
    """
    taken = mixed_words(docs, weights, most_epochs, seed).where("taken > 0")
    plan = taken.select(F.col("doc_id").alias("mix_id"), F.col("size").alias("mix_words"), F.col("taken").alias("mix_taken")).distinct().checkpoint()
    words_left = (F.col("mix_taken") % F.col("mix_words")).cast("int")
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each a word and the space before it
    head = F.array_join(F.slice(pieces, F.lit(1), words_left), "")
    whole = F.floor(F.col("mix_taken") / F.col("mix_words"))
    rounds = F.sequence(F.lit(1), F.ceil(F.col("mix_taken") / F.col("mix_words")))
    sized = docs.withColumn("mix_size", word_count(F.col("text")))
    same = sized["doc_id"].eqNullSafe(F.col("mix_id")) & (F.col("mix_size") == F.col("mix_words"))
    copies = sized.join(small_side(plan), same).withColumn("mix_round", F.explode(rounds))
    cut = F.col("mix_round") > whole
    changed = {"text": F.when(cut, head).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.char_length(head)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return copies.withColumns(changed).select(*docs.columns)
