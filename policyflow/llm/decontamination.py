"""Benchmark decontamination by winnowing.

A text that shares `SPAN` words in a row with a benchmark item is contaminated. Of every `SPAN` words only the smallest
hash of their `GRAM`-word phrases is kept as a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Equal spans have
equal fingerprints, so no shared span is missed, while a text has far fewer fingerprints than words. Where a
document and the benchmark have a fingerprint in common, the hit is extended: the document's whole spans are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.texts import bind, row_key, small_side
from policyflow.session import checkpoint_root

#: Words in a row that count as shared text. Items with fewer words are looked for whole.
SPAN = 10

#: Words in a phrase that is hashed for fingerprints.
GRAM = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Words without case or punctuation: runs of ASCII letters and digits and of all other characters; empty for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def _phrases(ws: Column, length: int) -> Column:
    """A hash for each run of `length` words, by its first word; an empty array for shorter texts."""
    starts = F.slice(ws, 1, F.greatest(F.size(ws) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(F.lit(length), w, *[F.get(ws, i + k) for k in range(1, length)]))


def fingerprints(ws: Column, span: int) -> Column:
    """The distinct fingerprints of a text's words: the smallest phrase of every `span` words in a row.

    Spans shorter than `SPAN` are their own fingerprints.
    """
    if span < SPAN:
        return F.array_distinct(_phrases(ws, span))
    window = span - GRAM + 1

    def smallest(grams: Column) -> Column:
        starts = F.slice(grams, 1, F.greatest(F.size(grams) - (window - 1), F.lit(0)))
        return F.transform(starts, lambda g, i: F.least(g, *[F.get(grams, i + k) for k in range(1, window)]))

    return F.array_distinct(bind(_phrases(ws, GRAM), smallest))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document shares a span with an item: (row, at, span, item_id).

    `row` is the document's `row_key`, `at` the span's first word from 0, `span` its length in words.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("ws")).where(F.size("ws") > 0)
    items = items.withColumn("span", F.least(F.size("ws"), F.lit(SPAN))).checkpoint()
    texts = docs.select(row_key().alias("row"), "text")
    found = None
    for span in sorted(r[0] for r in items.select("span").distinct().collect()):
        own = items.where(F.col("span") == span)
        prints = own.select(F.explode(fingerprints(F.col("ws"), span)).alias("print")).distinct().checkpoint()
        spans = own.select("item_id", F.explode(_phrases(F.col("ws"), span)).alias("hash")).distinct().checkpoint()
        hit = (
            texts.select("row", F.explode(bind(plain_words(F.col("text")), lambda ws: fingerprints(ws, span))).alias("print"))
            .join(small_side(prints), "print", "left_semi")
            .select("row")
            .distinct()
            .checkpoint()
        )
        extended = texts.join(small_side(hit), "row", "left_semi").select(
            "row", F.posexplode(bind(plain_words(F.col("text")), lambda ws: _phrases(ws, span))).alias("at", "hash")
        )
        hits = extended.join(small_side(spans), "hash").select("row", "at", F.lit(span).alias("span"), "item_id")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        of = benchmark.schema["item_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"row long, at int, span int, item_id {of}")
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_hit, n_items, item_ids and contaminated.

    n_hit counts the document's words inside any span that an item has too, n_items the items with such spans and
    item_ids lists them, sorted as text. Texts are compared whole, without case and punctuation. Null and empty texts
    have no words and hit nothing; nor do such items. Repeated items count once by their id. Repeated document rows are
    each reported. An empty benchmark leaves all documents clean.
    """
    covered = F.array_distinct(
        F.flatten(F.transform("places", lambda p: F.sequence(p["at"], p["at"] + p["span"] - 1)))
    )
    by_row = (
        benchmark_hits(docs, benchmark)
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("at", "span")).alias("places"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        )
        .select("row", F.size(covered).cast("long").alias("n_hit"), "item_ids")
        .checkpoint()
    )
    counted = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"), row_key().alias("row"))
    return counted.join(small_side(by_row), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that share no span with an item of the benchmark."""
    hit = benchmark_hits(docs, benchmark).select(F.col("row").alias("contaminated_row")).distinct().checkpoint()
    return docs.join(small_side(hit), row_key() == F.col("contaminated_row"), "left_anti")
