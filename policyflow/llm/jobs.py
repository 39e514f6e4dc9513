"""One function for each corpus job: (spark, folder) -> DataFrame, over the tables under the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.decontamination import contamination
from policyflow.llm.language_id import learn_languages, predict_languages
from policyflow.llm.line_dedup import without_repeated_passages
from policyflow.llm.near_duplicates import near_duplicates
from policyflow.llm.pii import KINDS as PERSONAL_KINDS
from policyflow.llm.pii import personal_data
from policyflow.llm.quality_outliers import quality_verdicts
from policyflow.llm.secret_scan import KINDS as SECRET_KINDS
from policyflow.llm.secret_scan import listed, secrets
from policyflow.llm.sharding import shard_documents
from policyflow.llm.source_mix import mixed_words
from policyflow.llm.token_alignment import align, tokenizers_in
from policyflow.llm.toxicity import learn_lexicon, toxicity
from policyflow.llm.url_filter import rule_table, url_verdicts
from policyflow.sources.tables import read_table


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    return without_repeated_passages(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixed_words(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it is kept as ordinary text."""
    return quality_verdicts(read_table(spark, folder, "documents")).drop("row")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal bytes; `grown_shard` is null, as bytes decide, not keys."""
    shards = shard_documents(read_table(spark, folder, "documents"))
    return shards.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark; the items are given by the SHA-256 of their ids."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain kinds, and all spans."""
    found = personal_data(read_table(spark, folder, "documents"))
    counts = [F.regexp_count("plain_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in PERSONAL_KINDS]
    return found.select("doc_id", *counts, F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known forms, and all spans."""
    found = secrets(read_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    # A second parameter of the function would be given the place in the array.
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(SECRET_KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by a checksum of the id, is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity(docs, learn_lexicon(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, and by which rule."""
    return url_verdicts(read_table(spark, folder, "pages"), rule_table(spark))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one that stays."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, with counts over the whole corpus."""
    return align(read_table(spark, folder, "documents"), tokenizers_in())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of the id, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
