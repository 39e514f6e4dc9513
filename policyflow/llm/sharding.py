"""Sharding by sampled splitters.

Documents are put in order of a hash of their text, and the order is cut into shards of near equal bytes. The
cuts come from a sample in which a document's chance is in proportion to its size, so the sample's quantiles
part the bytes, not the rows. The ranges between them are measured, and a range that holds more than its share is
subdivided: a text with very many copies has a range of its own, which is split by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.texts import small_side, with_columns_free
from policyflow.session import checkpoint_root

SHARDS = 8

#: Ranges for each shard: the bytes of two shards differ by about one part in this many.
RANGES_PER_SHARD = 128

#: Samples drawn for each range.
SAMPLES_PER_RANGE = 40

#: Rows of a shard that are numbered together.
ROWS_PER_BLOCK = 100_000


def _unit(*parts: Column) -> Column:
    """A repeatable random number from 0 up to 1."""
    return F.xxhash64(*parts).bitwiseAND(F.lit(2**52 - 1)) / F.lit(float(2**52))


def _text_key() -> Column:
    """A hash of the text from 0 to 2^52 - 1, which approximate quantiles return unchanged."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**52 - 1))


def splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """At most `ranges` - 1 text keys that part the bytes of (key, doc_id, size) rows into near equal ranges.

    A row is drawn once for every `step` bytes, and once more with the chance that the rest gives.
    """
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    draws = F.floor(F.col("size") / step + _unit(F.lit(3), "doc_id", "key")).cast("int")
    drawn = rows.withColumn("draws", draws).where("draws > 0")
    sample = drawn.select("key", F.explode(F.sequence(F.lit(1), "draws")))
    quantiles = F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100 * ranges)
    return sorted(set(sample.agg(quantiles).first()[0] or []))


def _range_of(key: Column, cuts: list[int]) -> Column:
    """Twice the number of cuts below the key, plus 1 if it is a cut: each cut has a range of its own.

    The cuts are searched in two levels, first every `width`-th, then those between.
    """
    if not cuts:
        return F.lit(0)
    width = max(1, int(len(cuts) ** 0.5))
    blocks = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    heads, inner = F.lit([b[0] for b in blocks]), F.lit(blocks)
    block = F.size(F.filter(heads, lambda c: c < key))
    within = F.coalesce(F.size(F.filter(F.get(inner, block - 1), lambda c: c < key)), F.lit(0))
    below = F.greatest(block - 1, F.lit(0)) * width + F.when(block > 0, within).otherwise(0)
    return 2 * below + F.array_contains(F.lit(cuts), key).cast("int")


def _placed(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, key, shard) per row of `docs`; `key` is a hash of the text."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), _text_key().alias("key")
    ).checkpoint()
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = shards * RANGES_PER_SHARD
    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters(rows, ranges, total)))

    measured = ranged.groupBy("range").agg(F.sum("size").alias("range_size"))
    overfull = F.col("range_size") / F.lit(max(1.0, 2 * total / ranges))
    parts = measured.select("range", F.greatest(F.lit(1), F.ceil(overfull)).cast("int").alias("parts"))
    spread = F.when(F.col("range") % 2 == 1, _unit(F.lit(5), "doc_id", "key")).otherwise(_unit(F.lit(7), "key"))
    pieces = ranged.join(small_side(parts), "range").withColumn("part", F.floor(spread * F.col("parts")).cast("int")).drop("parts")

    sizes = pieces.groupBy("range", "part").agg(F.sum("size").alias("piece_size"))
    upto = F.sum("piece_size").over(Window.orderBy("range", "part"))
    middle = (upto - F.col("piece_size") / 2) * shards / F.lit(float(max(total, 1)))
    homes = sizes.select("range", "part", F.least(F.floor(middle), F.lit(shards - 1)).cast("int").alias("shard"))
    return pieces.join(small_side(homes), ["range", "part"]).select("doc_id", "size", "text_crc32", "key", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of `docs`: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law, shard from 0, and slot.

    The law is `bytes`: the sizes of the shards are near equal. Equal texts share a shard unless their copies fill
    a range. `slot` numbers a shard's rows from 0 without gaps. Null texts have size 1 and the checksum of an empty
    text. Repeated rows are rows like others. The same rows always get the same shard; rows that are the same in every
    respect may change slots. An empty table gives an empty result.
    """
    placed = _placed(docs, shards).checkpoint()
    blocks = max(64, placed.count() // (shards * ROWS_PER_BLOCK))
    blocked = placed.withColumn("block", F.floor(_unit(F.lit(9), "doc_id") * blocks).cast("int"))
    counts = blocked.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "key")) - 1
    return (
        blocked.withColumn("number", number)
        .join(small_side(counts.select("shard", "block", first.alias("first"))), ["shard", "block"])
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("first") + F.col("number")).alias("slot"))
    )


def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """`docs` with a column `shard`, by the same rule as `shard_documents`; a column already named so is replaced."""
    placed = _placed(docs, shards)
    homes = placed.select(*[F.col(c).alias(f"shard_of_{c}") for c in ("doc_id", "key", "shard")]).distinct().checkpoint()
    own = with_columns_free(docs, "shard")
    same_text = _text_key() == F.col("shard_of_key")
    return own.join(small_side(homes), F.col("doc_id").eqNullSafe(F.col("shard_of_doc_id")) & same_text).select(
        *own.columns, F.col("shard_of_shard").alias("shard")
    )
