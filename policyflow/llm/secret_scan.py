"""Secrets in texts: known forms by pattern, and unknown ones by how random their characters are.

Passwords, access keys and long hexadecimal strings have forms that patterns catch. Other keys are just long strings
without sense. Two Markov models tell them apart from names and words: one gives the chance of each character after
the one before in random strings, the other in ordinary identifiers. Both are counted from labelled samples, and a
string is taken for a secret if it is much likelier under the first, by the log of the ratio of the two likelihoods.

Everything runs as column expressions. The models are one table with a number for each pair of characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.texts import bind, words
from policyflow.session import checkpoint_root

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds of secrets in the order in which they are listed.
KINDS = ("assign", "access", "hex", "random")

#: Characters that the models know; others count as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Strings that the models are asked about.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Ratio, as a logarithm, from which a string is a secret: e^12 times likelier to be random.
LEAST_RATIO = 12.0

#: Documents whose words are the samples of ordinary identifiers.
SAMPLE_DOCUMENTS = 2_000

#: Samples that are made of each form.
MADE_SAMPLES = 500

#: Weight of a character's overall frequency against what was seen after the character before it, in pairs.
PRIOR = 5.0

_MARK, _OTHER = "\x01", "\x02"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches that don't overlap, as (start, end, match) with places in characters and the end exclusive.

    Matches are fenced off with a control character that no pattern here can match, so the text splits into what
    lies between matches and the matches in turn. The same character in the text is first replaced by another.
    """
    fenced = F.regexp_replace(F.translate(text, _MARK, _OTHER), f"({pattern})", f"{_MARK}$1{_MARK}")

    def placed(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(
            parts,
            start,
            lambda acc, p: F.struct((acc["at"] + F.char_length(p)).alias("at"), F.array_append(acc["starts"], acc["at"]).alias("starts")),
            lambda acc: acc["starts"],
        )
        spans = bind(
            starts,
            lambda ss: F.transform(
                parts,
                lambda p, i: F.struct(F.get(ss, i).alias("start"), (F.get(ss, i) + F.char_length(p)).alias("end"), p.alias("match")),
            ),
        )
        return F.filter(spans, lambda _, i: i % 2 == 1)

    nothing = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(text.rlike(pattern), bind(F.split(fenced, _MARK), placed)).otherwise(nothing)


def known_secrets(text: Column) -> Column:
    """Secrets of known form as (start, kind, end, value), where `kind` counts in `KINDS`.

    assign: a word for a secret, `:` or `=`, and a value of 12 characters or more. access: `AKIA` and 14 or more capitals
    and digits. hex: 16 or more hexadecimal digits in a row. An assignment whose value is too short is passed over whole.
    """

    def spans(pattern: str, kind: int, value) -> Column:
        return F.transform(
            matches(text, pattern),
            lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), value(m["match"]).alias("value")),
        )

    assigned = spans(_ASSIGN, 0, lambda m: F.regexp_extract(m, _ASSIGN, 1))
    return F.concat(
        F.filter(assigned, lambda s: F.char_length(s["value"]) >= 12),
        spans("AKIA[A-Z0-9]{14,}", 1, lambda m: m),
        spans("[0-9a-f]{16,}", 2, lambda m: m),
    )


def made_samples(spark: SparkSession, count: int = MADE_SAMPLES) -> DataFrame:
    """(token, random) of forms that texts may hold none of: `count` of each, made from a checksum of their number.

    Random are base-64 strings, with and without signs. Ordinary are dates and times as file names have them, UUIDs, which
    identify but don't protect, and rows of one sign.
    """
    made = spark.range(count).select("id", F.sha2(F.col("id").cast("string"), 256).alias("hex"))
    key = F.base64(F.unhex("hex"))
    time = F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(2**31)))
    uuid = F.regexp_replace(F.substring("hex", 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    sign = F.substring(F.lit("=-_/+"), (F.col("id") % 5 + 1).cast("int"), F.lit(1))
    formats = ("yyyy-MM-dd", "yyyy/MM/dd/", "yyyyMMdd_HHmmss", "yyyyMMddHHmmss")
    ordinary = F.array(*[F.date_format(time, f) for f in formats], uuid, F.upper(uuid), F.repeat(sign, F.lit(30)))
    tokens = {True: F.array(key, F.translate(key, "+/=", "")), False: ordinary}
    parts = [made.select(F.explode(own).alias("token"), F.lit(label).alias("random")) for label, own in tokens.items()]
    return parts[0].unionByName(parts[1])


def labelled_samples(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(token, random) to train on: values of known secrets in all documents, the longer words of a sample of them, and `made_samples`.

    The sample holds about `sample_documents` documents, picked by a hash of their id. Words with a digit or a known secret are
    not in it, as they may be unknown secrets; how digits stand in ordinary strings is learned from the made samples.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    secret = docs.select(F.explode(known_secrets(text)).alias("s")).select(F.col("s.value").alias("token"), F.lit(True).alias("random"))
    share = min(1.0, sample_documents / max(1, docs.count()))
    picked = docs.where(F.xxhash64(F.lit(23), "doc_id").bitwiseAND(F.lit(2**31 - 1)) < int(share * 2**31))
    long_words = F.filter(words(F.col("text")), lambda w: w.rlike("^[A-Za-z/_-]{8,}$"))
    plain = picked.select(F.explode(long_words).alias("token")).distinct().where(F.size(known_secrets(F.col("token"))) == 0)
    return secret.unionByName(plain.select("token", F.lit(False).alias("random"))).unionByName(made_samples(docs.sparkSession)).distinct()


def character_ratios(samples: DataFrame) -> list[float] | None:
    """Log ratio of the two models for each pair of characters, in the order of `_pairs`; None if a label has no sample.

    After a character that was seldom seen, the next one's overall frequency decides. The result has a fixed size.
    """
    seen = samples.where(F.char_length("token") >= 2).select("random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("random", "pair").count().collect()
    size = len(ALPHABET) + 1
    if {r["random"] for r in seen} != {True, False}:
        return None
    chance = {}
    for label in (True, False):
        pair = {r["pair"]: r["count"] for r in seen if r["random"] == label}
        after = [sum(pair.get(a * size + b, 0) for b in range(size)) for a in range(size)]
        common = [(sum(pair.get(a * size + b, 0) for a in range(size)) + 0.5) / (sum(after) + 0.5 * size) for b in range(size)]
        chance[label] = [
            (pair.get(a * size + b, 0) + PRIOR * common[b]) / (after[a] + PRIOR) for a in range(size) for b in range(size)
        ]
    return [math.log(a / b) for a, b in zip(chance[True], chance[False], strict=True)]


def _pairs(token: Column) -> Column:
    """A number for each character and the one after it.

    The token is split once, as finding a character of a long string takes as long as the string.
    """
    place = lambda c: F.instr(F.lit(ALPHABET), c)
    places = F.transform(F.split(token, ""), place)
    after = lambda ps: F.transform(F.slice(ps, 1, F.size(ps) - 1), lambda p, i: p * (len(ALPHABET) + 1) + F.get(ps, i + 1))
    return bind(places, after)


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log of how many times likelier the token is as a random string than as an ordinary identifier."""
    table = F.lit(ratios)
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Per row of `docs`: doc_id and its secrets as (start, kind, end) sorted by start, then kind; `kind` counts in `KINDS`.

    Strings of kind `random` are those of `CANDIDATE` form that the models take for secrets and that overlap no known
    one. The models are trained on `samples` (token, random), by default `labelled_samples` of the documents; without
    samples of both labels only known forms are found. Null and empty texts have no secrets. Repeated rows are each
    reported.
    """
    checkpoint_root(docs.sparkSession)
    ratios = character_ratios(samples if samples is not None else labelled_samples(docs))
    text = F.coalesce(F.col("text"), F.lit(""))

    def with_random(known: Column) -> Column:
        place = F.transform(known, lambda s: F.struct(s["start"], s["kind"], s["end"]))
        if ratios is None:
            return F.sort_array(place)
        alien = F.filter(
            matches(text, CANDIDATE),
            lambda m: ~F.exists(known, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])) & (randomness(m["match"], ratios) >= LEAST_RATIO),
        )
        return F.sort_array(F.concat(place, F.transform(alien, lambda m: F.struct(m["start"], F.lit(3).alias("kind"), m["end"]))))

    return docs.select("doc_id", bind(known_secrets(text), with_random).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, separated by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
