"""Quality rules by robust multivariate outliers.

Ordinary documents of one language and source have similar statistics: word length, share of capitals,
symbols and repeated phrases. A document far from the bulk of its group is junk. The bulk is described by a
minimum covariance determinant estimate (the mean and covariance of the most compact subset of the group),
which the junk itself can't distort, and distance from it is Mahalanobis distance.

The estimate is found by concentration steps (Rousseeuw and Van Driessen, 1999) that start from the group's
medians: estimate, keep the nearest `SUPPORT` of the rows, estimate again. Every step is a pair of partially
aggregated group-bys over narrow rows, so a source with a third of all documents is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.texts import bind, row_key, small_side, words
from policyflow.session import checkpoint_root

#: Words in a phrase that counts as repeated when a text holds it twice.
PHRASE = 5

#: Share of a group's documents that its estimate rests on. With half of them, it holds until junk is nearly the other half.
SUPPORT = 0.5

#: What the covariance of the nearest half of a normal distribution in 4 dimensions is multiplied with to give that of the whole.
CONSISTENCY = 2.109

#: Concentration steps; they settle quickly from a robust start.
STEPS = 4

#: Fewest documents that are described by an estimate of their own.
LEAST_DOCUMENTS = 200

#: An estimate that rests on n documents counts for this part of n less, and for nothing with no more documents than this.
UNCERTAINTY = 8.0

#: Squared distance beyond which a document is rejected: chi-square, 4 degrees of freedom, one clean document in 10^9.
CUTOFF = 48.0

#: Median of the chi-square distribution with 4 degrees of freedom.
CHI_SQUARE_MEDIAN = 3.357

#: The transformed statistics and the least spread that each is taken to have.
FEATURES = {"word_length": 0.05, "capitals": 0.15, "symbols": 0.3, "repeats": 0.6}


def _repeated_words(ws: Column) -> Column:
    """Words inside phrases of `PHRASE` words that the text holds more than once."""
    phrases = F.transform(
        F.slice(ws, 1, F.greatest(F.size(ws) - (PHRASE - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, PHRASE)]),
    )

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = bind(
            order,
            lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        own = bind(
            starts,
            lambda p: F.transform(p, lambda x, i: F.coalesce(F.least(F.get(p, i + 1) - x, F.lit(PHRASE)), F.lit(PHRASE))),
        )
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    return bind(
        phrases,
        lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(covered(hs)),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, row (its `row_key`), lang, source and the counts of every whole text; null texts count as empty.

    n_words: runs between white space. word_chars: characters in them. n_symbols: characters of `#*$%&|<>`.
    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words inside phrases of
    `PHRASE` words that the text holds twice or more. n_capitals: upper-case letters.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = bind(
        words(F.col("text")),
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            _repeated_words(ws).cast("long").alias("n_repeat_words"),
        ),
    )
    counted = docs.select(
        "doc_id",
        row_key().alias("row"),
        "lang",
        "source",
        of_words.alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    return counted.select(
        "doc_id", "row", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "n_capitals"
    )


def _with_features(stats: DataFrame) -> DataFrame:
    """The statistics transformed to be near normal; short texts are drawn towards common values, as theirs vary more."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return stats.withColumns(
        {
            "base_failed": (n < 10) | (100 * F.col("n_repeat_words") > 20 * n),
            "word_length": F.log((chars + 500) / (n + 100)),
            "capitals": F.log((F.col("n_capitals") + 10) / (chars + 300)),
            "symbols": F.log1p(100 * F.col("n_symbols") / (n + 20)),
            "repeats": F.log1p(100 * F.col("n_repeat_words") / (n + 100)),
        }
    )


def _with_peers(rows: DataFrame) -> DataFrame:
    """Adds `peers`, whose estimate a row is held against, and `groups`, all that it could be a peer in.

    Peers are the documents of the same language and source, of the language if those are few, or all if even these are.
    """
    cells = rows.where("not base_failed").groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    groups = F.array(F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("all"))
    level = cells.withColumn("lang_n", F.sum("n").over(Window.partitionBy("lang"))).select(
        F.col("lang").alias("peer_lang"),
        F.col("source").alias("peer_source"),
        F.when(F.col("n") >= LEAST_DOCUMENTS, 0).when(F.col("lang_n") >= LEAST_DOCUMENTS, 1).otherwise(2).alias("level"),
        groups.alias("groups"),
    )
    same = F.col("lang").eqNullSafe(F.col("peer_lang")) & F.col("source").eqNullSafe(F.col("peer_source"))
    return rows.join(level, same, "left").select(*rows.columns, F.coalesce(F.get("groups", "level"), F.lit("all")).alias("peers"), "groups")


def _populations(rows: DataFrame) -> DataFrame:
    """The features of every document that didn't fail, once for each group that somebody is held against."""
    needed = rows.where("not base_failed").select("peers").distinct().checkpoint()
    narrow = rows.where("not base_failed").select(F.explode("groups").alias("peers"), *FEATURES)
    return narrow.join(small_side(needed), "peers", "left_semi").checkpoint()


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group of peers: mean of each feature and the Cholesky factor of their covariance, with the least spreads added."""
    names = list(FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    moments = rows.groupBy("peers").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(a).alias(f"mean_{a}") for a in names],
        *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs],
    )
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = CONSISTENCY * F.col(f"cov_{a}_{b}") + (FEATURES[a] ** 2 if a == b else 0.0)
            for c in names[:j]:
                rest = rest - F.col(f"f_{a}_{c}") * F.col(f"f_{b}_{c}")
            moments = moments.withColumn(f"f_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"f_{b}_{b}"))
    return moments.select("peers", "n", *[f"mean_{a}" for a in names], *[f"f_{a}_{b}" for a, b in pairs])


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Adds `distance`, the squared Mahalanobis distance from the estimate of the row's peers."""
    out, names = rows.join(small_side(estimate), "peers", "left"), list(FEATURES)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"f_{a}_{b}") * F.col(f"y_{b}")
        out = out.withColumn(f"y_{a}", rest / F.col(f"f_{a}_{a}"))
    square = sum((F.col(f"y_{a}") * F.col(f"y_{a}") for a in names), F.lit(0.0))
    return out.select(*rows.columns, "n", square.alias("distance"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate per group of peers: factors as `_estimate` gives them, and `scale`.

    `scale` lowers the median squared distance of the group to that of a normal distribution, if it is above.
    """
    names = list(FEATURES)
    middle = rows.groupBy("peers").agg(*[F.percentile_approx(a, 0.5).alias(f"mid_{a}") for a in names])
    off = sum((F.pow((F.col(a) - F.col(f"mid_{a}")) / FEATURES[a], 2) for a in names), F.lit(0.0))
    near = rows.join(small_side(middle.checkpoint()), "peers").select(*rows.columns, off.alias("distance"))
    for step in range(STEPS + 1):
        cut = near.groupBy("peers").agg(
            F.percentile_approx("distance", SUPPORT).alias("cut"), F.percentile_approx("distance", 0.5).alias("median")
        ).checkpoint()
        if step == STEPS:
            return estimate.join(cut, "peers").select(
                estimate["*"], F.greatest(F.col("median") / CHI_SQUARE_MEDIAN, F.lit(1.0)).alias("scale")
            ).checkpoint()
        estimate = _estimate(near.join(small_side(cut), "peers").where(F.col("distance") <= F.col("cut"))).checkpoint()
        near = _with_distance(rows, estimate).drop("n")
    raise AssertionError("unreachable")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, the counts of `text_statistics`, base_failed, kept and distance.

    base_failed: fewer than 10 words, or over a fifth of them in repeated phrases. Other documents are kept
    unless their squared distance from their peers exceeds `CUTOFF`. Documents of a language and source that has fewer
    than `LEAST_DOCUMENTS` are held against all of their language, and if these are as few, against all documents. In a
    table of about 20 documents or fewer nothing more is rejected, as they don't show what is ordinary. Null languages and
    sources are groups like others. Repeated rows are judged alike, each for itself. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    stats = _with_features(text_statistics(docs)).checkpoint()
    rows = _with_peers(stats).checkpoint()
    estimates = robust_estimates(_populations(rows))
    judged = _with_distance(rows, estimates.drop("scale")).join(small_side(estimates.select("peers", "scale")), "peers", "left")
    # An estimate from few documents is less certain, so distances from it count for less.
    certain = F.greatest(1 - UNCERTAINTY / F.col("n"), F.lit(0.0))
    distance = F.col("distance") / F.col("scale") * certain
    return judged.withColumn("distance", distance).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"),
        "distance",
        "lang",
        "source",
        "row",
    )


def ordinary_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `quality_verdicts` keeps."""
    rejected = quality_verdicts(docs).where("not kept").select(F.col("row").alias("rejected_row")).distinct().checkpoint()
    return docs.join(small_side(rejected), row_key() == F.col("rejected_row"), "left_anti")
