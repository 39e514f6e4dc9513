"""URL filters by hashed expressions.

A rule names a host and the start of a path; it also covers the host's subdomains. Each URL is expanded into the
expressions that could be a rule for it: each host suffix of as many labels as some rule has, with each path start of a
length that some rule has, so that long URLs expand no further than the rules ask. They
meet the rules in an equi-join on a short hash, matches are confirmed by the full digest, and the longest rule wins.
The rule table needs only digests, so a list of blocked addresses need not be passed on in the clear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.texts import small_side

#: Rules for a web crawl: (verdict, host and path).
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Verdict on a URL that no rule fits.
OTHERWISE = "allow"


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """(rule, verdict, digest, short, labels, path_length) for (verdict, rule) pairs; a rule is a host, then a path from its first `/`."""
    given = spark.createDataFrame(list(rules), "verdict string, rule string")
    digest = F.sha2("rule", 256)
    slash = F.locate("/", F.col("rule"))
    path_length = F.when(slash == 0, 0).otherwise(F.char_length("rule") - slash + 1)
    labels = F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    return given.select(
        "rule", "verdict", digest.alias("digest"), _short(digest).alias("short"), labels.alias("labels"), path_length.alias("path_length")
    )


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased. Path: from there up to `?`, `#` or the end."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def expressions(host: Column, path: Column, labels: list[int], path_lengths: list[int]) -> Column:
    """Each suffix of the host with one of the numbers of labels, followed by each start of the path with one of the lengths."""
    fitting = F.filter(F.lit(path_lengths), lambda n: n <= F.char_length(path))
    starts = F.transform(fitting, lambda n: F.substring(path, F.lit(1), n))
    suffixes = F.array_distinct(F.array(*[F.substring_index(host, ".", -n) for n in labels]))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def url_verdicts(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """Per row of `pages`: page_id, host, path, the longest rule that fits, and the verdict.

    `rules` is a `rule_table`. A rule fits its host and all subdomains, if the path starts with the rule's; of equal rules
    with different verdicts `block` wins. URLs that no rule fits have a null rule and the verdict `otherwise`; so have
    null URLs and those without `://`, whose host and path are empty. Repeated pages are each judged.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Without rules, one expression that fits none keeps the plan whole.
    labels, lengths = (sorted(r[0] for r in rules.select(c).distinct().collect()) or [1] for c in ("labels", "path_length"))
    addresses = parsed.where("host != ''").select("host", "path").distinct()
    asked = addresses.select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), labels, lengths)).alias("expression"))
    asked = asked.withColumn("asked", F.sha2("expression", 256)).withColumn("short", _short(F.col("asked")))
    fits = asked.join(small_side(rules), "short").where(F.col("asked") == F.col("digest"))
    best = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.char_length("expression").alias("n"), "verdict", F.col("expression").alias("rule"))).alias("best")
    )
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
