"""Data-quality reports over the delivered feed and its files.

All reports are aggregates or generators over the feed: no line is compared
with another outside a shuffle on a grouping key, and no pair of files is
formed except a file and its one earliest candidate match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow import layout
from policyflow.functions import parsing
from policyflow.operators.aggregates import count_rows
from policyflow.session import checkpoint_root
from policyflow.operators.cleaning import with_clean_feed
from policyflow.plans.layouts import ENTITY_SPECS

# Columns a file header is checked for: the 28 core columns and the entity columns.
EXPECTED_HEADER = layout.CORE_COLUMNS + layout.ENTITY_COLUMNS
LATE_DAYS = 30


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _fails(column: str) -> Column:
    """True when the non-null text of `column` breaks its cleaning rule."""
    text = _q(column)
    if column == "id":
        return text.isNotNull() & ~parsing.has_digit(text)
    if column in layout.DATE_COLUMNS:
        parsed = parsing.parse_us_date(text)
    elif column in layout.AMOUNT_COLUMNS:
        parsed = parsing.parse_amount(text)
    elif column == layout.AGE_COLUMN:
        parsed = parsing.parse_integer(text)
    else:
        raise ValueError(f"{column} has no parsing rule")
    return text.isNotNull() & parsed.isNull()


def _reason(column: str) -> str:
    if column in layout.DATE_COLUMNS:
        return f"bad_date:{column}"
    if column in layout.AMOUNT_COLUMNS:
        return f"bad_amount:{column}"
    return "bad_age"


def issue(reason: str, value: Column) -> Column:
    """One quarantine entry: a reason and the text as delivered."""
    return F.struct(F.lit(reason).alias("reason"), value.alias("raw_value"))


CHECKED_COLUMNS = layout.DATE_COLUMNS + layout.AMOUNT_COLUMNS + [layout.AGE_COLUMN]


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: lines the cleaning drops (bad_id) and values it nulls or defaults, with a reason.

    A generator (`inline`) turns each line into its zero or more issue rows in
    the same task, so the report costs one pass and no shuffle.
    """
    bad_id = ~parsing.has_digit(F.col("id"))
    value_issues = F.filter(
        F.array(*[F.when(_fails(c), issue(_reason(c), _q(c))) for c in CHECKED_COLUMNS]), lambda x: x.isNotNull()
    )
    issues = F.when(bad_id, F.array(issue("bad_id", F.col("id")))).otherwise(value_issues)
    return raw.select("feed_seq", "source_file", F.inline(issues)).select("feed_seq", "reason", "source_file", "raw_value")


def invalid_value_profile(raw: DataFrame) -> DataFrame:
    """Per typed column: values present, values failing their rule, and the failing share; one pass."""
    columns = ["id"] + layout.DATE_COLUMNS + [layout.AGE_COLUMN] + layout.AMOUNT_COLUMNS
    sums = raw.agg(
        *[F.count(_q(c)).alias(f"p{i}") for i, c in enumerate(columns)],
        *[F.count(F.when(_fails(c), 1)).alias(f"i{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("present"), F.col(f"i{i}").alias("invalid"))
            for i, c in enumerate(columns)
        ]
    )
    out = sums.select(F.inline(rows))
    return out.withColumn("invalid_share", F.when(F.col("present") > 0, F.col("invalid") / F.col("present")))


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Groups of two or more lines identical in all 37 data columns: first and last position, copies, files.

    Two aggregates: by line and file, then by line. The first collapses
    repeats inside a file before the second shuffle, and distinct files are
    counted without a per-group set. No text of a line is reported, so lines
    travel as 128 bits of their digest: even among 10^12 lines, two different
    ones share them with a chance under 1 in 10^14.
    """
    line = F.substring(_line_digest(), 1, 16).alias("line")
    per_file = raw.groupBy(line, "source_file").agg(
        count_rows().alias("n"), F.min("feed_seq").alias("lo"), F.max("feed_seq").alias("hi")
    )
    groups = per_file.groupBy("line").agg(
        F.min("lo").alias("first_seq"),
        F.max("hi").alias("last_seq"),
        F.sum("n").alias("copies"),
        count_rows().alias("files"),
    )
    return groups.where(F.col("copies") >= 2).select("first_seq", "last_seq", "copies", "files")


def _fingerprint_terms() -> list[Column]:
    # Each column goes in with its null flag, as the hash passes over nulls. Reduced to 31 bits, sums never overflow.
    data = [x for c in layout.DATA_COLUMNS for x in (_q(c), _q(c).isNull())]
    return [F.pmod(F.xxhash64(F.lit(salt), *data), F.lit(2**31)) for salt in ("a", "b", "c")]


def resent_files(raw: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier file's lines exactly, with the earliest such file.

    Equal multisets of lines have equal line counts and equal sums of line
    hashes, so files are first grouped by that fingerprint and each file is
    compared in full with the earliest file of its group (by arrival, then
    name). Files that differ from it after all are then compared with the
    earliest among themselves, until none is left. Only lines of files that
    look alike are read in full.
    """
    checkpoint_root(raw.sparkSession)
    fingerprint = ["lines", "h0", "h1", "h2"]
    left = raw.groupBy("source_file").agg(
        count_rows().alias("lines"),
        F.min("received_at").alias("received_at"),
        *[F.sum(t).alias(f"h{i}") for i, t in enumerate(_fingerprint_terms())],
    ).checkpoint()
    found = None
    while True:
        earliest = left.groupBy(*fingerprint).agg(
            F.min_by("source_file", F.struct("received_at", "source_file")).alias("original_file")
        )
        pairs = left.join(earliest, fingerprint).where(F.col("source_file") != F.col("original_file")).checkpoint()
        if found is not None and pairs.isEmpty():
            return found
        same = _same_lines(raw, pairs).checkpoint()
        found = same if found is None else found.union(same)
        left = pairs.join(same.select(F.col("file_name").alias("source_file")), "source_file", "left_anti").drop("original_file")


def _line_digest() -> Column:
    """32 bytes that stand for a line: the SHA-256 of its data columns as a JSON array, which tells null from any text.

    JSON writes all bytes that are not valid UTF-8 alike; the hash of the texts at the end of the array tells them apart.
    """
    data = [_q(c) for c in layout.DATA_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.array(*data, F.xxhash64(*data).cast("string"))), 256))


def _same_lines(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """(file_name, original_file, lines) of the pairs whose files hold the same lines equally often.

    A line of the later file counts up and one of the earlier file down; the pair is equal if every line ends at 0.
    Lines travel as digests, which are a fraction of their size.
    """
    sides = pairs.select(
        F.col("source_file").alias("file_name"),
        F.explode(F.array(F.struct(F.col("source_file").alias("of"), F.lit(1).alias("sign")),
                          F.struct(F.col("original_file").alias("of"), F.lit(-1).alias("sign")))).alias("side"),
    )
    lines = raw.select("source_file", _line_digest().alias("line")).join(sides, F.col("source_file") == F.col("side.of"))
    balance = lines.groupBy("file_name", "line").agg(F.sum("side.sign").alias("balance"))
    equal = balance.groupBy("file_name").agg(F.max(F.abs("balance")).alias("most")).where("most = 0")
    named = pairs.select(F.col("source_file").alias("file_name"), "original_file", "lines")
    return named.join(equal.select("file_name"), "file_name")


def late_rows_report(clean: DataFrame, files: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Claims and payments dated more than `days` days before the extract that delivered them."""
    joined = clean.select("feed_seq", "source_file", "policy_number", "claim_date", "payment_date").join(
        files.select(F.col("file_name").alias("source_file"), "extract_date"), "source_file"
    )
    events = F.array(
        F.struct(F.lit("claim").alias("event"), F.col("claim_date").alias("event_date")),
        F.struct(F.lit("payment").alias("event"), F.col("payment_date").alias("event_date")),
    )
    exploded = joined.select("feed_seq", "source_file", "policy_number", "extract_date", F.inline(events))
    days_late = F.datediff("extract_date", "event_date")
    return exploded.where(F.col("event_date").isNotNull() & (days_late > days)).select(
        "feed_seq",
        "event",
        "source_file",
        "policy_number",
        "event_date",
        "extract_date",
        days_late.cast("int").alias("days_late"),
    )


def _missing(header: Column, expected: list[str]) -> Column:
    return F.array_sort(F.array_except(F.array(*[F.lit(c) for c in expected]), header))


def feed_validation(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: trailer count against lines present, missing columns, unrepairable ids."""
    per_file = raw.groupBy(F.col("source_file").alias("file_name")).agg(
        count_rows().alias("lines"), F.count(F.when(~parsing.has_digit(F.col("id")), 1)).alias("bad_id_lines")
    )
    joined = files.join(per_file, "file_name", "left")
    lines = F.coalesce("lines", F.lit(0)).cast("bigint")
    core_missing = F.size(_missing(F.col("header"), layout.CORE_COLUMNS))
    return joined.select(
        "file_name",
        "declared_rows",
        lines.alias("lines"),
        (F.col("declared_rows") == lines).alias("count_matches"),
        _missing(F.col("header"), EXPECTED_HEADER).alias("missing_columns"),
        F.coalesce("bad_id_lines", F.lit(0)).cast("bigint").alias("bad_id_lines"),
        ((F.col("declared_rows") == lines) & (core_missing == 0)).alias("valid"),
    )


def lines_of_invalid_files(raw: DataFrame, validation: DataFrame) -> DataFrame:
    """The feed lines, as delivered, of every file that `feed_validation` does not find valid."""
    # A file whose trailer or header is unknown is not valid either.
    invalid = validation.where(~F.coalesce("valid", F.lit(False))).select(F.col("file_name").alias("source_file"))
    return raw.join(invalid, "source_file", "left_semi").select(*[_q(c) for c in raw.columns])


def header_table_guard(files: DataFrame) -> DataFrame:
    """Per file and entity-id table: whether the header has every required column, and which are missing.

    The six table specs are a fixed literal array expanded per file, not a join.
    """
    specs = F.array(
        *[
            F.struct(F.lit(s.name).alias("table_name"), F.array(*[F.lit(c) for c in s.columns]).alias("required"))
            for s in ENTITY_SPECS
        ]
    )
    per_table = files.select("file_name", "header", F.inline(specs))
    missing = F.array_sort(F.array_except(F.col("required"), F.col("header")))
    return per_table.select("file_name", "table_name", (F.size(missing) == 0).alias("built"), missing.alias("missing"))


# DuckDB statements of the same reports.
_DUCK_NUMBER = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _duck_fails(column: str) -> str:
    q = f'"{column}"'
    if column == "id":
        return f"({q} IS NOT NULL AND NOT regexp_matches({q}, '[0-9]'))"
    if column in layout.DATE_COLUMNS:
        ok = (
            f"(regexp_full_match({q}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"AND try_strptime({q}, '%m/%d/%Y') IS NOT NULL)"
        )
    elif column in layout.AMOUNT_COLUMNS:
        ok = f"(regexp_full_match({q}, {_DUCK_NUMBER}) AND TRY_CAST({q} AS DOUBLE) IS NOT NULL)"
    else:
        ok = f"(regexp_full_match({q}, '[+-]?[0-9]+') AND TRY_CAST({q} AS INTEGER) IS NOT NULL)"
    return f"({q} IS NOT NULL AND NOT {ok})"


REJECTED_ROWS_SQL = (
    "SELECT feed_seq, 'bad_id' AS reason, source_file, id AS raw_value FROM insurance_feed "
    "WHERE id IS NULL OR NOT regexp_matches(id, '[0-9]') "
    + " ".join(
        f"UNION ALL SELECT feed_seq, '{_reason(c)}', source_file, \"{c}\" FROM insurance_feed "
        f"WHERE regexp_matches(id, '[0-9]') AND {_duck_fails(c)}"
        for c in CHECKED_COLUMNS
    )
)
INVALID_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(\"{c}\") AS present, count(*) FILTER (WHERE {_duck_fails(c)}) AS invalid, "
    f"CASE WHEN count(\"{c}\") > 0 THEN count(*) FILTER (WHERE {_duck_fails(c)}) / count(\"{c}\") END AS invalid_share "
    "FROM insurance_feed"
    for c in ["id"] + layout.DATE_COLUMNS + [layout.AGE_COLUMN] + layout.AMOUNT_COLUMNS
)
_DATA_LIST = ", ".join(f'"{c}"' for c in layout.DATA_COLUMNS)
DUPLICATE_LINES_REPORT_SQL = (
    f"SELECT min(feed_seq) AS first_seq, max(feed_seq) AS last_seq, count(*) AS copies, "
    f"count(DISTINCT source_file) AS files FROM insurance_feed GROUP BY {_DATA_LIST} HAVING count(*) >= 2"
)
LATE_ROWS_REPORT_SQL = with_clean_feed(
    ", j AS (SELECT c.*, f.extract_date FROM clean_feed c JOIN feed_files f ON c.source_file = f.file_name) "
    "SELECT feed_seq, 'claim' AS event, source_file, policy_number, claim_date AS event_date, extract_date, "
    "CAST(extract_date - claim_date AS INTEGER) AS days_late FROM j WHERE claim_date IS NOT NULL "
    "AND extract_date - claim_date > 30 UNION ALL "
    "SELECT feed_seq, 'payment', source_file, policy_number, payment_date, extract_date, "
    "CAST(extract_date - payment_date AS INTEGER) FROM j WHERE payment_date IS NOT NULL "
    "AND extract_date - payment_date > 30"
)


def _duck_list(columns: list[str]) -> str:
    return "[" + ", ".join(f"'{c}'" for c in columns) + "]"


FEED_VALIDATION_SQL = (
    "WITH l AS (SELECT source_file, count(*) AS lines, "
    "count(*) FILTER (WHERE id IS NULL OR NOT regexp_matches(id, '[0-9]')) AS bad FROM insurance_feed GROUP BY 1) "
    "SELECT f.file_name, f.declared_rows, COALESCE(l.lines, 0) AS lines, f.declared_rows = COALESCE(l.lines, 0) "
    f"AS count_matches, list_sort(list_filter({_duck_list(EXPECTED_HEADER)}, lambda c: NOT list_contains(f.header, c))) "
    "AS missing_columns, COALESCE(l.bad, 0) AS bad_id_lines, f.declared_rows = COALESCE(l.lines, 0) AND "
    f"len(list_filter({_duck_list(layout.CORE_COLUMNS)}, lambda c: NOT list_contains(f.header, c))) = 0 AS valid "
    "FROM feed_files f LEFT JOIN l ON l.source_file = f.file_name"
)
HEADER_TABLE_GUARD_SQL = " UNION ALL ".join(
    f"SELECT file_name, '{s.name}' AS table_name, "
    f"len(list_filter({_duck_list(list(s.columns))}, lambda c: NOT list_contains(header, c))) = 0 AS built, "
    f"list_sort(list_filter({_duck_list(list(s.columns))}, lambda c: NOT list_contains(header, c))) AS missing "
    "FROM feed_files"
    for s in ENTITY_SPECS
)
RESENT_FILES_SQL = (
    f"WITH m AS (SELECT source_file, {_DATA_LIST}, count(*) AS k FROM insurance_feed GROUP BY ALL), "
    "f AS (SELECT source_file, count(*) AS lines, min(received_at) AS received_at FROM insurance_feed GROUP BY 1), "
    "d AS (SELECT source_file, count(*) AS distinct_lines FROM m GROUP BY 1), "
    "pairs AS (SELECT a.source_file AS orig, b.source_file AS file FROM f a JOIN f b ON a.lines = b.lines "
    "AND (a.received_at, a.source_file) < (b.received_at, b.source_file)), "
    "matched AS (SELECT p.orig, p.file, count(*) AS n FROM pairs p JOIN m ma ON ma.source_file = p.orig "
    "JOIN m mb ON mb.source_file = p.file AND ma.k = mb.k AND "
    + " AND ".join(f'ma."{c}" IS NOT DISTINCT FROM mb."{c}"' for c in layout.DATA_COLUMNS)
    + " GROUP BY 1, 2), "
    "ok AS (SELECT x.orig, x.file FROM matched x JOIN d da ON da.source_file = x.orig JOIN d db ON db.source_file = x.file "
    "WHERE x.n = da.distinct_lines AND x.n = db.distinct_lines) "
    "SELECT ok.file AS file_name, arg_min(ok.orig, (fo.received_at, fo.source_file)) AS original_file, "
    "any_value(ff.lines) AS lines FROM ok JOIN f fo ON fo.source_file = ok.orig JOIN f ff ON ff.source_file = ok.file "
    "GROUP BY 1"
)
