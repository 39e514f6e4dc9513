"""Entity resolution: which feed lines describe the same insured person or agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.parsing import normalized_key
from policyflow.operators.aggregates import count_rows
from policyflow.operators.components import connected_components


def _group(kind: str, *parts: Column) -> Column:
    """An exact, unambiguous group key: the kind and the parts as a JSON array."""
    return F.to_json(F.array(F.lit(kind), *parts))


def insured_memberships(clean: DataFrame) -> DataFrame:
    """(feed_seq, group) links: a shared insured id, or the same name, birth date and postal code."""
    by_id = clean.where(F.col("insured_id").isNotNull()).select("feed_seq", _group("id", F.col("insured_id")).alias("group"))
    name, dob, postal = F.lower(F.trim("insured_name")), F.trim("dob"), F.trim("insured_postal_code")
    complete = F.col("insured_name").isNotNull() & F.col("dob").isNotNull() & F.col("insured_postal_code").isNotNull()
    by_person = clean.where(complete).select("feed_seq", _group("person", name, dob, postal).alias("group"))
    return by_id.unionByName(by_person)


def insured_entity_resolution(clean: DataFrame) -> DataFrame:
    """Every cleaned line with person_id: the smallest feed_seq of its connected group of lines."""
    components = connected_components(insured_memberships(clean), node="feed_seq", group="group")
    return clean.select("feed_seq").join(components, "feed_seq", "left").select(
        "feed_seq", F.coalesce("component", "feed_seq").alias("person_id")
    )


def agent_memberships(lines: DataFrame) -> DataFrame:
    """(feed_seq, group) links: a shared agent id, or the same trimmed, lower-cased email."""
    by_id = lines.where(F.col("agent_id").isNotNull()).select("feed_seq", _group("id", F.col("agent_id")).alias("group"))
    by_email = lines.where(F.col("agent_email").isNotNull()).select(
        "feed_seq", _group("email", normalized_key("agent_email")).alias("group")
    )
    return by_id.unionByName(by_email)


def agent_entity_resolution(clean: DataFrame) -> DataFrame:
    """One row per merged agent: smallest feed_seq, its distinct ids and normalized emails, line count."""
    lines = clean.where(F.col("agent_id").isNotNull() | F.col("agent_email").isNotNull()).select(
        "feed_seq", "agent_id", "agent_email"
    )
    components = connected_components(agent_memberships(lines), node="feed_seq", group="group")
    tagged = lines.join(components, "feed_seq")
    return tagged.groupBy(F.col("component").alias("agent_group")).agg(
        F.sort_array(F.collect_set("agent_id")).alias("agent_ids"),
        F.sort_array(F.collect_set(normalized_key("agent_email"))).alias("emails"),
        count_rows().alias("lines"),
    )
