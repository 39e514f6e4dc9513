"""What claims are about: the cause that a free description in English or Spanish names first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.operators import cleaning
from policyflow.operators.aggregates import count_rows, money_sum

# Beginnings of the words that name a cause, without accents.
CAUSE_WORDS = {
    "fire": ["fire", "burn", "smoke", "explosion", "incendi", "fuego", "humo", "quema"],
    "weather": ["storm", "hail", "wind ", "lightning", "hurricane", "tormenta", "granizo", "viento", "rayo", "huracan"],
    "water": ["water", "flood", "leak", "burst pipe", "agua", "inunda", "fuga", "gotera", "tuberia"],
    "theft": ["theft", "stole", "burgl", "robb", "robo", "robad", "hurto"],
    "collision": ["collision", "collid", "crash", "rear-end", "choque", "colision", "atropell"],
    "glass": ["windscreen", "windshield", "glass", "parabrisas", "cristal", "vidrio"],
    "injury": ["injur", "slip", "fall", "fell", "hospital", "fracture", "lesion", "caida", "herid", "fractura"],
    "transit": ["baggage", "luggage", "cargo", "freight", "shipment", "equipaje", "carga", "mercancia", "envio"],
}
OTHER, NOT_DESCRIBED = "other", "not described"


def _beginning(words: list[str]) -> str:
    return r"\b(?:" + "|".join(words) + ")"


def cause_of(description: str | Column) -> Column:
    """The cause whose word comes first in the text; `other` if none does, `not described` for null and blank texts.

    Later words often quote notes on other damage, so the first one decides.
    """
    text = F.col(description) if isinstance(description, str) else description
    plain = F.translate(F.lower(text), "áéíóúüñ", "aeiouun")
    found = F.regexp_extract(plain, f"({_beginning([w for words in CAUSE_WORDS.values() for w in words])})", 1)
    cause = F.when(F.coalesce(F.trim(text), F.lit("")) == "", NOT_DESCRIBED)
    for name, words in CAUSE_WORDS.items():
        cause = cause.when(found.isin(words), name)
    return cause.otherwise(OTHER)


def claim_causes(clean: DataFrame) -> DataFrame:
    """Claims per cause: how many, on how many policies, their amounts, and the first and last claim date."""
    claims = cleaning.drop_missing(clean, "claim_date").select(
        "policy_number", "claim_date", "claim_amount", cause_of("claim_description").alias("cause")
    )
    # Two steps, so that policies are counted without a set per cause.
    by_policy = claims.groupBy("cause", "policy_number").agg(
        count_rows().alias("claims"),
        F.count("claim_amount").alias("amounts"),
        money_sum("claim_amount").alias("claim_total"),
        F.min("claim_date").alias("first_claim"),
        F.max("claim_date").alias("last_claim"),
    )
    total, amounts = money_sum("claim_total"), F.sum("amounts")
    return by_policy.groupBy("cause").agg(
        F.sum("claims").alias("claims"),
        F.count("policy_number").alias("policies"),
        total.alias("claim_total"),
        F.when(amounts > 0, total / amounts).alias("average_claim"),
        F.min("first_claim").alias("first_claim"),
        F.max("last_claim").alias("last_claim"),
    )
