"""Toxicity by a weighted lexicon.

Texts are folded first, so that look-alike letters and digits put for letters don't hide a word. All terms of the
lexicon are then found in one pass by an Aho-Corasick automaton. A term stands for the words that begin with it, as
insults are inflected like other words; exception phrases, in which a term is harmless, are entries of the same
automaton, and the longest entry at a place counts. The sum of the weights, relative to the length of the text,
becomes a score from 0 to 1.

The lexicon and the scale of the score are learned from labelled documents.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.pii import LOOK_ALIKES
from policyflow.llm.texts import bind, small_side, words
from policyflow.session import checkpoint_root

#: Labelled documents to learn from, about; they are picked by a hash of their id.
TRAINING_DOCUMENTS = 8_000

#: Lengths of the word beginnings that can become terms.
TERM_LENGTHS = range(4, 9)

#: A term is in this many toxic training documents at least, and this many times as often in toxic as in clean ones.
LEAST_DOCUMENTS, LEAST_RATIO = 5, 30.0

#: Most terms in the lexicon; the heaviest stay.
MOST_TERMS = 5_000

#: Phrases in which a term insults nobody.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "circus clown")

#: Digits and signs and the letters that they are put for.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _signs() -> Iterator[tuple[int, str | None]]:
    """Punctuation, signs and spaces of every script, which part words, and characters without a width, which are left out."""
    for c in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(c))
        if kind == "Cf":
            yield c, None
        elif kind == "Cc" or kind[0] in "PSZ":
            yield c, " "


_FOLD = dict(_signs()) | {ord(k): v.lower() for k, v in LOOK_ALIKES.items()} | {ord(k): v for k, v in SUBSTITUTES.items()}


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights, exception phrases, and the scale that turns a relative weight into a score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 4.0
    offset: float = -3.0


def fold(text: str) -> str:
    """Lower case, without look-alikes, substitutes, punctuation and characters without a width, with a space at both ends."""
    return f" {text.lower().translate(_FOLD)} "


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.terms.items():
        found.add_word(f" {term}", (len(term), weight))
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase)[:-1], (len(phrase), 0.0))
    found.make_automaton()
    return found


def relative_weight(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights of the longest entry at each place, over the logarithm of the number of words; 0 for empty texts."""
    folded, at = fold(text), {}
    if len(automaton) and folded.strip():
        for end, (length, weight) in automaton.iter(folded):
            at[end - length] = max(at.get(end - length, (0, 0.0)), (length, weight))
    return sum(w for _, w in at.values()) / math.log2(2 + folded.count(" ")) if at else 0.0


def _training_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, toxic) of about `most` labelled documents; of near copies, which share their smallest phrase, one stays."""
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    picked = known.where(F.xxhash64(F.lit(29), "of").bitwiseAND(F.lit(2**31 - 1)) < int(share * 2**31))
    phrases = lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
    phrase = F.array_min(bind(words(F.col("text")), phrases))
    rows = docs.join(small_side(picked), F.col("doc_id") == F.col("of")).select("text", "toxic")
    return rows.where("text is not null").withColumn("phrase", phrase).dropDuplicates(["phrase"]).select("text", "toxic")


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> Lexicon:
    """The lexicon that tells the labelled toxic documents from the clean ones.

    `labels` has (doc_id, toxic) with 1 for toxic. A term's weight is the logarithm of how many times as often it is in
    toxic documents. Without toxic or without clean documents the lexicon is empty.
    """
    checkpoint_root(docs.sparkSession)
    rows = _training_rows(docs, labels, most_documents).checkpoint()
    sizes = dict(rows.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon({})

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                own = set(fold(text).split())
                seen[toxic].update({w[:n] for w in own for n in TERM_LENGTHS if len(w) >= n})
            for toxic, counts in seen.items():
                if counts:
                    yield pd.DataFrame({"term": list(counts), "toxic": toxic, "n": list(counts.values())})

    counted = rows.mapInPandas(count_terms, "term string, toxic int, n long").groupBy("term")
    table = counted.agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    ratio = ((F.col("bad") + 0.1) / sizes[1]) / ((F.col("good") + 0.1) / sizes[0])
    heavy = table.where(F.col("bad") >= LEAST_DOCUMENTS).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    terms = {r["term"]: math.log(r["ratio"]) for r in heavy.orderBy(F.desc("bad"), "term").limit(MOST_TERMS).collect()}
    lexicon = Lexicon(terms)
    weighed = rows.select("toxic", _weight_column(lexicon)("text").alias("weight")).collect()
    return Lexicon(terms, EXCEPTIONS, *_scale(np.array([r["weight"] for r in weighed]), np.array([r["toxic"] for r in weighed])))


def _weight_column(lexicon: Lexicon):
    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(lexicon)
        for texts in batches:
            yield texts.map(lambda t: relative_weight(t or "", automaton)).astype("float64")

    return weight


def _scale(weights: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of the logistic curve from weight to label, by Newton's method; the ridge keeps clear cases finite."""
    x, beta = np.column_stack([weights, np.ones_like(weights)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (p - toxic) + ridge * beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """Per row of `docs`: doc_id, score from 0 to 1, and predicted, which is 1 from `threshold` on.

    Only the whole text decides. Null and empty texts have no terms and get the score of clean ones. Repeated rows are
    each scored.
    """
    weight = _weight_column(lexicon)("text")
    scored = docs.select("doc_id", (1 / (1 + F.exp(-(lexicon.slope * weight + lexicon.offset)))).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
