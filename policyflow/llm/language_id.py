"""Language of texts by cross-parsing entropy.

From labelled text of each language comes a suffix automaton, which knows everything that stands in it. A text is parsed
from left to right into the longest phrases that an automaton knows; text in its own language needs few long phrases, text
in another many short ones. The number of phrases times the logarithm of the sample's length estimates the bits that the
text takes if one knows only that sample (Ziv and Merhav, 1993). The language that needs the fewest wins.

Texts are parsed in stretches, all at once, one character of each stretch at a time, so that very long documents cost no
more per character than short ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of labelled text that each language is learned from, and that all languages are learned from together.
SAMPLE_CHARACTERS, ALL_CHARACTERS = 40_000, 1_000_000

#: The sample is made up of pieces of this many characters, each from another document.
SAMPLE_PIECE = 500

#: Languages that are learned, the most common first.
MOST_LANGUAGES = 500

#: Characters that are parsed as one stretch.
STRETCH = 1_000

#: Characters of texts that are parsed at once.
AT_ONCE = 16_000_000

#: Prediction for texts without a letter.
UNKNOWN = "und"

_UNSEEN, _SPACE = 0, 1


def suffix_automaton(codes: Sequence[int], size: int) -> np.ndarray:
    """For each state and each of `size` codes the next state, or -1; state 0 is the start, and code 0 leads nowhere.

    From the start on, exactly the runs of codes can be followed that `codes` has between two zeros.
    """
    steps, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state, new = last, len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and code not in steps[state]:
            steps[state][code] = new
            state = link[state]
        if state >= 0:
            after = steps[state][code]
            if length[after] > length[state] + 1:
                copy = len(steps)
                steps.append(dict(steps[after]))
                link.append(link[after])
                length.append(length[state] + 1)
                link[after] = copy
                while state >= 0 and steps[state].get(code) == after:
                    steps[state][code] = copy
                    state = link[state]
                after = copy
            link[new] = after
        last = new
    table = np.full((len(steps), size), -1, np.int32)
    for state, own in enumerate(steps):
        table[state, list(own.keys())] = list(own.values())
    table[:, 0] = -1
    return table


@dataclass(frozen=True)
class Language:
    """An automaton, the code that it has for each common one, and the bits that a phrase takes."""

    name: str
    codes: np.ndarray
    table: np.ndarray
    bits: float

    def phrases(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases in each stretch of `codes`; characters that the sample lacks are phrases of their own.

        Stretches must be sorted by length, the longest first.
        """
        own, width = self.codes[codes], self.table.shape[1]
        flat = np.where(self.table < 0, -1, self.table * width).ravel()
        first, unseen = np.maximum(flat[:width], 0), (flat[:width] < 0).astype(np.int32)
        count, state = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
        for i in range(lengths[0] if len(lengths) else 0):
            active = np.searchsorted(-lengths, -i)
            code, now = own[starts[:active] + i], state[:active]
            after = flat[now + code]
            ended = after < 0
            count[:active] += (ended & (now > 0)) + unseen[code]
            state[:active] = np.where(ended, first[code], after)
        return count + (state > 0)


@dataclass(frozen=True)
class Languages:
    """What was learned: the code of every Unicode character, and the languages by name."""

    characters: np.ndarray
    known: tuple[Language, ...]

    def encode(self, text: str | None) -> np.ndarray:
        """Codes of the lower-cased letters, with one space for everything between them."""
        codes = self.characters[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        space = codes == _SPACE
        return codes[~(space & np.roll(space, 1))]

    def bits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits that each encoded text takes in each language."""
        sizes = np.array([len(t) for t in texts], np.int64)
        pieces = -(-sizes // STRETCH)
        of = np.repeat(np.arange(len(texts)), pieces)
        part = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = (np.cumsum(sizes) - sizes)[of] + part * STRETCH
        lengths = np.minimum(STRETCH, sizes[of] - part * STRETCH)
        order, codes = np.argsort(-lengths, kind="stable"), np.concatenate([np.empty(0, np.uint8), *texts])
        found = [np.bincount(of[order], own.phrases(codes, starts[order], lengths[order]), len(texts)) * own.bits for own in self.known]
        return np.stack(found, axis=1)


def learn(samples: dict[str, str]) -> Languages:
    """The languages of labelled text; in each text, line breaks part what doesn't belong together."""
    common = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    codes = {c: i for i, (c, _) in enumerate(common.most_common(254), _SPACE + 1)}
    characters = np.array([_UNSEEN if chr(c).isalpha() else _SPACE for c in range(0x110000)], np.uint8)
    characters[[ord(c) for c in codes]] = list(codes.values())
    known, shared = [], Languages(characters, ())
    for name, text in sorted(samples.items()):
        parts = [shared.encode(line) for line in text.split("\n")]
        joined = np.concatenate([x for part in parts for x in (part, [_UNSEEN])]).astype(np.uint8)
        own = np.zeros(256, np.uint8)
        present = np.setdiff1d(joined, [_UNSEEN])
        own[present] = np.arange(1, len(present) + 1)
        table = suffix_automaton(own[joined].tolist(), len(present) + 1)
        # The constant keeps very small samples from looking cheap.
        known.append(Language(name, own, table, float(np.log2(len(joined) + 1_000))))
    return Languages(characters, tuple(known))


def learn_languages(docs: DataFrame, characters: int = SAMPLE_CHARACTERS) -> Languages:
    """The languages that `lang` names in `docs`, each from about `characters` of their texts.

    The pieces of the sample stand at places and in documents that a hash picks. Rows without a text or a language teach
    nothing.
    """
    rows = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64(F.lit(31), "text").alias("hash"))
    counts = dict(tuple(r) for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect())
    if not counts:
        return learn({})
    characters = min(characters, ALL_CHARACTERS // len(counts))
    # Four times as many pieces as needed, as short texts fill less of theirs.
    shares = [(lang, min(1.0, 4 * characters / SAMPLE_PIECE / n)) for lang, n in counts.items()]
    share = F.broadcast(docs.sparkSession.createDataFrame(shares, "lang string, share double"))
    start = F.pmod("hash", F.greatest(F.char_length("text") - SAMPLE_PIECE, F.lit(1))).cast("int") + 1
    picked = rows.join(share, "lang").where(F.col("hash").bitwiseAND(F.lit(2**31 - 1)) <= F.col("share") * 2**31)
    pieces = picked.select("lang", "hash", F.translate(F.substring("text", start, F.lit(SAMPLE_PIECE)), "\n", " ").alias("piece")).distinct()
    samples: dict[str, str] = {}
    for lang, _, piece in sorted(tuple(r) for r in pieces.collect()):
        if len(samples.setdefault(lang, "")) < characters:
            samples[lang] += f"{piece}\n"
    return learn(samples)


def predict_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """Per row of `docs`: doc_id, lang_pred and score.

    lang_pred is the language in which the whole text takes the fewest bits, the first by name if several do, and `UNKNOWN`
    for texts that are null or without a letter, and where no language is known. score is how much fewer bits it takes
    than in the next language, from 0 to 1; 1 if there is only one. Repeated rows are each judged; other columns are not read.
    """
    names = np.array([*(own.name for own in languages.known), UNKNOWN], object)

    def judge(ids: pd.Series, texts: list[np.ndarray]) -> pd.DataFrame:
        known = np.array([bool((t != _SPACE).any()) for t in texts], bool) & (len(names) > 1)
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        if known.any():
            bits = languages.bits([t for t, ok in zip(texts, known, strict=True) if ok])
            best[known] = bits.argmin(axis=1)
            least = np.sort(np.column_stack([bits, np.full(len(bits), np.inf)]), axis=1)
            score[known] = 1 - least[:, 0] / least[:, 1]
        return pd.DataFrame({"doc_id": ids, "lang_pred": names[best], "score": score})

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            begin, size, texts = 0, 0, []
            for k, text in enumerate(batch["text"], 1):
                texts.append(languages.encode(text))
                size += len(texts[-1])
                if size >= AT_ONCE or k == len(batch):
                    yield judge(batch["doc_id"].iloc[begin:k], texts)
                    begin, size, texts = k, 0, []

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {id_type}, lang_pred string, score double")
