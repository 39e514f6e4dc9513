"""How the tokens of two tokenizers line up over a corpus, by merge-path partitioning.

Both tokenizers cut the same bytes. Merging the two sorted lists of token ends gives every overlap of a token of one with
a token of the other, and every place where both end, which cuts the text into groups that translate into each other.

The texts of a task are laid end to end and merged as one. Binary searches on the diagonals of the merge path divide the
merging into pieces of equal work, wherever documents begin or end: many short ones share a piece, a very long one is
spread over several. Every piece is merged on its own. Of documents that a border cuts, the parts are stitched together.

How often two tokens overlap in the whole corpus is counted by piece first, so that a pair that is everywhere reaches the
shuffle as one row for each piece.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.session import written

#: Token ends that are merged in one piece.
PIECE = 1 << 17

#: Token ends that are laid end to end before they are divided; a longer document is still taken whole.
STREAM = 1 << 20

#: Most pairs of ids whose counts are sent whole to every task, at 17 bytes each; beyond, each piece is joined with its own.
MOST_PAIRS = 4_000_000

#: How byte-level vocabularies of this kind split a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes of each token of A and of B, by id.
Lengths = tuple[np.ndarray, np.ndarray]

PIECES = "piece long, begun long, open boolean, lead long, docs array<long>, n_a array<int>, n_b array<int>, a binary, b binary"
COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"


def byte_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes; it writes bytes that don't print as characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown}
    byte |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in byte)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


class Tokenizers:
    """Tokenizer A, a byte-level BPE in a JSON file, and B, a SentencePiece model.

    The contents of the files travel to the executors, which need not have them. Special tokens are not used: their
    strings in a text are ordinary text.
    """

    def __init__(self, byte_bpe: str, piece_bpe: str) -> None:
        with open(byte_bpe, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"] for t in described["added_tokens"]}
        vocabulary = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
        self.ranks = byte_tokens(vocabulary)
        with open(piece_bpe, "rb") as file:
            self.model = file.read()
        self._open()

    def __getstate__(self) -> tuple:
        return self.ranks, self.model

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.model = state
        self._open()

    def _open(self) -> None:
        self.of_a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})
        self.of_b = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        names = [self.of_b.id_to_piece(i) for i in range(self.of_b.vocab_size())]
        self.bytes_b = [bytes([int(n[3:-1], 16)]) if self.of_b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        of_a = np.zeros(max(self.ranks.values()) + 1, np.int64)
        of_a[list(self.ranks.values())] = [len(token) for token in self.ranks]
        self.lengths: Lengths = of_a, np.array([len(t) for t in self.bytes_b], np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and of B for a space and the text; none if there is no text or the tokens of B don't give it back.

        Those of A always do, as its vocabulary has every byte.
        """
        if text:
            b = self.of_b.encode(text, num_threads=1)
            if b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode():
                return np.array(self.of_a.encode_ordinary(" " + text), np.int32), np.array(b, np.int32)
        return np.empty(0, np.int32), np.empty(0, np.int32)


def packed(ids: np.ndarray) -> bytes:
    """Ids as compressed bytes, which the executors pass on without unfolding them."""
    return zstandard.compress(ids.astype(np.int32).tobytes(), 1)


def unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(ids), np.int32)


def split_path(a: Sequence[int], b: Sequence[int], step: int) -> int:
    """How many ends of `a` are among the first `step` of both sorted lists merged; of equal ends, that of `a` comes first."""
    low = max(0, step - len(b))
    return low + bisect_left(range(low, min(step, len(a))), True, key=lambda i: a[i] > b[step - 1 - i])


def pieces(docs: Sequence[int], a: list[np.ndarray], b: list[np.ndarray], lengths: Lengths, first: int, size: int) -> pd.DataFrame:
    """The merging of the documents' tokens, laid end to end, in pieces of `size` steps, numbered from `first`.

    `a` and `b` of a piece go one token further than its own ones, which `n_a` and `n_b` count for each document. `lead`
    is how far the first token of `b` starts behind that of `a`. `begun` is the piece in which the first document
    begins; `open` says that the last one goes on in the next piece.
    """
    to_a, to_b = (np.cumsum([0, *map(len, own)]) for own in (a, b))
    a, b = np.concatenate(a), np.concatenate(b)
    ends_a, ends_b = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    total = len(a) + len(b)
    count = max(1, -(-total // size))
    starts = (to_a + to_b)[:-1]
    stops = np.maximum(starts, (to_a + to_b)[1:] - 1)
    from_piece, to_piece = np.minimum(starts // size, count - 1), np.minimum(stops // size, count - 1)
    rows = []
    for p in range(count):
        step, end = p * size, min(total, (p + 1) * size)
        i, i_end = split_path(ends_a, ends_b, step), split_path(ends_a, ends_b, end)
        j, j_end = step - i, end - i_end
        own = slice(np.searchsorted(to_piece, p), np.searchsorted(from_piece, p, "right"))
        lead = (ends_b[j - 1] if j else 0) - (ends_a[i - 1] if i else 0)
        inside_a = np.diff(np.clip(to_a[own.start : own.stop + 1], i, i_end))
        inside_b = np.diff(np.clip(to_b[own.start : own.stop + 1], j, j_end))
        begun, is_open = first + from_piece[own.start], to_piece[own.stop - 1] > p
        rows.append((first + p, begun, is_open, lead, docs[own], inside_a, inside_b, packed(a[i : i_end + 1]), packed(b[j : j_end + 1])))
    return pd.DataFrame(rows, columns=["piece", "begun", "open", "lead", "docs", "n_a", "n_b", "a", "b"])


def _divided(docs: DataFrame, tokenizers: Tokenizers, size: int) -> DataFrame:
    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].to_numpy()
            begin, length, a, b = 0, 0, [], []
            for k, text in enumerate(texts, 1):
                for own, found in zip((a, b), tokenizers.encode(text), strict=True):
                    own.append(found)
                    length += len(found)
                if length >= STREAM or k == len(texts):
                    found = pieces(ids[begin:k], a, b, tokenizers.lengths, number, size)
                    yield found
                    number += len(found)
                    begin, length, a, b = k, 0, [], []

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(divide, PIECES)


class Table(NamedTuple):
    """Pairs of ids in order, with their counts in the corpus."""

    pair: np.ndarray
    count: np.ndarray
    best: np.ndarray


class Merged:
    """One piece, merged: the other token at every step of either list, and the steps of `b` where both end."""

    def __init__(self, row, lengths: Lengths) -> None:
        self.a, self.b = unpacked(row.a), unpacked(row.b)
        self.to_a, self.to_b = np.cumsum([0, *row.n_a]), np.cumsum([0, *row.n_b])
        n_a, n_b = self.to_a[-1], self.to_b[-1]
        ends_a = np.concatenate([[0], np.cumsum(lengths[0][self.a])])
        ends_b = row.lead + np.cumsum(lengths[1][self.b])
        over_a = np.searchsorted(ends_b[:n_b], ends_a[1 : n_a + 1])
        under_b = np.searchsorted(ends_a[1 : n_a + 1], ends_b[:n_b], "right")
        tie = ends_a[under_b] == ends_b[:n_b]
        self.cut_b = np.flatnonzero(tie) + 1
        self.cut_a = under_b[tie]
        size = len(lengths[1])
        self.pairs_a = self.a[:n_a] * np.int64(size) + self.b[over_a]
        self.at_b = np.flatnonzero(~tie)
        self.pairs_b = self.a[under_b[self.at_b]] * np.int64(size) + self.b[self.at_b]


@cache
def _numbers(bits: int, end: str) -> np.ndarray:
    """The numbers of so many bits as text, each with the character after it."""
    return np.array([f"{i}{end}" for i in range(1 << bits)], object)


def grouped(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
    """A document's groups as `a1,a2|b1;a3|b2`; the k-th ends after `cut_a[k]` tokens of `a` and `cut_b[k]` of `b`."""
    if not len(cut_a):
        return ""
    # Tokens of `a` move behind the tokens of `b` in earlier groups, those of `b` behind the tokens of `a` up to their own.
    groups_a, groups_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
    at_a = np.arange(len(a)) + np.repeat(cut_b - groups_b, groups_a)
    at_b = np.arange(len(b)) + np.repeat(cut_a, groups_b)
    out, bits = np.empty(len(a) + len(b), object), int(max(a.max(), b.max())).bit_length()
    out[at_a], out[at_b] = _numbers(bits, ",")[a], _numbers(bits, ",")[b]
    for at, own, last, end in ((at_a, a, cut_a - 1, "|"), (at_b, b, cut_b - 1, ";")):
        out[at[last]] = _numbers(bits, end)[own[last]]
    return "".join(out.tolist())[:-1]


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest() if text else ""


def _judged(seen: DataFrame, size: int) -> DataFrame:
    """(pair, count, best): how often each pair overlaps in the corpus, and whether that is the most for its id of B."""
    totals = seen.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair") % size).checkpoint()
    highest = totals.groupBy("b").agg(F.max("count").alias("highest"))
    return totals.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")).checkpoint()


def align(docs: DataFrame, tokenizers: Tokenizers, piece: int = PIECE, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Per row of `docs`: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Each text is encoded with a space before it. n_groups counts the places where a token of both ends, n_links the pairs
    of tokens that overlap. A pair of ids counts as often as it overlaps in the corpus: count_sum adds this up over the
    document's links, and n_best has the links whose pair counts highest for its id of B, ties included. groups_sha256 is
    the digest of `grouped`. Null and empty texts, and those that one tokenizer can't give back, have no tokens: all
    counts are 0 and the digest is empty. Repeated rows each count and are each reported; other columns are not read. An
    empty table gives an empty result.
    """
    divided, lengths = written(_divided(docs, tokenizers, piece), "token-pieces"), tokenizers.lengths

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                merged = Merged(row, lengths)
                pairs, n = np.unique(np.concatenate([merged.pairs_a, merged.pairs_b]), return_counts=True)
                yield pd.DataFrame({"piece": row.piece, "pair": pairs, "n": n})

    seen = divided.mapInPandas(count, "piece long, pair long, n long")
    judged, table = _judged(seen, len(lengths[1])), None
    if judged.count() <= most_pairs:
        table = Table(*(c.to_numpy() for c in judged.toArrow().sort_by("pair").columns))
    else:
        entry = F.array_sort(F.collect_list(F.struct("pair", "count", "best"))).alias("known")
        tables = seen.join(judged, "pair").groupBy("piece").agg(entry)
        divided = divided.join(tables.select("piece", "known.pair", F.col("known.count").alias("n_pair"), "known.best"), "piece", "left")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _parts(row, Merged(row, lengths), table or Table(row.pair, row.n_pair, row.best))

    parts = f"begun long, piece long, doc_id long, {COUNTS}, groups_sha256 string, a array<int>, b array<int>, cut_a array<int>, cut_b array<int>"
    found = written(divided.mapInPandas(score, parts), "token-parts")
    out = ["doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "groups_sha256"]
    cut = found.where("a is not null").groupBy("begun").applyInPandas(_stitched, f"doc_id long, {COUNTS}, groups_sha256 string")
    return found.where("a is null").select(*out).unionByName(cut)


def _parts(row, merged: Merged, table: Table) -> pd.DataFrame:
    """One row for each document in a piece; those that go on in another piece keep their tokens and cuts to be stitched."""

    def sums(value: np.ndarray) -> np.ndarray:
        """Totals by document of a value for each entry of the table."""
        of_a, of_b = (np.concatenate([[0], np.cumsum(value[at])]) for at in (at_a, at_b))
        return np.diff(of_a[merged.to_a]) + np.diff(of_b[np.searchsorted(merged.at_b, merged.to_b)])

    if len(merged.pairs_a) + len(merged.pairs_b):
        at_a, at_b = np.searchsorted(table.pair, merged.pairs_a), np.searchsorted(table.pair, merged.pairs_b)
        counts, best = table.count, table.best.astype(np.int64)
        n_links, n_best, count_sum = sums(np.ones_like(counts)), sums(best), sums(counts)
    else:
        n_links = n_best = count_sum = np.zeros(len(row.docs), np.int64)
    cuts = np.searchsorted(merged.cut_b, merged.to_b, "right")
    rows = []
    for k, doc in enumerate(row.docs):
        (a, a_end), (b, b_end), cut = merged.to_a[k : k + 2], merged.to_b[k : k + 2], slice(cuts[k], cuts[k + 1])
        tokens = merged.a[a:a_end], merged.b[b:b_end], merged.cut_a[cut] - a, merged.cut_b[cut] - b
        counts = a_end - a, b_end - b, cut.stop - cut.start, n_links[k], n_best[k], count_sum[k]
        whole = (k or row.begun == row.piece) and (k + 1 < len(row.docs) or not row.open)
        begun = row.piece if k else row.begun
        rows.append((begun, row.piece, doc, *counts, *((_digest(grouped(*tokens)), *[None] * 4) if whole else (None, *tokens))))
    columns = ["begun", "piece", "doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "groups_sha256", "a", "b", "cut_a", "cut_b"]
    return pd.DataFrame(rows, columns=columns)


def _stitched(parts: pd.DataFrame) -> pd.DataFrame:
    """The parts of one document that the borders of pieces cut."""
    parts = parts.sort_values("piece")
    before = [np.cumsum([0, *parts[c]])[:-1] for c in ("n_a", "n_b")]
    cut_a, cut_b = (
        np.concatenate([cut + n for cut, n in zip(parts[c], own, strict=True)]) for c, own in zip(("cut_a", "cut_b"), before, strict=True)
    )
    text = grouped(np.concatenate([*parts["a"]]), np.concatenate([*parts["b"]]), cut_a, cut_b)
    names = [c.split()[0] for c in COUNTS.split(", ")]
    return pd.DataFrame([(parts["doc_id"].iloc[0], *parts[names].sum(), _digest(text))], columns=["doc_id", *names, "groups_sha256"])


def tokenizers_in(folder: str | None = None) -> Tokenizers:
    """The two tokenizers in a folder, by default the one that the environment variable TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
