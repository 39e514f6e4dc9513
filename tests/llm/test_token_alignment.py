"""Token alignment against a plain comparison of all pairs of tokens."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from policyflow.llm.token_alignment import align, split_path, tokenizers_in

SCHEMA = "doc_id long, text string, piece string, a int, begun string"


@pytest.fixture(scope="module")
def tokenizers():
    return tokenizers_in()


def expected(texts, tokenizers):
    """The same table by comparing every token of one with every token of the other."""
    links, groups, sizes = [], [], []
    for text in texts:
        ids = [x.tolist() for x in tokenizers.encode(text)]
        spans = []
        for own, lengths in zip(ids, tokenizers.lengths, strict=True):
            at, found = 0, []
            for i in own:
                found.append((i, at, at + int(lengths[i])))
                at = found[-1][2]
            spans.append(found)
        links.append([(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e])
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        inside = [[",".join(str(i) for i, s, e in own if lo <= s and e <= hi) for own in spans] for lo, hi in zip([0, *ends], ends)]
        groups.append(";".join("|".join(x) for x in inside))
        sizes.append((len(ids[0]), len(ids[1]), len(ends)))
    counts, highest = Counter(x for own in links for x in own), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {
        i: (*sizes[i], len(own), sum(counts[x] == highest[x[1]] for x in own), sum(counts[x] for x in own), sha256(g.encode()).hexdigest() if g else "")
        for i, (own, g) in enumerate(zip(links, groups, strict=True))
    }


@pytest.mark.parametrize(("piece", "most_pairs"), [(7, 0), (64, 10**6), (1 << 19, 0)])
def test_equals_a_comparison_of_all_pairs(spark, tokenizers, piece, most_pairs):
    rng = random.Random(1)
    words = ["straße", "déjà", " vu", "2024-05-13", "\n\n", "  ", "tokenization", "'s", "中文", "\t", "Ω", "the", "overlapping"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    # The third of these holds a character that the second tokenizer can't give back.
    texts += [None, "", "a▁b", " ", "x", "</s><s> <|endoftext|> <0x41>", "x" * 500, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, "p", i, "q") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in align(docs, tokenizers, piece, most_pairs).collect()}
    assert got == expected(texts, tokenizers)
    assert got[42] == (0, 0, 0, 0, 0, 0, "")


def test_tables_without_tokens(spark, tokenizers):
    docs = spark.createDataFrame([(1, None, "p", 1, "q"), (1, "", "p", 1, "q")], SCHEMA)
    assert [tuple(r) for r in align(docs, tokenizers).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
    assert align(docs.where("false"), tokenizers).collect() == []


def test_diagonals_divide_the_merged_list():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (sorted(rng.sample(range(60), rng.randint(0, 30))) for _ in range(2))
        merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
        for step in range(len(merged) + 1):
            assert split_path(a, b, step) == sum(side == 0 for _, side in merged[:step])


def test_ids_are_those_of_the_whole_text(tokenizers):
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices("a b\t\n\r\x00\x1c\x85\xa0\u3000the1²é中😀</s>.,  ", k=rng.randint(1, 60)))
        assert tokenizers.encode(text)[1].tolist() == tokenizers.of_b.encode(text), text
