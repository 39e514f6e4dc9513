"""Language identification against a plain parse, and on held-out texts. All texts are made up for the test."""

from __future__ import annotations

import random

from policyflow.llm.language_id import STRETCH, learn, learn_languages, predict_languages, suffix_automaton

SCHEMA = "doc_id long, text string, lang string, score string, share int"
SYLLABLES = {"aa": "ba ne ti lo ru sha".split(), "bb": "kri stem olv ung eit ach".split(), "cc": "ño que ía lle gra ión".split()}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_automaton_knows_every_run_and_no_other():
    rng = random.Random(1)
    codes = [rng.randint(0, 3) for _ in range(60)]
    table, text = suffix_automaton(codes, 4), "".join(map(str, codes))
    for _ in range(3000):
        run, state = [rng.randint(1, 3) for _ in range(rng.randint(1, 8))], 0
        for code in run:
            state = table[state, code] if state >= 0 else -1
        assert (state >= 0) == ("".join(map(str, run)) in text)


def test_phrases_equal_a_plain_parse():
    rng = random.Random(2)
    samples = {lang: prose(rng, lang, 60) for lang in SYLLABLES}
    languages = learn(samples)
    texts = [prose(rng, lang, 30) + " ζ1ñ" for lang in SYLLABLES for _ in range(5)] + ["x", "a b"]
    bits = languages.bits([languages.encode(t) for t in texts])
    for text, found in zip(texts, bits, strict=True):
        text = text.replace("1", " ")
        for (_, sample), own, got in zip(sorted(samples.items()), languages.known, found, strict=True):
            count, i = 0, 0
            while i < len(text):
                n = 1
                while i + n < len(text) and text[i : i + n + 1] in sample:
                    n += 1
                count, i = count + 1, i + n
            assert round(got / own.bits) == count


def test_held_out_and_odd_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, rng.randint(8, 60)), lang, "s", 1) for i, lang in enumerate(rng.choices(list(SYLLABLES), weights=[8, 2, 1], k=600))]
    docs = spark.createDataFrame(rows, SCHEMA)
    languages = learn_languages(docs.where("doc_id < 400"))
    got = {r["doc_id"]: r for r in predict_languages(docs, languages).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 < got[i]["score"] <= 1 for i, _, lang, *_ in rows)
    odd = [None, "", " 12 ... \n", "\x01", "ba" * 40_000, "BANETI LORU", "中文"]
    docs = spark.createDataFrame([(7, t, None, "s", 1) for t in odd], SCHEMA).coalesce(1)
    # A letter that no sample has takes the fewest bits in the smallest one.
    assert [r["lang_pred"] for r in predict_languages(docs, languages).collect()] == ["und"] * 4 + ["aa", "aa", "cc"]
    assert predict_languages(docs.where("false"), languages).collect() == []
    assert {r["lang_pred"] for r in predict_languages(docs, learn_languages(docs)).collect()} == {"und"}


def test_long_texts_are_parsed_in_stretches():
    languages = learn({"aa": "abc"})
    one, many = (languages.bits([languages.encode("abc" * n)])[0, 0] for n in (STRETCH, 3 * STRETCH))
    assert abs(many / one - 3) < 0.01
