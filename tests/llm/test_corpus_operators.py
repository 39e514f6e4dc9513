"""Corpus operators against brute force on small rows that the tests build. All texts and secrets are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from policyflow.llm import near_duplicates as nd
from policyflow.llm.decontamination import clean_documents, contamination
from policyflow.llm.line_dedup import aligned_blocks, patience_matches, without_repeated_passages
from policyflow.llm.pii import find_personal_data, mask, normalise, personal_data
from policyflow.llm.quality_outliers import ordinary_documents, quality_verdicts
from policyflow.llm.secret_scan import KINDS, secrets
from policyflow.llm.sharding import shard_documents, with_shard
from policyflow.llm.source_mix import mix, mixed_words, source_targets
from policyflow.llm.toxicity import Lexicon, learn_lexicon, toxicity
from policyflow.llm.url_filter import expressions, rule_table, url_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, size string"
ODD_TEXTS = [None, "", " \t\n ", "one", "\x01 \x01", "a b c d", "é" * 3000, "word " * 30_000, "same text here", "same text here"]


def documents(spark, texts, langs=("en",), sources=("s1",)):
    """Rows with columns whose names the operators use themselves."""
    rows = [
        (i, t, langs[i % len(langs)], sources[i % len(sources)], None if t is None else len(t), "r", "k", "z")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n, stem=""):
    return " ".join(stem + "".join(rng.choices("aeioustnrl", k=rng.randint(2, 9))) for _ in range(n))


OPERATORS = {
    "passages": without_repeated_passages,
    "mixed words": mixed_words,
    "mix": mix,
    "quality": quality_verdicts,
    "ordinary": ordinary_documents,
    "shards": shard_documents,
    "with shard": with_shard,
    "contamination": lambda d: contamination(d, d.selectExpr("doc_id as item_id", "text")),
    "clean": lambda d: clean_documents(d, d.selectExpr("doc_id as item_id", "text").limit(0)),
    "personal data": personal_data,
    "mask": mask,
    "secrets": secrets,
    "toxicity": lambda d: toxicity(d, learn_lexicon(d, d.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))),
    "near duplicates": nd.near_duplicates,
    "without near duplicates": nd.without_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    odd = documents(spark, ODD_TEXTS, ("en", None), ("s1", None, "s2"))
    got = OPERATORS[name](odd)
    rows = got.collect()
    if name not in {"mix", "ordinary", "without near duplicates"}:
        assert sorted(r["doc_id"] for r in rows) == list(range(len(ODD_TEXTS)))
    assert OPERATORS[name](odd.where("false")).collect() == []


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(0, 40)) for _ in range(300)]
    docs = documents(spark, texts, sources=("a", "b", "c", "c", "c", "c", None))
    rows = mixed_words(docs).collect()
    size = {r["doc_id"]: len(texts[r["doc_id"]].split()) for r in rows}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    for r in rows:
        assert abs(taken[r["source"]] - r["target"]) <= 1
    again = {r["doc_id"]: r["taken"] for r in mixed_words(docs.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    mixed = Counter()
    for r in mix(docs).collect():
        mixed[r["doc_id"]] += len(r["text"].split())
    assert mixed == Counter({k: v for k, v in again.items() if v})


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 500)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5: a and b stop at 30 and 300, and c and the null source share the other 1280 by 1 to 5.
    assert got == pytest.approx({"a": 30, "b": 300, "c": 1280 / 6, None: 1280 * 5 / 6})


def test_quality_counts_and_junk(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(30, 200)) + ".\n" + prose(rng, 5) for _ in range(400)]
    junk = [" | ".join(prose(rng, 60).split()), prose(rng, 80).upper(), "so it goes on and on " * 9, "a\na\n b \n\nb"]
    got = {r["doc_id"]: r for r in quality_verdicts(documents(spark, texts + junk)).collect()}
    assert [got[i]["kept"] for i in range(400, 404)] == [False] * 4
    assert sum(got[i]["kept"] for i in range(400)) == 400
    for i, text in enumerate(texts + junk):
        ws = text.split()
        windows = Counter(tuple(ws[k : k + 5]) for k in range(len(ws) - 4))
        inside = {k + j for k in range(len(ws) - 4) if windows[tuple(ws[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.split()]
        want = (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


@pytest.mark.parametrize("clean", [50, 150])
def test_quality_of_small_tables(spark, clean):
    rng = random.Random(20)
    texts = [prose(rng, rng.randint(30, 200)) + ".\n" + prose(rng, 5) for _ in range(clean)]
    junk = [" | ".join(prose(rng, 60).split()), prose(rng, 80).upper()]
    # One language has a few documents only, so its own are held against all.
    docs = documents(spark, texts + junk, langs=("en", "en", "en", "de"), sources=("s1", "s2"))
    got = {r["doc_id"]: r["kept"] for r in quality_verdicts(docs).collect()}
    assert [got[i] for i in range(clean + 2)] == [True] * clean + [False] * 2


@pytest.mark.parametrize("junk", [300, 400])
def test_quality_of_a_source_with_much_junk_of_one_kind(spark, junk):
    rng = random.Random(19)
    # Made-up spam: capitals and symbols.
    texts = [prose(rng, 120).upper().replace("A", "$") for _ in range(junk)] + [prose(rng, 120) for _ in range(1000 - junk)]
    got = {r["doc_id"]: r["kept"] for r in quality_verdicts(documents(spark, texts)).collect()}
    assert [got[i] for i in range(1000)] == [False] * junk + [True] * (1000 - junk)


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(2000)] + ["a text with very many copies " * 4] * 1000
    rows = shard_documents(documents(spark, texts)).collect()
    total, slots, homes = Counter(), {}, {}
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        total[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(data, set()).add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    assert max(total.values()) < 1.05 * min(total.values())
    assert sum(len(h) > 1 for h in homes.values()) == 1
    kept = {r["doc_id"]: r["shard"] for r in with_shard(documents(spark, texts)).collect()}
    assert kept == {r["doc_id"]: r["shard"] for r in rows}


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (40, 25, 10, 6, 1)] + ["", None, "x " * 30]
    texts = [prose(rng, 50) for _ in range(30)]
    for i in range(20):
        ws = (items[i % 5] or "").split()
        start = rng.randint(0, max(0, len(ws) - 12))
        texts.append(f"{prose(rng, 9)}, {'; '.join(ws[start : start + rng.randint(8, 14)]).upper()}! {prose(rng, 9)}")
    texts += ["x " * 40, "", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    for r in contamination(documents(spark, texts), benchmark).collect():
        ws, hit, found = split(texts[r["doc_id"]]), set(), set()
        for n, item in enumerate(map(split, items)):
            length = min(10, len(item))
            windows = {tuple(item[k : k + length]) for k in range(len(item) - length + 1)} if item else set()
            for k in range(len(ws) - length + 1):
                if tuple(ws[k : k + length]) in windows:
                    hit.update(range(k, k + length))
                    found.add(str(n))
        assert (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) == (len(ws), len(hit), sorted(found), bool(hit))


def test_personal_data_keeps_source_places():
    text = "Ask ann.lee@mail.example.org or bob (at) example [dot] net, call plus four four two zero seven nine four six oh one, 10.0.0.300, 10.0.0.3."
    plain, hidden = find_personal_data(text)
    assert [(k, text[a:b]) for k, a, b in plain] == [("email", "ann.lee@mail.example.org"), ("ip", "10.0.0.3")]
    assert [(k, text[a:b]) for k, a, b in hidden] == [
        ("email", "bob (at) example [dot] net"),
        ("phone", "plus four four two zero seven nine four six oh one"),
    ]
    clear, spans = normalise(text)
    assert len(clear) == len(spans) and all(a < b for a, b in spans)
    assert normalise("plain text")[0] == "plain text"
    assert find_personal_data("4111 1111 1111 1111")[0] == [("card", 0, 19)]
    assert find_personal_data("4111 1111 1111 1112 a@b @c.d")[0] == []


def test_mask_replaces_every_span(spark):
    docs = documents(spark, ["to a.b@c.example, or a.b at c dot example now", None])
    assert [r["text"] for r in mask(docs).orderBy("doc_id").collect()] == ["to <email>, or <email> now", None]


def test_partly_disguised_data_is_masked_whole(spark):
    # Made up for the test: a Cyrillic letter in the address, and a number that ends in words.
    mail, phone = "j\u043ehn@example.com", "+1 555 0100 22 three four"
    assert find_personal_data(mail) == ([("email", 2, 16)], [("email", 0, 16)])
    assert find_personal_data(phone) == ([("phone", 0, 14)], [("phone", 0, 25)])
    docs = documents(spark, [f"to {mail} now", f"call {phone} now"])
    assert [r["text"] for r in mask(docs).orderBy("doc_id").collect()] == ["to <email> now", "call <phone> now"]


def test_secrets_known_and_random(spark):
    rng = random.Random(5)
    key = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=n))
    plain = prose(rng, 400, "customer")
    texts = [f"{plain} password={key(30)} then" for _ in range(60)]
    odd, name = key(40), "theNameOfACustomerAddressService"
    texts += [f"see {odd} and {name}", "Secret: short token = abcdefghijklmnop", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2]
    got = {r["doc_id"]: [(KINDS[s["kind"]], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["secrets"]] for r in secrets(documents(spark, texts)).collect()}
    assert got[60] == [("random", odd)]
    assert got[61] == [("assign", "token = abcdefghijklmnop")]
    assert got[62] == [("access", texts[62])] and got[63] == [("hex", texts[63])]


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    rng = random.Random(6)
    bad = lambda n: " ".join(rng.choice(["grumblor", "zoinkers"]) + rng.choice(["", "s", "ing"]) for _ in range(n))
    texts = [prose(rng, 60) + (" " + bad(2) if i % 4 == 0 else "") for i in range(600)]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    lexicon = learn_lexicon(docs, labels.where("doc_id < 400"))
    got = {r["doc_id"]: r["predicted"] for r in toxicity(docs, lexicon).collect()}
    assert got == {i: int(i % 4 == 0) for i in range(600)}
    hidden = documents(spark, ["you gruмbl0r, you Z01NKERS", "you are kind", "in the trash can", "such trash"])
    lexicon = Lexicon(lexicon.terms | {"trash": 9.0}, lexicon.exceptions, lexicon.slope, lexicon.offset)
    assert [r["predicted"] for r in toxicity(hidden, lexicon).orderBy("doc_id").collect()] == [1, 0, 0, 1]


def test_terms_are_found_beside_any_punctuation(spark):
    texts = ["a “grumblor”", "a¡grumblor!", "well—grumblor", "grum\u200bblor", "🙂grumblor", "a-b «c» — d…", "агрumblor"]
    lexicon = Lexicon({"grumblor": 9.0})
    assert [r["predicted"] for r in toxicity(documents(spark, texts), lexicon).orderBy("doc_id").collect()] == [1, 1, 1, 1, 1, 0, 0]


def test_learning_from_parts_with_one_label_each(spark):
    """With fewer documents than partitions, most parts hold only toxic or only clean ones."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    texts = [f"text{i} {'grumblor' if i % 2 else 'kind'} word end{i}" for i in range(12)]
    docs = documents(spark, texts)
    spark.conf.set(setting, "false")
    try:
        lexicon = learn_lexicon(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    finally:
        spark.conf.unset(setting)
    assert "grumblor" in lexicon.terms and "word" not in lexicon.terms


def test_url_rules(spark):
    urls = {
        "https://Example.ORG/es/7?x": ("example.org/es/", "block"),
        "https://a.example.org/en/12": ("example.org/en/1", "block"),
        "http://example.org.evil.net/es/": (None, "allow"),
        "http://notexample.org/es/1": ("org/", "allow"),
        "http://a.com/de/": ("com/de/", "block"),
        "http://a.com": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
        "http://b.org#/": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rows = url_verdicts(pages, rule_table(spark)).collect()
    assert len(rows) == 2 * len(urls)
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in rows} == dict(enumerate(urls.values()))
    assert url_verdicts(pages.where("false"), rule_table(spark)).count() == 0


def test_hosts_expand_no_further_than_the_rules(spark):
    long = "a." * 50_000 + "example.org"
    pages = spark.createDataFrame([(1, f"http://{long}/es/x"), (2, f"http://{long}./es/x")], "page_id long, url string")
    both = expressions(F.lit("c.b.a"), F.lit("/x/y"), [1, 2, 5], [0, 2, 9])
    assert sorted(pages.limit(1).select(both).first()[0]) == ["a", "a/x", "b.a", "b.a/x", "c.b.a", "c.b.a/x"]
    assert {r["page_id"]: r["rule"] for r in url_verdicts(pages, rule_table(spark)).collect()} == {1: "example.org/es/", 2: None}
    assert {r["verdict"] for r in url_verdicts(pages, rule_table(spark, ())).collect()} == {"allow"}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(60)]
    for i in range(200):
        ws = texts[i % 12].split()
        for _ in range(rng.randint(0, 3)):
            ws[rng.randrange(len(ws))] = prose(rng, 1)
        texts.append("  ".join(ws).upper() if i % 3 else " ".join(ws))
    texts += ["", None]
    sets = []
    for t in texts:
        ws = (t or "").lower().split()
        sets.append({tuple(ws[k : k + 5]) for k in range(max(1, len(ws) - 4))} if ws else set())
    root = list(range(len(texts)))
    changed = True
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in linked:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    rows = nd.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_both_texts_of_a_repeated_id_count(spark):
    rng = random.Random(23)
    x, y = prose(rng, 40), prose(rng, 40)
    rows = [(0, x), (1, x), (1, y), (2, f"{y} more"), (3, prose(rng, 40))]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 0), (3, 3)]


def test_near_duplicates_among_pages_of_one_template(spark):
    rng = random.Random(17)
    template = prose(rng, 300)
    texts = []
    for _ in range(150):
        # Pages share 71% with each other, and 76% with the one page that goes on with the same words.
        more = prose(rng, 11)
        texts += [f"{template} {more} {prose(rng, 49)}" for _ in range(2)]
    rows = nd.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(300)}


def test_every_candidate_is_confirmed_on_its_full_sets(spark):
    # Of seven phrases in all, the first two texts share six (86%), and the last two five (71%).
    docs = documents(spark, ["a b c d e f g h i j", "a b c d e f g h i j k", "b c d e f g h i j l"])
    pairs = spark.createDataFrame([(1, 0), (2, 1)], "a long, b long")
    assert [tuple(r) for r in nd._confirmed(pairs, docs).collect()] == [(1, 0)]


def test_template_pages_do_not_meet_on_their_template(spark):
    rng = random.Random(19)
    template = prose(rng, 300)
    pages = documents(spark, [f"{template} {prose(rng, 60)}" for _ in range(400)])
    opened = pages.select("doc_id", F.col("doc_id").alias("component"))
    assert nd._rare_phrase_pairs(opened, pages).count() < 400


def test_repeated_passages_stay_once(spark):
    rng = random.Random(8)
    passage = [prose(rng, 30) for _ in range(3)]
    texts = ["\n".join([prose(rng, 20), *passage, prose(rng, 20)]) for _ in range(30)]
    texts += ["\n".join(passage[::-1]), "All rights reserved.\n" + prose(rng, 9), "All rights reserved.\n" + prose(rng, 9)]
    got = [r["text"] for r in without_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[31:] == texts[31:]
    assert all(t == "\n".join([w.split("\n")[0], w.split("\n")[-1]]) for t, w in zip(got[1:30], texts[1:30], strict=True))


def test_repeated_passages_with_scattered_first_holders(spark):
    rng = random.Random(18)
    p = [prose(rng, 15) for _ in range(4)]
    texts = ["\n".join(x) for x in (p[:2], p[2:], p, p)]
    got = [r["text"] for r in without_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [*texts[:3], ""]


def test_repeated_passages_equal_a_search_for_every_run(spark):
    rng = random.Random(9)
    lines = [prose(rng, rng.randint(1, 30)) for _ in range(12)]
    # The first document holds a passage twice with other lines around it, the second holds it once.
    x, y, z, *passage = lines[:6]
    split = [[x, *passage, y, *passage, z], passage, [z, y, x]]
    split += [[rng.choice(lines) for _ in range(rng.randint(1, 14))] for _ in range(60)]
    want = []
    for d, own in enumerate(split):
        gone = set()
        for i in range(len(own)):
            for k in range(i + 1, len(own) + 1):
                run = own[i:k]
                if len(" ".join(run).split()) >= 40 and any(e[j : j + k - i] == run for e in split[:d] for j in range(len(e))):
                    gone |= set(range(i, k))
        want.append("\n".join(line for i, line in enumerate(own) if i not in gone))
    got = [r["text"] for r in without_repeated_passages(documents(spark, ["\n".join(t) for t in split])).orderBy("doc_id").collect()]
    assert got == want


def test_patience_matches_lines_in_order():
    rng = random.Random(10)
    assert patience_matches("abcxde", "abcde") == [(0, 0), (1, 1), (2, 2), (4, 3), (5, 4)]
    assert patience_matches("xabcy", "zabcabw")[-1] == (3, 3)
    for _ in range(500):
        mine, theirs = ("".join(rng.choices("abcdefgh", k=rng.randint(0, 12))) for _ in range(2))
        found = patience_matches(mine, theirs)
        assert all(mine[i] == theirs[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))
    lines = [(0, 5, 30), (1, 6, 30), (3, 7, 30)]
    assert aligned_blocks(lines, [(4, 5), (5, 6), (6, 7)], 40) == [0, 1]


def test_deleting_lines_of_tables_with_any_column_names(spark):
    text = "\n".join(prose(random.Random(i), 30) for i in range(3))
    docs = spark.createDataFrame([(i, text, 1, 2, 3) for i in range(2)], "doc_id long, text string, lines int, key int, `found.row` int")
    assert [tuple(r) for r in without_repeated_passages(docs).orderBy("doc_id").collect()] == [(0, 1, 2, 3, text, 3, 0), (1, 1, 2, 3, "", 3, 3)]
