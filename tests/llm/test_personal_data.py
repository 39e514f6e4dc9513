"""Personal data against the plain patterns, and in texts of every script and length. All data is made up for the test."""

from __future__ import annotations

import random
import re
import time

import pytest

from policyflow.llm.pii import LOOK_ALIKES, find_personal_data, find_plain, normalise, personal_data


def by_pattern(text):
    """Plain data as the four patterns give it, without anything that makes the search fast."""

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def fits(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {
            "email": True,
            "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else None,
            "card": 16 <= len(digits) <= 19 and luhn(digits),
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    return [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if fits(kind, m[0])]


def test_plain_data_equals_the_patterns():
    rng = random.Random(1)
    parts = [*"aZ09.@+-_% ()\n", "a@b.c", "10.0.0.", "4111 1111 1111 1111", "255", "256", "+1 555 0100", "é", "٣", "м", "x@", ".."]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert find_plain(text) == by_pattern(text), text


@pytest.mark.parametrize("text", ["Он живёт в Москве, тел. нет", "Το κόστος είναι 5 €", "a 5 µm film", "İstanbul ſ K", "".join(map(chr, range(0x80, 0x2FFF)))])
def test_texts_of_any_script(text):
    clear, spans = normalise(text)
    assert find_personal_data(text) == ([], []) and len(clear) == len(spans)
    for c in LOOK_ALIKES:
        assert len(normalise(c.lower() + c.upper())[0]) >= 2


def test_digits_and_spaces_without_end():
    start = time.monotonic()
    assert find_personal_data("1." * 3 + "9" * 5_000) == ([], [])
    assert find_personal_data("0" * 5_000 + "1.2.3.4")[0] == [("ip", 0, 5_007)]
    for unit in (" ", "( ", "one ", "a at ", "1 ", "+1 ", "a@", "a.", "(at) ", " dot", "\n"):
        find_personal_data("dot " + unit * 60_000)
    assert time.monotonic() - start < 20


def test_spaces_around_brackets_belong_to_the_disguise():
    text = "bob  ( at )  example [dot]\nnet"
    assert find_personal_data(text)[1] == [("email", 0, len(text))]


def test_russian_text_in_a_table(spark):
    docs = spark.createDataFrame([(1, "Пишите в bob@example.org"), (1, None)], "doc_id long, text string")
    assert sorted(r["spans"] for r in personal_data(docs).collect()) == ["", "email:9:24"]
