"""Personal data in texts, also where it is disguised, with the places it has in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern. Disguised ones are found in a
normalised copy: a transducer reads the text once, rewrites look-alike characters, spelled digits and `at` and `dot`
in words, and keeps for each character that it writes the span of source characters it stands for. What the patterns
then find in the copy is mapped back, so every span can be masked in the text as it was delivered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters and the Latin letters they look like.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXo", strict=True))
#: Full-width forms stand 0xFEE0 above the ASCII characters they look like.
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}

DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_SPELLED = "|".join(DIGIT_WORDS)
_BRACKETED = r"[\[({{<]\s*{}\s*[\])}}>]"
_ALIKE = f"[{re.escape(''.join(LOOK_ALIKES))}]"
#: No pattern begins with a run of spaces, which would take long to search; `normalise` drops those around brackets. Look-alikes
#: mean one case of a letter only: a capital may look like a Latin letter whose small form doesn't.
_TOKEN = re.compile(
    rf"(?i:(?P<at>{_BRACKETED.format('at')}|(?<=[a-z0-9]) +at +(?=[a-z0-9.-]+ +dot +[a-z])))"
    rf"|(?i:(?P<dot>{_BRACKETED.format('dot')}|(?<=[a-z0-9]) +dot +(?=[a-z])))"
    rf"|(?i:(?P<digits>\b(?:plus[ -]+)?(?:{_SPELLED})(?:[ -]+(?:{_SPELLED}))+\b))"
    rf"|(?P<alike>{_ALIKE})"
)
#: Texts without any of these hold no disguise.
_HINT = re.compile(rf"(?i:\bdot\b|{_BRACKETED.format('at')}|\b(?:{_SPELLED})[ -]+(?:{_SPELLED})\b)|{_ALIKE}")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each `@` with a mailbox before it and a domain after; going from `@` to `@` keeps long texts linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAILBOX:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised data, by kind as `KINDS` lists them, then by start; ends are exclusive."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def normalise(text: str) -> tuple[str, list[tuple[int, int]]]:
    """The text without disguises, and for each of its characters the source characters that it stands for."""
    out: list[str] = []
    spans: list[tuple[int, int]] = []
    done = 0
    for m in _TOKEN.finditer(text):
        out += text[done : m.start()]
        spans += [(i, i + 1) for i in range(done, m.start())]
        start, done = m.span()
        if m["digits"]:
            for w in re.finditer(r"\w+", m[0]):
                out.append("+" if w[0].lower() == "plus" else DIGIT_WORDS[w[0].lower()])
                spans.append((start + w.start(), start + w.end()))
            continue
        if not m["alike"]:
            while out and out[-1].isspace():
                out.pop()
                start = spans.pop()[0]
            while done < len(text) and text[done].isspace():
                done += 1
        out.append("@" if m["at"] else "." if m["dot"] else LOOK_ALIKES[m[0]])
        spans.append((start, done))
    out += text[done:]
    spans += [(i, i + 1) for i in range(done, len(text))]
    return "".join(out), spans


def find_personal_data(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain and disguised data of a text.

    Where only a part of a disguised identifier reads as plain data, both spans are listed and overlap.
    """
    plain = find_plain(text)
    if not _HINT.search(text):
        return plain, []
    clear, spans = normalise(text)
    mapped = [(kind, spans[a][0], spans[b - 1][1]) for kind, a, b in find_plain(clear)]
    return plain, [(kind, a, b) for kind, a, b in mapped if not any(k == kind and c <= a and b <= d for k, c, d in plain)]


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, plain_spans and spans.

    Both list `kind:start:end` by kind, then start, separated by commas, in characters of the whole source text with
    the end exclusive. `plain_spans` has the undisguised data, `spans` also the disguised. Null and empty texts have
    none. Repeated rows are each reported; other columns are not read.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_personal_data(t or "") for t in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "plain_spans": [_listed(p) for p, _ in found], "spans": [_listed(p + d) for p, d in found]}
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {id_type}, plain_spans string, spans string")


def mask(docs: DataFrame, mark: str = "<{}>") -> DataFrame:
    """`docs` with every piece of personal data in `text` replaced by a mark that names its kind; null texts stay null."""

    def cleaned(text: str | None) -> str | None:
        if not text:
            return text
        plain, hidden = find_personal_data(text)
        out, done = [], 0
        for kind, a, b in sorted(plain + hidden, key=lambda s: (s[1], -s[2])):
            if b > done:
                out += [text[done : max(a, done)], mark.format(kind)] if a >= done else []
                done = b
        return "".join([*out, text[done:]])

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(cleaned)

    return docs.withColumn("text", masked("text"))
