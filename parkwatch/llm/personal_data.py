r"""Finding and masking personal data.

Patterns propose spans, validators confirm them (number ranges, Luhn for cards,
mod-97 for bank accounts) and words just before a span adjust its score.  Spans
with a score under ``KEEP`` are dropped: a bare national id number needs a word
that names it, the other kinds stand on their own.

Offsets count code points; ``end`` is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP = 0.5
CONTEXT_CHARS = 48
BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

# The domain of an address; the part before the sign is read backwards from it,
# which keeps long runs of address characters linear.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_USER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# As far as an account number may reach; the words after it can look like more of it.
ACCOUNT = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
ACCOUNT_LENGTHS = {country: int(length) for length, countries in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST",
    "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA",
    "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Score of a confirmed span without context, and the words before it that raise it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "account": 0.9, "national_id": 0.3}
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|master|credit|pay", re.I),
    "phone": re.compile(r"phone|call|mobile|tel|fax", re.I),
    "account": re.compile(r"iban|account|bank", re.I),
    "national_id": re.compile(r"ssn|social|security|national id", re.I),
}


def luhn(digits: str) -> bool:
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The check of international account numbers: country and check digits moved last, letters as 10 to 35."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in EMAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in EMAIL_USER:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of their country's length; of unlisted countries, the longest whole words that pass the check."""
    free = 0
    for m in ACCOUNT.finditer(text):
        start, stop = m.span(1)
        if start < free:
            continue
        ends = [i + 1 for i in range(start, stop) if text[i] != " "]
        length = ACCOUNT_LENGTHS.get(text[start:start + 2])
        for end in ends[length - 1:length] if length else ends[:13:-1]:
            after = text[end:end + 1]
            if not (after.isalnum() or after == "_") and mod97(text[start:end].replace(" ", "")):
                yield start, end
                free = end
                break


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in DIGIT_GROUPS.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "account", start, end
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in a text, by start, then kind; none for null."""
    found = []
    for kind, start, end in _confirmed(text or ""):
        near = bool(CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS):start]))
        score = min(1.0, SCORES[kind] + (0.3 if near else 0.0))
        if score >= KEEP:
            found.append((kind, start, end, score))
    order = tuple(SCORES)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def mask(text: str | None) -> str | None:
    """The text with each run of personal data replaced by the kind of its first span in brackets."""
    spans = find_spans(text)
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_spans(text: Column) -> Column:
    """Spans of personal data (kind, start, end, score) in a text column; empty for null or empty texts."""
    @F.pandas_udf(SPANS_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)] for t in texts],
                         dtype=object)

    return find(text)


def masked(text: Column) -> Column:
    """A text column with its personal data masked; null stays null."""
    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    return hide(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
