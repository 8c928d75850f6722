"""Personal data in text: strict patterns, and boosted trees over loose candidates.

Strict patterns find e-mail addresses, IPv4 addresses, card numbers and phone
numbers that stand clearly on their own. High-recall generators then propose
further, overlapping spans: numbers that run into each other, national phone
formats, spelt-out addresses. Boosted trees judge each by its format and the
words before it, and a threshold per kind, calibrated for precision, selects
those to redact.

No real personal data is needed for training: the trees learn from candidates
in sentences that ``made_up_examples`` composes from a seed.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The possessive quantifiers and the look-behind keep long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose forms of each kind.
LOOSE = {
    "email": re.compile(
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[{] ?(?:at|AT|@) ?[)\]}] ?[A-Za-z0-9-]{1,63}"
        r"(?: ?(?:\.|[(\[{] ?(?:dot|DOT|\.) ?[)\]}]) ?[A-Za-z0-9-]{2,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ ./-]{1,2}[0-9]{4}){2}[ ./-]{1,2}[0-9]{1,7})(?![0-9])"),
    "phone": re.compile(
        r"(?<![0-9])(?:(?:\+|00)[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
}
# Words before a span that speak for or against personal data, in the corpus's languages.
CUES = {
    "email": re.compile(r"e-?mail|contact|write|reach|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|login|adresse|direcci", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"call|phone|tel\b|tel[.:]|mobile|fax|ruf|anruf|tél|llam", re.I),
}
AGAINST = re.compile(r"order|isbn|version|invoice|token|total|page|serial|part no|release|build|figure|section|date", re.I)


class Span(NamedTuple):
    """A found span; ``base`` tells strict finds, whose score is 1, from those that the trees chose."""

    kind: str
    start: int
    end: int
    base: bool
    score: float


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    """The ASCII digits of a text."""
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words cost no more than their length."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            out.append((start, end))
        at = text.find("@", max(at + 1, end))
    return out


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find; a match that fails its check is dropped as a whole."""
    found = [("email", *s) for s in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if len(m[0]) >= 12 and 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return [Span(*f, True, 1.0) for f in found]


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Loose finds of every kind, which may overlap."""
    return [(kind, *m.span()) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = digits_of(span)
    groups = [g for g in re.split("[^0-9]+", span) if g]
    return [
        KINDS.index(kind), len(digits), len(groups), max(map(len, groups), default=0), luhn(digits or "1"),
        all(len(g) < 4 and int(g) < 256 for g in groups), span[:1] == "+" or span[:2] == "00", "(" in span,
        len({c for c in span if not c.isalnum()}), before[-1:].isalnum() or text[end:end + 1].isalnum(),
        before[-1:] in (".", "-", "/", "$", "€", "#") or text[end:end + 2].strip(". ")[:1].isdigit(),
        bool(CUES[kind].search(before)), bool(AGAINST.search(before)), digits[:1] in ("3", "4", "5", "6"),
    ]


def made_up_examples(rows: int, seed: int) -> list[tuple[str, str, int, int, int]]:
    """Candidates in invented sentences: (text, kind, start, end, 1 for personal data).

    All numbers and addresses are random and belong to nobody.
    """
    pick = random.Random(seed)

    def number(n: int) -> str:
        return "".join(pick.choice("0123456789") for _ in range(n))

    def card(valid: bool) -> str:
        body = pick.choice("3456" if valid else "0123456789") + number(14)
        check = next(c for c in "0123456789" if luhn(body + c))
        return body + (check if valid else str((int(check) + pick.randint(1, 9)) % 10))

    def parted(digits: str) -> str:
        by = pick.choice(("", " ", ".", "-", " - ", "/"))
        return by.join(digits[i:i + 4] for i in range(0, 16, 4))

    def ip(top: int) -> str:
        return ".".join(str(pick.randint(0, top)) for _ in range(4))

    def phone() -> str:
        first = pick.choice(("", "+1 ", "+49 ", "001 "))
        return first + pick.choice(("({}) {}-{}", "{}-{}-{}", "{} {} {}", "{}.{}.{}")).format(number(3), number(3), number(4))

    def email() -> str:
        at, dot = pick.choice((("(at)", "."), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", ".")))
        return f"{pick.choice(('kim', 'jo.lee', 'info', 'sam'))}{number(2)}{at}mail{number(1)}{dot}example{dot}com"

    good = ((lambda: parted(card(True)), "card"), (lambda: ip(255), "ip"), (phone, "phone"), (email, "email"))
    bad = (
        (lambda: parted(card(False)), "card"), (lambda: number(14), "card"), (lambda: ip(999), "ip"),
        (lambda: f"{pick.randint(1, 9)}.{pick.randint(0, 20)}.{pick.randint(0, 9)}.{pick.randint(0, 9)}", "ip"),
        (lambda: f"{pick.randint(1900, 2030)}-{number(4)}-{number(3)}", "phone"),
        (lambda: f"{number(3)} {number(3)} {number(3)}", "phone"),
    )
    words = "the of and that was from with about near under thing over".split()
    cues = {"email": "email", "ip": "ip address", "card": "card", "phone": "call"}
    against = "order isbn version invoice token total page serial release".split()
    out = []
    while len(out) < rows:
        real = pick.random() < 0.5
        make, kind = pick.choice(good if real else bad)
        cue = [cues[kind]] if pick.random() < (0.5 if real else 0.1) else []
        if not real and pick.random() < 0.6:
            cue = [pick.choice(against)]
        before = " ".join(pick.choices(words, k=5) + cue) + " "
        after = pick.choice((" ", ". ", ", ", f" {ip(255)} ")) + " ".join(pick.choices(words, k=3))
        # A strict number inside a longer word, such as a hexadecimal key, is none.
        inside = real and kind in ("card", "ip") and pick.random() < 0.2
        text = before + ("ab" if inside else "") + (made := make()) + ("f" if inside else "") + after
        at = len(before) + 2 * inside
        for k, start, end in candidates(text):
            if start < at + len(made) and end > at:
                exact = k == kind and start == at and end == at + len(made)
                out.append((text, k, start, end, int(real and exact and not inside)))
    return out[:rows]


@lru_cache(maxsize=4)
def trained(rows: int = 3000, seed: int = 7, precision: float = 0.98) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees, and per kind the lowest threshold that keeps ``precision`` on examples set aside."""
    def table(n: int, s: int) -> tuple[np.ndarray, np.ndarray]:
        made = made_up_examples(n, s)
        return np.array([features(t, k, a, b) for t, k, a, b, _ in made], float), np.array([m[-1] for m in made])

    trees = BoostedTrees().fit(*table(rows, seed))
    x, y = table(rows, seed + 1)
    p, limits = trees.predict(x), {}
    for i, kind in enumerate(KINDS):
        own = x[:, 0] == i
        order = np.argsort(-p[own], kind="stable")
        right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        limits[kind] = max(0.5, float(p[own][order][good[-1]])) if len(good) else 1.1
    return trees, limits


def find_spans(text: str, trees: BoostedTrees, limits: dict[str, float]) -> list[Span]:
    """All spans of a text by start, then kind: the strict ones, and chosen candidates that overlap none before them."""
    if not re.search(r"[0-9@(\[{]", text):
        return []
    spans = strict_spans(text)
    used = bytearray(len(text))

    def free(start: int, end: int) -> bool:
        return 1 not in used[start:end]

    def take(start: int, end: int) -> None:
        used[start:end] = b"\x01" * (end - start)

    for s in spans:
        take(s.start, s.end)
    loose = [c for c in candidates(text) if free(*c[1:])]
    if loose:
        scores = trees.predict(np.array([features(text, *c) for c in loose], float)).tolist()
        for p, c in sorted(zip(scores, loose, strict=True), key=lambda x: (-x[0], x[1])):
            if p >= limits[c[0]] and free(*c[1:]):
                take(*c[1:])
                spans.append(Span(*c, False, p))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by the kind of its first, as in [EMAIL]."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at:s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join(out) + text[at:]


def personal_spans(text: Column) -> Column:
    """All spans of personal data in each text: an array of (kind, start, end, base, score), offsets in characters.

    A NULL or empty text has none.
    """
    trees, limits = trained()

    def find(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: [s._asdict() for s in find_spans(t, trees, limits)])

    return F.pandas_udf(find, "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>")(text)


def redacted(text: Column) -> Column:
    """Each text with its personal data replaced by the kind in brackets; NULL stays NULL."""
    trees, limits = trained()

    def clean(texts: pd.Series) -> pd.Series:
        return texts.astype(object).map(lambda t: redact(t, find_spans(t, trees, limits)), na_action="ignore")

    return F.pandas_udf(clean, "string")(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))

    def placed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(placed(base).cast("binary"), 256).alias("base_sha256"),
                        placed(F.col("found")).alias("spans"))
