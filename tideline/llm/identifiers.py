"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Identifiers are searched twice: in the text as it stands, and in a normalised
copy in which transducers have undone common disguises: letters and digits of
other scripts that look like Latin ones, numbers spelled as words, and at and
dot written out. The copy keeps the source offsets of each character, so a
find in it maps back to the characters a reader sees.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices

KINDS = ("email", "ip", "card", "phone")

#: Letters of other alphabets and the Latin letters they look like.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονɑɡ",
    "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXovag")
#: The digits 0 to 9 as words.
DIGIT_WORDS = {
    "en": "zero one two three four five six seven eight nine",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf",
}
_DIGITS = {word: str(i) for words in DIGIT_WORDS.values() for i, word in enumerate(words.split())}
_ANY_DIGIT = "|".join(sorted(_DIGITS, key=len, reverse=True))

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: What a text must hold for the transducers to change it.
FOREIGN = re.compile(r"[­ɑɡͰ-ԯ٠-٩۰-۹०-९​-‏⁠﻿！-～]")
SPELLED = re.compile(rf"\b(?:plus[ -]+)?(?:{_ANY_DIGIT})(?:[ ,.-]+(?:{_ANY_DIGIT}))" r"{6,}\b", re.I)
BRACKETED = re.compile(r"[\[({<] ?(?:at|@) ?[\])}>]")
#: Endings of domains: common generic ones and those of countries.
ENDINGS = "|".join("""
    com org net edu gov mil int info biz name pro mobi app dev xyz online site website web shop store tech cloud blog club
    live news world email page top vip work agency digital media studio design art group systems network academy space
    link wiki software tools center zone care health law money finance games fun life today global team company
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg
    ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh
    gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr
    kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf
    ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl
    sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk uy us uz va vc ve vg vi vn vu
    wf ws ye yt za zm zw""".split())
#: Prose has "at", an article or the like, "dot" and a word that may be an ending too: "look at the dot in the middle".
PROSE = (r"(?:the|an?|this|that|each|every|any|some|no|one|another|either|which|what|whose|my|your|his|her|its|our|their) dot "
         r"(?:a[mst]|b[ey]|do|i[nst]|m[ey]|no|so|to|name|live|work|top|page|today|online|space|center|link|group|design|art)\b"
         r"(?! dot )")
AT = re.compile(r" ?[\[({<] ?(?:at|@) ?[\])}>] ?"
                rf"| at (?!{PROSE})(?=[\w-]+(?:(?: dot [\w-]+)* dot (?:{ENDINGS})\b| ?[\[({{<] ?(?:dot|\.) ?[\])}}>]))", re.I)
DOT = re.compile(r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot ", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the identifiers written plainly, by kind, then start."""
    found = []
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            floor = domain.end()
        at = text.find("@", max(floor, at + 1))
    first = DIGIT.search(text)
    if not first:
        return found
    first = first.start()
    found += [("ip", *m.span()) for m in IP.finditer(text, first)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text, first):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text, max(0, first - 1))
              if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Normalised:
    """A text under rewriting that remembers where each character came from."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts = range(len(text))
        self.ends = range(1, len(text) + 1)

    def rewrite(self, pattern: re.Pattern, replacement) -> None:
        """Replace each match; all characters put in stand for the whole match."""
        parts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = replacement(m[0])
            parts += [self.text[done:m.start()], new]
            starts += [*self.starts[done:m.start()], *[self.starts[m.start()]] * len(new)]
            ends += [*self.ends[done:m.start()], *[self.ends[m.end() - 1]] * len(new)]
            done = m.end()
        if parts:
            self.text = "".join(parts) + self.text[done:]
            self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]


def _latin(char: str) -> str:
    """The ASCII character that a look-alike stands for; nothing for an invisible one."""
    if "！" <= char <= "～":
        return chr(ord(char) - 0xFEE0)
    if unicodedata.category(char) == "Cf":
        return ""
    if unicodedata.category(char) == "Nd":
        return str(unicodedata.digit(char))
    return char.translate(LOOKALIKES)


def _numerals(words: str) -> str:
    return "".join("+" if w == "plus" else _DIGITS[w] for w in re.findall(r"\w+", words.lower()))


def disguised_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of identifiers found once disguises are undone, in source characters."""
    lower = text.lower()
    out = Normalised(text)
    if FOREIGN.search(text):
        out.rewrite(FOREIGN, _latin)
    words = lower.replace("-", " ").replace(",", " ").replace(".", " ").split()
    if sum(map(_DIGITS.__contains__, words)) >= 7:
        out.rewrite(SPELLED, _numerals)
    if "dot" in lower or BRACKETED.search(lower):
        out.rewrite(AT, lambda _: "@")
        if "@" in out.text:
            out.rewrite(DOT, lambda _: ".")
    if out.text is text:
        return []
    return [(kind, out.starts[start], out.ends[end - 1]) for kind, start, end in plain_identifiers(out.text)]


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in a text: plain ones, and disguised ones that don't overlap a plain one of their kind."""
    found = plain_identifiers(text)
    more = []
    for kind, start, end in disguised_identifiers(text):
        # Plain ones are sorted and lie apart, so only the last that starts before this one's end can overlap it.
        before = bisect_left(found, (KINDS.index(kind), end), key=lambda x: (KINDS.index(x[0]), x[1]))
        if not before or found[before - 1][0] != kind or found[before - 1][2] <= start:
            more.append((kind, start, end))
    return sorted(found + more, key=lambda x: (KINDS.index(x[0]), x[1])) if more else found


def _digest(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def identifier_report(docs: DataFrame) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of their places, and all spans as text.

    Offsets count characters, the end is exclusive. A null text counts as
    empty; repeated rows are kept; columns other than doc_id and text are not read.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")}
            for text in batch.column(1):
                text = text.as_py() or ""
                plain = plain_identifiers(text)
                for kind in KINDS:
                    rows[f"n_{kind}"].append(sum(k == kind for k, _, _ in plain))
                rows["base_sha256"].append(hashlib.sha256(_digest(plain).encode()).hexdigest())
                rows["spans"].append(_digest(identifiers(text)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        report, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def _masked(text: str | None) -> str | None:
    out, done = [], 0
    for kind, start, end in sorted(identifiers(text), key=lambda x: x[1]) if text else []:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each identifier in ``text`` replaced by its kind in angle brackets.

    Overlapping finds become one mask, named after the first. Null texts stay
    null, empty ones empty, and repeated rows are kept. A column named n_chars
    is brought up to date; all others stay as they are.
    """
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, bounds in slices(batch.column(at)):  # few texts at a time, so that they don't pile up
                part = batch.slice(row, len(bounds) - 1)
                texts = pa.array([_masked(text.as_py()) for text in part.column(at)], part.column(at).type)
                yield pa.RecordBatch.from_arrays([*part.columns[:at], texts, *part.columns[at + 1:]], schema=batch.schema)

    out = docs.mapInArrow(mask, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
