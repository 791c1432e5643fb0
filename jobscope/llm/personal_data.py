"""Personal data in texts: e-mail, IP, card and phone numbers, disguised ones too.

Plain identifiers are found by fixed rules.  For disguised ones a text runs
through transducers that normalise look-alike characters, spelled digits and
"at"/"dot" words.  Each keeps, for every character that it writes, where it
came from, so that an identifier found in the normalised text maps back to a
span of the source.  Every step is linear in the length of the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.llm.arrow import map_column
from jobscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    start: int
    kind: int
    end: int


_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits starts, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks left and right of every ``@``: linear, whatever the text holds."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int("0246813579"[int(d)]) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by start and then kind."""
    found = [Span(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and _passes_luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


#: Letters of other scripts that look like Latin ones, and their Latin forms.
LOOK_ALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅοαινρτυΟΑΒΕΖΗΙΚΜΝΡΤΥΧ", "aeopcyxijshdqwABEKMHOPCTYXIJSoaivptuOABEZHIKMNPTYX", strict=True))
#: English names of the digits.
SPELLED_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}


class _Folds(dict):
    """For ``str.translate``: one normalised character for each character."""

    def __missing__(self, code: int) -> int:
        c = chr(code)
        folded = c
        if code > 127:
            if c.isdecimal():
                folded = str(unicodedata.decimal(c))
            elif c in LOOK_ALIKES:
                folded = LOOK_ALIKES[c]
            elif c.isspace():
                folded = " "
            elif unicodedata.category(c) == "Pd":
                folded = "-"
            elif len(plain := unicodedata.normalize("NFKC", c)) == 1 and plain.isascii():
                folded = plain
        self[code] = ord(folded)
        return self[code]


_folds = _Folds()

_DIGIT = "(?:zero|oh|one|two|three|four|five|six|seven|eight|nine)"
# At least four spelled digits in a row, perhaps after a spelled plus sign.
_SPELLED = re.compile(rf"(?<![A-Za-z0-9])(?:plus[ -]+)?{_DIGIT}(?:[ ,-]{{1,2}}(?:{_DIGIT}|[0-9]+)(?![A-Za-z])){{3,}}", re.I)
_DIGIT_OR_PLUS = re.compile(rf"plus[ -]+|{_DIGIT}|[0-9]+", re.I)
_NAME = r"[A-Za-z0-9_%+-]"
_DOT = r"(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )"
_AT = r"(?: ?[\[({] ?(?:at|@) ?[\])}] ?| at |@)"
_DOT_IN_NUMBER = re.compile(rf"(?<=[0-9]){_DOT}(?=[0-9])", re.I)
# The name before the sign is read leftwards later, so that this stays linear.
_AT_DOT = re.compile(rf"(?<={_NAME}){_AT}(?=[A-Za-z0-9-]{{1,63}}(?:{_DOT}|\.)[A-Za-z0-9])", re.I)
_DOTS = re.compile(rf"({_DOT}|\.)[A-Za-z0-9-]{{1,63}}", re.I)
_DOMAIN_LABEL = re.compile(r"[A-Za-z0-9-]{1,63}")
_DOT_LEFT = re.compile(rf"{_NAME}{{1,64}}{_DOT}\Z", re.I)

Rewrite = tuple[int, int, str]


def _spelled_numbers(text: str) -> Iterator[Rewrite]:
    for run in _SPELLED.finditer(text):
        parts = list(_DIGIT_OR_PLUS.finditer(text, run.start(), run.end()))
        for part, following in zip(parts, [*parts[1:], None]):
            word = part[0].lower()
            written = "+" if word.startswith("plus") else SPELLED_DIGITS.get(word, word)
            yield part.start(), following.start() if following else run.end(), written


def _disguised_addresses(text: str) -> Iterator[Rewrite]:
    """Rewrites "name at host dot com"; plain words such as "look at a.b" stay.

    Either the sign is in brackets, or the domain spells a dot as well.
    """
    done = 0
    for sign in _AT_DOT.finditer(text):
        if sign.start() < done:
            continue
        rewrites: list[Rewrite] = []
        at = _DOMAIN_LABEL.match(text, sign.end()).end()
        spelled = False
        while dot := _DOTS.match(text, at):
            spelled |= dot[1] != "."
            rewrites.append((at, dot.end(1), "."))
            at = dot.end()
        if sign[0] == "@" and not spelled or sign[0].lower() == " at " and not spelled:
            continue
        start, left = sign.start(), []
        while start > done and (m := _DOT_LEFT.search(text[max(done, start - 80) : start])) is None and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start > done and m is not None:
            offset = max(done, start - 80)
            gap = re.search(rf"{_DOT}\Z", text[offset:start], re.I)
            left = [(offset + gap.start(), start, ".")]
        yield from left
        yield sign.start(), sign.end(), "@"
        yield from rewrites
        done = at


def _disguised_number_dots(text: str) -> Iterator[Rewrite]:
    """Rewrites "10[.]0 dot 0(dot)5"."""
    for dot in _DOT_IN_NUMBER.finditer(text):
        yield dot.start(), dot.end(), "."


def _apply(text: str, origin: Sequence[int] | range, rewrites: Iterator[Rewrite]) -> tuple[str, Sequence[int] | range]:
    """The text after the rewrites, and each character's place in the source.

    ``origin`` has one more entry than the text: where the source ends.
    """
    parts: list[str] = []
    places: list[int] = []
    done = 0
    for start, end, written in rewrites:
        parts += [text[done:start], written]
        places += origin[done:start]
        places += [origin[start]] * len(written)
        done = end
    if not parts:
        return text, origin
    return "".join([*parts, text[done:]]), [*places, *origin[done:]]


def _ends(text: str, origin: Sequence[int] | range, end: int, source: str) -> int:
    """Where in the source the character before ``end`` ends."""
    stop = origin[end] if end < len(text) else len(source)
    while stop > origin[end - 1] + 1 and not source[stop - 1].isalnum():
        stop -= 1
    return stop


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only after normalisation, as spans of ``text``."""
    folded = text if text.isascii() else text.translate(_folds)
    normal, origin = _apply(folded, range(len(text) + 1), _spelled_numbers(folded))
    normal, origin = _apply(normal, origin, _disguised_addresses(normal))
    normal, origin = _apply(normal, origin, _disguised_number_dots(normal))
    if normal == text:
        return []
    return [Span(origin[s.start], s.kind, _ends(normal, origin, s.end, text)) for s in plain_spans(normal)]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones and disguised ones that reach beyond them.

    A plain span may be only a fragment of a disguised identifier; then both
    are listed.
    """
    plain = plain_spans(text)
    added = []
    reached, at = [0] * len(KINDS), 0
    for span in disguised_spans(text):
        while at < len(plain) and plain[at].start <= span.start:
            reached[plain[at].kind] = max(reached[plain[at].kind], plain[at].end)
            at += 1
        if span.end > reached[span.kind]:
            added.append(span)
    return plain, sorted({*plain, *added})


def _listed(spans: Sequence[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def personal_data_spans(df: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``plain_spans`` and ``spans`` of each whole text.

    Both list ``kind:start:end`` by start and then kind, joined by commas, in
    code points with the end exclusive.  A null or empty text has none.
    """

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [find_spans(t.as_py() or "") for t in texts]
            return [pa.array([_listed(spans[i]) for spans in found], pa.string()) for i in (0, 1)]

        return compute

    fields = [T.StructField("plain_spans", T.StringType()), T.StructField("spans", T.StringType())]
    return map_column(df, text, keep, fields, start)


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with every identifier in ``text`` replaced by its kind, as ``<email>``.

    Overlapping spans become one mask of the first kind.  All columns stay,
    in their order; a null text stays null.
    """

    def masked(value: str | None) -> str | None:
        if not value:
            return value
        parts, done = [], 0
        for span in find_spans(value)[1]:
            if span.start >= done:
                parts += [value[done : span.start], f"<{KINDS[span.kind]}>"]
            done = max(done, span.end)
        return "".join([*parts, value[done:]])

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array([masked(t.as_py()) for t in texts], pa.string())]

    others = [c for c in df.columns if c != text]
    return map_column(df, text, others, [T.StructField(text, T.StringType())], start).select(*df.columns)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data lies in every document.

    ``n_email`` to ``n_phone`` and ``base_sha256`` describe the identifiers
    written plainly; ``spans`` also lists the disguised ones, which
    ``n_disguised`` counts.
    """
    spans = personal_data_spans(read_table(spark, folder, "documents"))

    def count(column: str, kind: str):
        return F.regexp_count(column, F.lit(kind + ":")).cast("long")

    total = {c: F.regexp_count(c, F.lit("[a-z]:")).cast("long") for c in ("plain_spans", "spans")}
    return spans.select(
        "doc_id",
        *(count("plain_spans", kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2("plain_spans", 256).alias("base_sha256"),
        "spans",
        (total["spans"] - total["plain_spans"]).alias("n_disguised"),
    )
