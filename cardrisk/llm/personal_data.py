"""Finding personal data, also where it is disguised, with exact source offsets.

A text is searched twice. Plain identifiers are found in the text as it is. Then a
chain of transducers rewrites the text: look-alike letters and digits become ASCII,
spelled digits become figures, and "(at)" or "dot" become signs. Each transducer
keeps, for every character it writes, the span of source characters behind it, so
that an identifier found in the rewritten text maps back to the characters that
disguised it.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards carry."""
    twice = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_card(match: str) -> bool:
    digits = _digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


_NAME_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+, found outwards from each @.

    Searching from the left would go through a long run of letters once for each letter.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_NAME_CHARACTERS))
        host = _HOST.match(text, at) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield start, host.end()
        at = text.find("@", free)


# Kind: pattern, the character that any match holds ("" for a digit), and the check that a match must pass.
# A number is only entered at its first digit and never given back, so long ones are read once.
PATTERNS: dict[str, tuple[re.Pattern[str], str, Callable[[str], bool]]] = {
    "ip": (
        re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
        "",
        lambda m: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.split(".")),
    ),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])++"), "", _is_card),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), "+", lambda m: 9 <= len(_digits(m)) <= 15),
}
_DIGIT = re.compile("[0-9]")


def identifiers(text: str) -> list[Span]:
    """(kind, start, end) of plain identifiers, by kind and then start; `end` is exclusive."""
    found = [("email", *span) for span in _emails(text)]
    has_digit = _DIGIT.search(text) is not None
    for kind, (pattern, sign, valid) in PATTERNS.items():
        if sign in text and (sign or has_digit):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m.group())]
    return found


# Cyrillic and Greek letters that look like the ASCII letters below them.
LOOKALIKES = str.maketrans(
    "авеіјкмнорсԁѕтухАВЕІЈКМНОРСЅТУХαενορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeijkmhopcdstyxABEIJKMHOPCSTYXaevoptuxABEZHIKMNOPTYX",
)
NUMERALS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_NUMERAL = "|".join(NUMERALS)
# Three or more spelled digits in a row; a single one is ordinary prose.
_SPELLED = re.compile(rf"\b(?:{_NUMERAL})(?:[\x20-]+(?:{_NUMERAL})){{2,}}\b", re.IGNORECASE)
# Spaces before a bracket are entered at the first one only, so a long run is read once.
_AT = r"(?<!\x20)\x20*+[\[({<]\x20*(?:at|@)\x20*[\])}>]\x20*"
_DOT = r"(?<!\x20)\x20*+[\[({<]\x20*(?:dot|\.)\x20*[\])}>]\x20*"
_BRACKETED_AT = re.compile(_AT, re.IGNORECASE)
_BRACKETED_DOT = re.compile(_DOT, re.IGNORECASE)
_ANY_DOT = rf"(?:\.|\x20+dot\x20+|{_DOT})"
_EACH_DOT = re.compile(_ANY_DOT, re.IGNORECASE)
_HIDDEN_DOT = re.compile(r"\x20dot\x20|[\[({<]\x20*(?:dot|\.)\x20*[\])}>]", re.IGNORECASE)
_NUMBER_ADDRESS = re.compile(rf"(?<![0-9])[0-9]++(?:{_ANY_DOT}[0-9]++){{3}}", re.IGNORECASE)
# "name at host dot domain", each sign plain, spoken or in brackets. A name has at most 64 characters, so 32 parts.
_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9_%+-])[A-Za-z0-9_%+-]++(?:{_ANY_DOT}[A-Za-z0-9_%+-]++){{0,31}}"
    rf"(@|\x20+at\x20+|{_AT})[A-Za-z0-9-]++(?:{_ANY_DOT}[A-Za-z0-9-]++)*{_ANY_DOT}[A-Za-z][A-Za-z0-9-]*+",
    re.IGNORECASE,
)
_NOT_LATIN = re.compile(r"[^\x00-\xFF]")
_BRACKETED = re.compile(r"[\[({<]\x20*(?:at|dot|@|\.)\x20*[\])}>]", re.IGNORECASE)


class Tape:
    """A rewritten text with the source span behind each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.start = list(range(len(text)))
        self.end = list(range(1, len(text) + 1))

    def replace(self, edits: Iterator[tuple[int, int, str]]) -> None:
        """Put new text in place of [start, end); each new character stands for the whole span."""
        text, start, end, last = [], [], [], 0
        for a, b, new in edits:
            text += [self.text[last:a], new]
            start += self.start[last:a] + [self.start[a]] * len(new)
            end += self.end[last:a] + [self.end[b - 1]] * len(new)
            last = b
        if last:
            self.text = "".join([*text, self.text[last:]])
            self.start, self.end = start + self.start[last:], end + self.end[last:]


def _plain(character: str) -> str:
    """The ASCII form of a look-alike, full-width or other decimal character; others stay."""
    if (digit := unicodedata.decimal(character, None)) is not None:
        return str(digit)
    folded = unicodedata.normalize("NFKC", character).translate(LOOKALIKES)
    return folded if len(folded) == 1 and folded.isascii() else character


def _lookalikes(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _NOT_LATIN.finditer(text):
        if (new := _plain(m.group())) != m.group():
            yield m.start(), m.end(), new


def _spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _SPELLED.finditer(text):
        yield m.start(), m.end(), "".join(NUMERALS[w.lower()] for w in re.findall("[A-Za-z]+", m.group()))


def _signs(text: str) -> Iterator[tuple[int, int, str]]:
    edits = [(*m.span(), "@") for m in _BRACKETED_AT.finditer(text)] + [(*m.span(), ".") for m in _BRACKETED_DOT.finditer(text)]
    return iter(sorted(edits))


def _dots(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    return [(*m.span(), ".") for m in _EACH_DOT.finditer(text, start, end) if m.group() != "."]


def _number_addresses(text: str) -> Iterator[tuple[int, int, str]]:
    if _HIDDEN_DOT.search(text):
        for m in _NUMBER_ADDRESS.finditer(text):
            yield from _dots(text, *m.span())


def _addresses(text: str) -> Iterator[tuple[int, int, str]]:
    """Signs that complete an address. Without a disguised dot, "at" is prose, as in "look at example.com"."""
    if _HIDDEN_DOT.search(text):
        for m in _ADDRESS.finditer(text):
            before, after = _dots(text, m.start(), m.start(1)), _dots(text, m.end(1), m.end())
            if before or after:
                yield from (*before, (*m.span(1), "@"), *after)


def _may_be_disguised(text: str) -> bool:
    """A quick test that is false only where no transducer would change the text."""
    words = set(text.lower().replace("-", " ").split())
    return "dot" in words or not words.isdisjoint(NUMERALS) or bool(_NOT_LATIN.search(text) or _BRACKETED.search(text))


def disguised(text: str) -> list[Span]:
    """(kind, start, end) in source characters of the identifiers that appear only after rewriting."""
    if not _may_be_disguised(text):
        return []
    tape = Tape(text)
    for transducer in (_lookalikes, _spelled_digits, _number_addresses, _addresses, _signs):
        tape.replace(transducer(tape.text))
    if tape.text == text:
        return []
    return [(kind, tape.start[a], tape.end[b - 1]) for kind, a, b in identifiers(tape.text)]


def all_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain identifiers of a text, and those together with the disguised ones that none of their kind covers whole."""
    plain = identifiers(text or "")
    places = {kind: [s[1:] for s in plain if s[0] == kind] for kind in KINDS}

    def covered(span: Span) -> bool:
        """Plain spans of a kind don't overlap, so only the last one that starts before can cover another."""
        kind, start, end = span
        k = bisect_right(places[kind], start, key=lambda s: s[0])
        return k > 0 and end <= places[kind][k - 1][1]

    more = [s for s in disguised(text or "") if not covered(s)]
    return plain, sorted(plain + more, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_RESULT = pa.struct([*[(f"n_{k}", pa.int64()) for k in KINDS], ("base_sha256", pa.string()), ("spans", pa.string()), ("n_disguised", pa.int64())])


_RESULT_DDL = ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string, n_disguised bigint"


def _scan(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        plain, spans = all_spans(text.as_py())
        kinds = [kind for kind, _, _ in plain]
        rows.append(
            {f"n_{k}": kinds.count(k) for k in KINDS}
            | {"base_sha256": hashlib.sha256(_joined(plain).encode()).hexdigest(), "spans": _joined(spans), "n_disguised": len(spans) - len(plain)}
        )
    return pa.array(rows, type=_RESULT)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the personal data in its whole text.

    `n_email`, `n_ip`, `n_card` and `n_phone` count plain identifiers, and
    `base_sha256` is the digest of their spans. `spans` lists all spans, disguised
    ones included, as kind:start:end in code points, by kind and start; `n_disguised`
    counts those that only appear after rewriting. A null text counts as empty. Rows
    are handled one by one, so repeated rows and ids give repeated results.
    """
    found = F.arrow_udf(_scan, _RESULT_DDL).asNondeterministic()(F.col(text_col).cast("string"))
    return docs.select(id_col, found.alias("_found")).select(id_col, "_found.*")


def mask_personal_data(text: str | None, mask: str = "[{kind}]") -> str | None:
    """The text with every identifier, plain or disguised, replaced by a mask that names its kind.

    Identifiers that overlap share the mask of the one that starts first, the longest of these.
    """
    if text is None:
        return None
    out, last = [], 0
    for kind, start, end in sorted(all_spans(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], mask.format(kind=kind)]
        last = max(last, end)
    return "".join([*out, text[last:]])
