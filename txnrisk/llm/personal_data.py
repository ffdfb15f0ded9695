"""Personal data in text: e-mail and IP addresses, card and phone numbers, also disguised ones.

Plain identifiers are found in the text as it is. Disguised ones ("jane (at) example (dot) com",
digits spelled as words, letters from another alphabet that look Latin) are found in a
normalised copy of the text. Rewriting remembers where each piece came from, so every find is
reported as a span of the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.rows import map_batches
from txnrisk.llm.shingles import small_batches

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A find: half-open range of code points, and the kind's place in ``KINDS``."""

    start: int
    kind: int
    end: int


# The look-behinds spare a search from every place inside a long run; they exclude no match.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Undisguised identifiers, sorted by start and kind. Matches of one kind don't overlap."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(Span(start, 0, last := match.end()))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(Span(match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGITS.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span(match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            found.append(Span(match.start(), 3, match.end()))
    return sorted(found)


# Letters of other alphabets that look like the Latin letter below them.
_LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХавеікморсухјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
    "ABEKMHOPCTXabeikmopcyxjsdABEZHIKMNOPTYXoav", strict=True))
_LOOKALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}  # full-width forms
_SAME_LENGTH = str.maketrans(_LOOKALIKES)

# Digits as words, in English, German, French and Spanish.
_DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
    "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8",
    "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
_WORD = "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True))
_REWRITES = re.compile(
    # "(at)", "[at]", and " at " before a name that " dot " or "(dot)" follows
    r"(?P<at>(?<=[\w.%+-])[ ]?[(\[{<][ ]?(?:at|@|arroba)[ ]?[)\]}>][ ]?(?=\w)"
    r"|(?<=[\w.%+-])[ ]at[ ](?=[\w-]{1,63}[ ]?[(\[{<]?[ ]?dot\b))"
    r"|(?P<dot>(?<=[\w-])[ ]?[(\[{<][ ]?(?:dot|punkt|point|punto|\.)[ ]?[)\]}>][ ]?(?=\w)|(?<=[\w-])[ ]dot[ ](?=\w))"
    # a run of digits in which at least one is a word, such as "five 5 five", or one word after a digit
    rf"|(?P<digits>(?<!\w)(?:plus[ ])?(?:{_WORD})(?:[ -](?:{_WORD}|dot|[0-9]+))+(?!\w)|(?<=[0-9][ -])(?:{_WORD})(?!\w))"
    r"|(?P<hidden>[­​-‍⁠﻿])", re.IGNORECASE)
_BRACKETED = re.compile(r"[(\[{<] ?(?:at|@|arroba|dot|punkt|point|punto|\.) ?[)\]}>]")
_FOREIGN = re.compile(r"[­​-‍⁠﻿！-～Ͱ-ԯ]")
# A digit word beside a digit or another digit word, in lower-case text; word ends are left to _REWRITES.
_SPELLED = re.compile(rf"(?:{_WORD})[ -](?:[0-9]|{_WORD})|[0-9][ -](?:{_WORD})")


def may_hide_data(text: str) -> bool:
    """A quick look that passes every text in which normalising could bring out an identifier."""
    if not text.isascii() and _FOREIGN.search(text):
        return True
    lower = text.lower()
    return " dot " in lower or _BRACKETED.search(lower) is not None or _SPELLED.search(lower) is not None


def _rewritten(match: re.Match) -> str:
    if match.lastgroup == "digits":
        words = re.split("[ -]", match[0].lower())
        return "".join({"plus": "+", "dot": "."}.get(word) or _DIGIT_WORDS.get(word, word) for word in words)
    return {"at": "@", "dot": ".", "hidden": ""}[match.lastgroup]


def normalise(text: str) -> tuple[str, list[tuple[int, int, bool]]]:
    """The text without disguises, and its pieces: start there, start in ``text``, rewritten or copied."""
    same = text.translate(_SAME_LENGTH)
    parts, pieces, done, length = [], [], 0, 0
    for match in _REWRITES.finditer(same):
        for part, start, changed in ((same[done:match.start()], done, False), (_rewritten(match), match.start(), True)):
            pieces.append((length, start, changed))
            parts.append(part)
            length += len(part)
        done = match.end()
    parts.append(same[done:])
    pieces += [(length, done, False), (length + len(same) - done, len(same), False)]
    return "".join(parts), pieces


def _adds_nothing(text: str, found: Span, plain: Span) -> bool:
    """Whether a plain identifier holds all of a find, or all but a digit word beside it, as in "+1 555 123 4567 one more time"."""
    if plain.end <= found.start or found.end <= plain.start:
        return False
    beside = text[found.start:plain.start] + text[plain.end:found.end]
    return beside.strip(" -").lower() in _DIGIT_WORDS if beside else plain.kind == found.kind


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show whole only after normalising, as spans of ``text``. They may overlap plain ones."""
    if not may_hide_data(text):
        return []
    clean, pieces = normalise(text)
    if clean == text:
        return []
    starts = [piece[0] for piece in pieces]
    found = []
    for start, kind, end in plain_spans(clean):
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        # a rewritten piece is taken whole, since its characters have no places of their own
        begin = pieces[first][1] + (0 if pieces[first][2] else start - pieces[first][0])
        after = pieces[last + 1][1] if pieces[last][2] else pieces[last][1] + end - pieces[last][0]
        span = Span(begin, kind, after)
        if text[begin:after] != clean[start:end] and not any(_adds_nothing(text, span, p) for p in plain):
            found.append(span)
    return found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        columns: list[list] = [[] for _ in range(len(KINDS) + 3)]
        for value in batch.column("text"):
            text = value.as_py() or ""
            plain = plain_spans(text)
            hidden = disguised_spans(text, plain)
            counts = [sum(span.kind == kind for span in plain) for kind in range(len(KINDS))]
            base = _written(plain)
            row = (*counts, sha256(base.encode()).hexdigest(),
                   _written(sorted(plain + hidden)) if hidden else base, len(hidden))
            for column, cell in zip(columns, row, strict=True):
                column.append(cell)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns[:4], [pa.int64()] * 4),
             *map(pa.array, columns[4:6], [pa.string()] * 2), pa.array(columns[6], pa.int64())],
            names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_disguised"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the whole ``text`` of every row of ``docs``; needs ``doc_id`` and ``text``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count plain identifiers and
    ``n_disguised`` the others. ``spans`` lists all as ``kind:start:end``, by start;
    ``base_sha256`` is the SHA-256 of the same list of the plain ones. A null text counts as
    empty: no finds, an empty list. Every row, repeated or not, gives one result row.
    """
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_batches(
        docs.select("doc_id", "text"), _scan, f"doc_id long, {counts}, base_sha256 string, spans string, n_disguised long")


def mask(text: str) -> str:
    """The text with every identifier replaced by its kind in brackets, such as ``[email]``."""
    plain = plain_spans(text)
    out, done = [], 0
    for start, kind, end in sorted(plain + disguised_spans(text, plain)):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = [None if (text := value.as_py()) is None else mask(text) for value in batch.column("text")]
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and rows, and identifiers in ``text`` masked. Nulls stay null."""
    return map_batches(docs, _masked, docs.schema)
