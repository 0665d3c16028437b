"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value is validated (check digit, calendar, ranges), numbered within its format, and moved to
another number by a keyed Feistel permutation.  The pseudonym is again a valid value of the same
format, and equal values get equal pseudonyms in all documents, so links survive without the value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import prepare_tasks


ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# Characters that are permuted among themselves.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
_ALPHABET_OF = {c: a for a in ALPHABETS for c in a}
# Letters outside these alphabets are permuted within their stretch of so many code points.
STRETCH = 256


@cache
def _alphabet_of(character: str) -> str | None:
    """The characters that may replace this one; None if it stays."""
    if character in _ALPHABET_OF or not character.isalnum():
        return _ALPHABET_OF.get(character)
    first = ord(character) // STRETCH * STRETCH
    return "".join(c for c in map(chr, range(first, first + STRETCH)) if c.isalnum() and c not in _ALPHABET_OF)

# Stretches that may hold a number, found quickly; the kinds are then told apart within them.
_STRETCH = re.compile(r"[+(]?\d[\d ().+/-]{5,}\d")
_KINDS = re.compile(r"""
    (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<iso_date>(?<![\d-])\d{4}-\d\d-\d\d(?![\d-]))
  | (?P<dotted_date>(?<![\d.])\d{1,2}\.\d{1,2}\.\d{4}(?!\.?\d))
  | (?P<slashed_date>(?<![\d/])\d{1,2}/\d{1,2}/\d{4}(?![\d/]))
  | (?P<card>(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))
  | (?P<tax_id>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<phone>(?<!\w)\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)
      |(?<![\w.])(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]))
""", re.VERBOSE)
_EMAIL = re.compile(r"(?<![^\s@<>()\[\]\",;:|=])[^\s@<>()\[\]\",;:|=]++@(?:[^\W_]|-)+(?:\.(?:[^\W_]|-)+)+")


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, or its inverse: a Feistel network with cycle walking."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8

    def scrambled(side: int, turn: int) -> int:
        data = f"{tweak}:{size}:{turn}:".encode() + side.to_bytes(width, "big")
        blocks = b"".join(hashlib.blake2b(data + bytes([i]), key=key).digest() for i in range(width // 64 + 1))
        return int.from_bytes(blocks, "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ scrambled(left, turn), left
            else:
                left, right = right, left ^ scrambled(right, turn)
        value = left << half | right
        if value < size:
            return value


def _permuted_characters(text: str, key: bytes, tweak: str, back: bool) -> str:
    """Every letter and digit replaced within its alphabet, all of them as one number."""
    places = [(i, alphabet) for i, c in enumerate(text) if (alphabet := _alphabet_of(c))]
    number, size = 0, 1
    for i, alphabet in places:
        number, size = number * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
    number, out = permute(number, size, key, tweak, back), list(text)
    for i, alphabet in reversed(places):
        number, digit = divmod(number, len(alphabet))
        out[i] = alphabet[digit]
    return "".join(out)


def passes_luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdecimal()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _day(text: str, kind: str) -> int | None:
    parts = [int(x) for x in re.split(r"\D", text)]
    year, month, day = {"iso_date": parts, "dotted_date": parts[::-1], "slashed_date": [parts[2], *parts[:2]]}[kind]
    try:
        at = date(year, month, day).toordinal()
    except ValueError:
        return None
    return at if FIRST_DAY <= at <= LAST_DAY else None


def _walk(text: str, valid: Callable[[str], bool], key: bytes, tweak: str, back: bool) -> str:
    """Permute until the result is valid too; this keeps a permutation of the valid values."""
    while True:
        text = _permuted_characters(text, key, tweak, back)
        if valid(text):
            return text


def pseudonym(value: str, kind: str, key: bytes, back: bool = False) -> str | None:
    """The value's pseudonym, or the value of a pseudonym if ``back``; null if the value is invalid."""
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255 or value != ".".join(map(str, octets)):
            return None
        number = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, kind, back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind.endswith("date"):
        at = _day(value, kind)
        if at is None:
            return None
        new = date.fromordinal(FIRST_DAY + permute(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back))
        return {"iso_date": f"{new:%Y-%m-%d}", "dotted_date": f"{new:%d.%m.%Y}", "slashed_date": f"{new:%m/%d/%Y}"}[kind]
    if kind == "card":
        return _walk(value, passes_luhn, key, kind, back) if passes_luhn(value) else None
    if kind == "tax_id":
        valid = lambda x: x[:3] not in ("000", "666") and x[4:6] != "00" and x[7:] != "0000"
        return _walk(value, valid, key, kind, back) if valid(value) else None
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", value)[0]
        return country + _permuted_characters(value[len(country):], key, kind, back)
    name, _, domain = value.partition("@")
    return f"{_permuted_characters(name, key, 'email', back)}@{domain}"


def personal_values(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of candidates in order; they do not overlap."""
    found = [(m.start(), m.end(), "email") for m in _EMAIL.finditer(text)] if "@" in text else []
    emails = list(found)
    for stretch in _STRETCH.finditer(text):
        for m in _KINDS.finditer(text, stretch.start(), min(len(text), stretch.end() + 2)):
            if not any(a < m.end() and m.start() < b for a, b, _ in emails):
                found.append((m.start(), m.end(), m.lastgroup))
    return sorted(found)


def pseudonymised(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with every valid personal value replaced, and the kinds of those values in order."""
    parts, kinds, done = [], [], 0
    for start, end, kind in personal_values(text):
        new = pseudonym(text[start:end], kind, key)
        if new is not None:
            parts += [text[done:start], new]
            kinds.append(kind)
            done = end
    return "".join([*parts, text[done:]]) if parts else text, kinds


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in the text replaced, and ``replaced``, their kinds in order.

    ``key`` has 1 to 64 bytes; whoever holds it can restore the values with :func:`pseudonym`.  A
    null text stays null with nothing replaced.
    """
    prepare_tasks(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            done = [(None, []) if t is None else pseudonymised(t, key) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                              pa.array([k for _, k in done], pa.list_(pa.string()))], ["text", "replaced"])

    replaced = F.arrow_udf(run, "text string, replaced array<string>", F.ArrowUDFType.SCALAR_ITER)
    kept = [c for c in docs.columns if c != "replaced"]
    return docs.withColumn("_new", replaced(F.col(text_col))).select(
        *[F.col("_new.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in kept], "_new.replaced")
