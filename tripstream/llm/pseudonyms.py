"""Replace personal numbers, dates and secrets by pseudonyms of the same format.

Each value is read as a number within the range of its format and moved to
another one by a keyed permutation (a Feistel network).  With one key, equal
values get equal pseudonyms in all documents, different ones stay different,
and nobody can go back without the key.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a value looks like.  Each pattern begins with a digit, sign or word that few places in a text have.
FORMS = re.compile(
    r"""(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))
    |\b(?P<secret>(?:password|passwd|token|secret|api[_-]?key)\b["']?\s{0,3}[=:]\s{0,3}["']?[A-Za-z0-9+/_-]{6,})
    |\b(?P<access>AKIA[A-Z0-9]{12,}|ghp_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9]{20,})
    |(?<![\d.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\d]|\.\d)
    |(?<![\d-])(?P<date>(?:19|20)\d\d-\d\d-\d\d|\d\d?[./]\d\d?[./](?:19|20)\d\d)(?![\d-])
    |(?<!\d)(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\)\ ?\d{3}-\d{4})(?!\d)
    |(?<!\d)(?P<ssn>\d{3}-\d\d-\d{4})(?![\d-])
    |(?<!\d)(?P<card>\d(?:[ -]?\d){12,18})(?!\d)""", re.VERBOSE)
HINT = re.compile(r"[0-9@]|passw|token|secret|key", re.IGNORECASE)
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below ``size``, by a permutation that ``key`` and ``kind`` fix."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:  # a result outside the range is permuted again
        left, right = divmod(value, right_size)
        for turn in range(8):
            mixed = blake2b(f"{kind} {size} {turn} {left if turn % 2 else right}".encode(), key=key, digest_size=32)
            number = int.from_bytes(mixed.digest())
            if turn % 2:
                right = (right + number) % right_size
            else:
                left = (left + number) % left_size
        value = left * right_size + right
        if value < size:
            return value


def letters(text: str, key: bytes, kind: str) -> str:
    """Permute ASCII digits and letters, each within its class; other characters stay."""
    places = [next((c for c in CLASSES if char in c), "") for char in text]
    value, size = 0, 1
    for char, chars in zip(text, places):
        if chars:
            value = value * len(chars) + chars.index(char)
            size *= len(chars)
    if size == 1:
        return text
    value, out = permuted(value, size, key, f"{kind} {len(text)}"), []
    for char, chars in zip(reversed(text), reversed(places)):
        if chars:
            value, at = divmod(value, len(chars))
            char = chars[at]
        out.append(char)
    return "".join(reversed(out))


def with_digits(text: str, digits: str) -> str:
    """Put other digits in the places of a text's digits."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text)


def luhn_digit(digits: str) -> str:
    """The check digit that goes behind these digits of a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return text
    new = letters(digits[:-1], key, "card")
    return with_digits(text, new + luhn_digit(new))


def address(text: str, key: bytes) -> str:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return text
    number = permuted(int.from_bytes(bytes(parts)), 1 << 32, key, "address")
    return ".".join(map(str, number.to_bytes(4)))


def day(text: str, key: bytes) -> str:
    """Permute a date; where day and month could be either way round, the day comes first."""
    a, b, c = (int(part) for part in re.split(r"[-./]", text))
    try:
        if a > 31:
            known, order = date(a, b, c), "ymd"
        elif b > 12 or "/" in text and a <= 12:
            known, order = date(c, a, b), "mdy"
        else:
            known, order = date(c, b, a), "dmy"
    except ValueError:
        return text
    days = permuted((known - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "date")
    new = FIRST_DAY + timedelta(days)
    sign = re.search(r"[-./]", text)[0]
    return sign.join({"y": f"{new.year}", "m": f"{new.month:02}", "d": f"{new.day:02}"}[part] for part in order)


#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")


def phone(text: str, key: bytes) -> str:
    """Permute the digits behind the country code, however they are grouped."""
    code = COUNTRY.match(text)
    start = code.end() if code else 0
    return text[:start] + letters_of_digits(text[start:], key, "phone")


def letters_of_digits(text: str, key: bytes, kind: str) -> str:
    return with_digits(text, letters(re.sub(r"\D", "", text), key, kind))


def secret(text: str, key: bytes) -> str:
    start = re.match(r".*[=:]\s*[\"']?", text, re.DOTALL).end()
    return text[:start] + letters(text[start:], key, "secret")


WAYS: dict[str, Callable[[str, bytes], str]] = {
    "email": lambda text, key: letters(text, key, "email"),
    "secret": secret,
    "access": lambda text, key: text[:4] + letters(text[4:], key, "access"),
    "address": address,
    "date": day,
    "phone": phone,
    "ssn": lambda text, key: letters_of_digits(text, key, "ssn"),
    "card": card,
}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str:
    return WAYS[kind](value, key)


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not HINT.search(text):
        return text, 0
    count = 0

    def new(found: re.Match) -> str:
        nonlocal count
        value = pseudonym(found.lastgroup, found[0], key)
        count += value != found[0]
        return value

    return FORMS.sub(new, text), count


def with_pseudonyms(docs: DataFrame, key: bytes, text: str = "text", result: str = "private") -> DataFrame:
    """Add a struct column ``result``: the whole ``text`` with pseudonyms, and ``n_replaced``.

    Email names, card numbers with a right check digit, phone numbers, social
    security numbers, IPv4 addresses, dates, and passwords or access keys are
    replaced; a value that breaks its format's rules stays.  A null text stays
    null, with no replacement.  A column named ``result`` is replaced.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")

    @F.pandas_udf("text string, n_replaced long")
    def pseudonymise(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if value is None else replaced(value, key) for value in texts],
                            columns=["text", "n_replaced"])

    return docs.withColumn(result, pseudonymise(F.col(text)))


def in_place(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The documents with pseudonyms in their ``text``; all columns and their order stay."""
    rows = with_pseudonyms(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), key)
    return rows.select(*(F.col("private.text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))
