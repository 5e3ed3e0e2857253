"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A found value is checked (card and account numbers by their check digits, dates by the calendar)
and then permuted by a keyed Feistel network among all valid values of its format. The same value gets
the same pseudonym in every document, however its digits are grouped, and two values never share one.
Without the key, pseudonyms can't be turned back.

A card or account number is also found between other numbers or words that look like more of its groups.

Dates with the year last are read day first, and month first where that is no date.

Defined cases: a null text stays null. Values that fail their check stay as they are. Repeated rows
get equal results.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_CONF = "roadgaze.pseudonym.key"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``range(size)``; each ``tweak`` has its own."""
    # The square root, rounded up.
    right_size = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, right_size)
        for number in range(ROUNDS):
            mixed = hashlib.blake2b(f"{tweak}|{size}|{number}|{right}".encode(), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(mixed, "big")) % right_size
        value = left * right_size + right
        # The network covers a square that may be larger than the range; stepping on ends inside it.
        if value < size:
            return value


def _permute_characters(text: str, key: bytes, kind: str, valid: Callable[[str], bool]) -> str:
    """Permutes the digits and letters of ``text`` among the valid values of the same pattern."""
    places = [i for i, c in enumerate(text) if c.isalnum()]
    bases = [(10, "0") if text[i].isdigit() else (26, "A" if text[i].isupper() else "a") for i in places]
    size, value = 1, 0
    for i, (base, zero) in zip(places, bases):
        size, value = size * base, value * base + ord(text[i]) - ord(zero)
    pattern = kind + "".join(zero for _, zero in bases)
    while True:
        value = rest = permute(value, size, key, pattern)
        out = list(text)
        for i, (base, zero) in zip(reversed(places), reversed(bases)):
            rest, one = divmod(rest, base)
            out[i] = chr(ord(zero) + one)
        if valid("".join(out)):
            return "".join(out)


def valid_card(number: str) -> bool:
    """The Luhn check: every second digit from the right is doubled, and the digits' sum ends in 0."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def valid_account(number: str) -> bool:
    """The check of international account numbers: read as a number with the head last, it leaves 1 modulo 97."""
    plain = number.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def valid_social(number: str) -> bool:
    area, group, serial = number.split("-")
    return area not in ("000", "666") and area[0] != "9" and group != "00" and serial != "0000"


YEAR_FIRST, DAY_FIRST, MONTH_FIRST = (0, 1, 2), (2, 1, 0), (2, 0, 1)


def _day(match: str) -> tuple[date, tuple[int, int, int], str] | None:
    """The day, the places of its year, month and day, and the separator."""
    sign = re.search(r"\D", match)[0]
    parts = match.split(sign)
    for order in (YEAR_FIRST,) if len(parts[0]) == 4 else (DAY_FIRST, MONTH_FIRST):
        try:
            found = date(*(int(parts[i]) for i in order))
        except ValueError:
            continue
        return (found, order, sign) if FIRST_DAY <= found.toordinal() <= LAST_DAY else None
    return None


def _new_date(text: str, key: bytes) -> str:
    day = _day(text)
    if day is None:
        return text
    new, order, sign = day
    while True:
        new = date.fromordinal(FIRST_DAY + permute(new.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
        # Up to day 12, a date written month first would equal the pseudonym of one written day first.
        if order != MONTH_FIRST or new.day > 12:
            break
    parts = [""] * 3
    for place, part in zip(order, (f"{new.year:04}", f"{new.month:02}", f"{new.day:02}")):
        parts[place] = part
    return sign.join(parts)


def _new_address(text: str, key: bytes) -> str:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _checked(kind: str, valid: Callable[[str], bool]) -> Callable[[str, bytes], str]:
    return lambda text, key: _permute_characters(text, key, kind, valid) if valid(text) else text


def _new_account(text: str, key: bytes) -> str:
    # The country stays.
    return text[:2] + _permute_characters(text[2:], key, text[:2], lambda x: valid_account(text[:2] + x)) if valid_account(text) else text


def _new_phone(text: str, key: bytes) -> str:
    """The country code stays."""
    head = re.match(r"\+\d{1,3}(?=\D)", text)
    head = head[0] if head else text[:2]
    return head + _permute_characters(text[len(head):], key, "phone" + head, lambda _: True) if 8 <= sum(map(str.isdigit, text)) <= 15 else text


class Kind(NamedTuple):
    pattern: str
    replace: Callable[[str, bytes], str]


# Year first or last, with one sign between the parts.
_DATES = r"\d{4}-\d{2}-\d{2}|\d{2}-\d{2}-\d{4}|\d{4}/\d{2}/\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4}"

KINDS = {
    "email": Kind(r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+(?=@[A-Za-z0-9-]+\.[A-Za-z0-9])", _checked("email", lambda _: True)),
    "account": Kind(r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _new_account),
    "phone": Kind(r"\+\d[\d ().-]{6,18}\d(?!\d)", _new_phone),
    "date": Kind(rf"(?:{_DATES})(?!\d)", _new_date),
    "ip_address": Kind(r"\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _new_address),
    "social_security": Kind(r"\d{3}-\d{2}-\d{4}(?![\w-])", _checked("social", valid_social)),
    "card": Kind(r"\d(?:[ -]?\d){12,18}(?![\w])", _checked("card", valid_card)),
}
_ANY = re.compile(r"(?<![\w.])(?:" + "|".join(f"(?P<{name}>{kind.pattern})" for name, kind in KINDS.items()) + ")")
_DIGIT_OR_AT = re.compile("[0-9@]")
#: Kinds written in groups, so that a match may take in what stands before or behind the number.
_GROUPED = ("account", "card")
# Such a number starts with four characters or more; rows of small numbers are not searched for cards.
_FIRST_GROUP = re.compile(r"(?<![^ -])\w{4}")


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str:
    return KINDS[kind].replace(value, key)


def _replace_beginning(kind: str, value: str, key: bytes) -> tuple[str, str]:
    """The longest beginning of ``value`` that passes its check, and its pseudonym; both are empty if none does.

    Shorter beginnings end where a group ends.
    """
    old = value
    while (new := pseudonym(kind, old, key)) == old:
        cut = max(old.rfind(" "), old.rfind("-"))
        if kind not in _GROUPED or cut < 4 or not _FIRST_GROUP.match(value):
            return "", ""
        old = old[:cut]
    return old, new


def pseudonymise(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and the kind and place of each value replaced in the original text."""
    if not _DIGIT_OR_AT.search(text):
        return text, []
    parts, found, done, at = [], [], 0, 0
    while match := _ANY.search(text, at):
        kind, start, at = match.lastgroup, match.start(), match.end()
        old, new = _replace_beginning(kind, match[0], key)
        if old:
            parts += [text[done:start], new]
            done = at = start + len(old)
            found.append({"kind": kind, "start": start, "end": done})
        elif kind in _GROUPED and (later := _FIRST_GROUP.search(text, start + 1, at)):
            at = later.start()
    return "".join([*parts, text[done:]]), found


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct column with the new ``text`` and the values ``replaced``."""

    @F.arrow_udf("struct<text: string, replaced: array<struct<kind: string, start: int, end: int>>>")
    def replace(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            new, found = (None, []) if value is None else pseudonymise(value, key)
            rows.append({"text": new, "replaced": found})
        place = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("text", pa.string()), ("replaced", pa.list_(place))]))

    return replace(text.cast("string"))


def session_key(spark: SparkSession) -> bytes:
    """The key in ``roadgaze.pseudonym.key``. If it is unset, a new one, so that values are linked within one run only."""
    return hashlib.sha256((spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)).encode()).digest()


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and what was replaced where."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", pseudonymised(F.col("text"), session_key(spark)).alias("p")).select("doc_id", "p.text", "p.replaced")
