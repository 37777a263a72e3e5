"""Replacing personal data by pseudonyms of the same format.

Numbers are found by their format and kept only if they hold up: card numbers by their
check digit, bank accounts by their remainder and their country's length, network addresses by
their range, dates by the calendar. Numbers and words in capitals may follow a card or account
number: if the whole run doesn't hold up, its beginnings are tried, group by group. What varies in a value is a number below the count of all such values. A
keyed Feistel network permutes these numbers, so that equal values get equal pseudonyms
in all documents, different ones different pseudonyms, and the key's owner can go back. Check
digits are computed anew. Country codes, mail domains and separators stay.

Defined cases: a null text stays null; a text without personal data is unchanged; numbers
inside longer words, such as hexadecimal digests, are no personal data.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROUNDS = 8
FOUND = "array<struct<kind: string, start: int, length: int, pseudonym: string>>"
# Where personal data can begin or lie: a digit with its sign or bracket, an account's country, an at sign.
SPOT = re.compile(r"[+(]?[0-9]|@")
FORMATS = re.compile(r"""(?x) (?<![\w.])(?:
    (?P<date> (?:19|20)[0-9]{2}(?P<a>[-/.])[0-9]{1,2}(?P=a)[0-9]{1,2}
            | [0-9]{1,2}(?P<b>[-/.])[0-9]{1,2}(?P=b)(?:19|20)[0-9]{2} )
  | (?P<address> [0-9]{1,3}(?:\.[0-9]{1,3}){3} )
  | (?P<phone> \+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}
             | \([0-9]{3}\)[ ]?[0-9]{3}[-.][0-9]{4} | [0-9]{3}(?P<c>[-.])[0-9]{3}(?P=c)[0-9]{4} )
  | (?P<social> [0-9]{3}-[0-9]{2}-[0-9]{4} )
  | (?P<card> [0-9](?:[ -]?[0-9]){12,18} )
  )(?!\w|[.-][0-9])""")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]){11,30}(?!\w)")
# Characters of a bank account number in each country, spaces left out.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}
MAIL_NAME = re.compile(r"[\w.%+-]*\Z")
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Letters and digits of a mail name that are permuted as one number; longer names take several.
MAIL_PIECE = 64
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
BASE_36 = "0123456789abcdefghijklmnopqrstuvwxyz"


class Permutation:
    """Keyed permutations of the numbers below any bound."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()

    def _mask(self, kind: str, turn: int, half: int, bits: int) -> int:
        size = (bits + 7) // 8
        text = f"{kind} {turn} {bits} {half}".encode()
        return int.from_bytes(blake2b(text, key=self.key, digest_size=size).digest()) & ((1 << bits) - 1)

    def _walk(self, number: int, count: int, kind: str, turns: Callable[[range], Iterator[int] | range]) -> int:
        """Permute an even number of bits until the result is below the bound again."""
        bits = max(1, ((count - 1).bit_length() + 1) // 2)
        while True:
            left, right = number >> bits, number & ((1 << bits) - 1)
            for turn in turns(range(ROUNDS)):
                if turn % 2:
                    left ^= self._mask(kind, turn, right, bits)
                else:
                    right ^= self._mask(kind, turn, left, bits)
            number = left << bits | right
            if number < count:
                return number

    def forward(self, number: int, count: int, kind: str) -> int:
        return self._walk(number, count, kind, lambda turns: turns)

    def back(self, number: int, count: int, kind: str) -> int:
        return self._walk(number, count, kind, reversed)


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits of a card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def account_digits(country: str, rest: str) -> str:
    """The two check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02}"


def beginnings(value: str) -> list[str]:
    """The value, and what is left of it without its last groups, longest first."""
    return [value, *(value[:gap.start()] for gap in reversed(list(re.finditer("[ -]", value))))]


def refilled(pattern: str, digits: str) -> str:
    """The pattern with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if "0" <= c <= "9" else c for c in pattern)


def mail_name(text: str, first: int, end: int) -> str:
    """The whole name before an at sign at ``end``, not reaching back beyond ``first``."""
    reach = 64
    while True:
        before = text[max(first, end - reach):end]
        name = MAIL_NAME.search(before)[0]
        if len(name) < len(before) or end - reach <= first:
            return name
        reach *= 4


class Pseudonyms:
    """Validates values of each kind and gives their pseudonyms; None if a value doesn't hold up."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key).forward

    def _digits(self, digits: str, kind: str) -> str:
        return str(self.permute(int(digits), 10 ** len(digits), kind)).zfill(len(digits))

    def date(self, value: str) -> str | None:
        separator = re.search("[-/.]", value)[0]
        parts = value.split(separator)
        year_first = len(parts[0]) == 4
        # Days and months have no leading zero if one of them has a single digit.
        width = min(map(len, parts))
        year, middle, day = map(int, parts if year_first else parts[::-1])
        # Outside of year-first dates the month comes second, or first if the second can't be one.
        swapped = not year_first and middle > 12
        month, day = (day, middle) if swapped else (middle, day)
        try:
            number = dt.date(year, month, day).toordinal() - FIRST_DAY
        except ValueError:
            return None
        new = dt.date.fromordinal(FIRST_DAY + self.permute(number, LAST_DAY - FIRST_DAY + 1, "date"))
        year, month, day = f"{new.year}", f"{new.month:0{width}}", f"{new.day:0{width}}"
        if year_first:
            return separator.join((year, month, day))
        return separator.join((month, day, year) if swapped else (day, month, year))

    def address(self, value: str) -> str | None:
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permute(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))

    def phone(self, value: str) -> str | None:
        code = re.match(r"\+[0-9]{1,3}(?![0-9])|\+[0-9]{2}|", value)[0]
        digits = re.sub(r"\D", "", value[len(code):])
        if not 7 <= len(digits) <= 15:
            return None
        return code + refilled(value[len(code):], self._digits(digits, "phone"))

    def social(self, value: str) -> str | None:
        digits, valid = value.replace("-", ""), re.compile(r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")
        if not valid.fullmatch(digits):
            return None
        digits = self._digits(digits, "social")
        while not valid.fullmatch(digits):
            digits = self._digits(digits, "social")
        return refilled(value, digits)

    def card(self, value: str) -> str | None:
        digits = re.sub(r"\D", "", value)
        if len(digits) < 13 or luhn_digit(digits[:-1]) != digits[-1] or not int(digits):
            return None
        new = self._digits(digits[:-1], "card")
        return refilled(value, new + luhn_digit(new))

    def account(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        country, rest = plain[:2], plain[4:]
        digits = re.sub(r"\D", "", rest)
        if not 15 <= len(plain) == ACCOUNT_LENGTHS.get(country, len(plain)) or not digits or account_digits(country, rest) != plain[2:4]:
            return None
        rest = refilled(rest, self._digits(digits, "account"))
        new = iter(country + account_digits(country, rest) + rest)
        return "".join(c if c == " " else next(new) for c in value)

    def mail(self, name: str) -> str | None:
        letters = [c for c in name.lower() if c in BASE_36]
        if not letters:
            return None
        new = []
        for at in range(0, len(letters), MAIL_PIECE):
            piece = letters[at:at + MAIL_PIECE]
            number, digits = self.permute(int("".join(piece), 36), 36 ** len(piece), "mail"), []
            for _ in piece:
                number, digit = divmod(number, 36)
                digits.append(BASE_36[digit])
            new += reversed(digits)
        rest = iter(new)
        return "".join(next(rest) if c in BASE_36 else c for c in name.lower())

    def find(self, text: str) -> list[tuple[str, int, int, str]]:
        """Kind, start, length and pseudonym of all personal data in a text, in order."""
        found, end = [], 0
        for spot in SPOT.finditer(text):
            at = spot.start()
            if at < end:
                continue
            if text[at] == "@":
                if not MAIL_DOMAIN.match(text, at):
                    continue
                kind, value = "mail", mail_name(text, end, at)
                at -= len(value)
            elif match := FORMATS.match(text, at):
                kind, value = match.lastgroup, match[0]
            elif at >= 2 and (match := ACCOUNT.match(text, at - 2)):
                kind, value, at = "account", match[0], at - 2
            else:
                continue
            for value in beginnings(value) if kind in ("card", "account") else [value]:
                new = getattr(self, kind)(value)
                if new is not None:
                    end = at + len(value)
                    found.append((kind, at, len(value), new))
                    break
        return found


def replaced(text: str, found: list[tuple[str, int, int, str]]) -> str:
    """The text with its personal data replaced."""
    parts, end = [], 0
    for _, start, length, new in found:
        parts += text[end:start], new
        end = start + length
    return "".join(parts) + text[end:]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Each row of ``docs`` as ``record``, its ``text`` replaced, and what was ``found`` where in the old one."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"), "text")
    kinds = StructType.fromDDL(f"found {FOUND}")["found"].dataType.elementType.names
    arrow_type = pa.list_(pa.struct(list(zip(kinds, (pa.string(), pa.int32(), pa.int32(), pa.string())))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [pseudonyms.find(text) if text else [] for text in texts]
            texts = [replaced(text, hits) if hits else text for text, hits in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(texts, pa.string()),
                 pa.array([[dict(zip(kinds, hit)) for hit in hits] for hits in found], arrow_type)],
                ["rest", "text", "found"])

    schema = StructType([*rows.schema.fields, *StructType.fromDDL(f"found {FOUND}").fields])
    columns = [F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in docs.columns]
    return rows.mapInArrow(run, schema).select(F.struct(*columns).alias("record"), "found")
