"""Pseudonyms: permutations, formats, checks, and what is left alone.

All personal data here is made up for the tests.
"""

from hashlib import blake2b

import pytest

from bazaar.llm.pii import Permutation, Pseudonyms, account_digits, luhn_digit, pseudonymise, replaced
from bazaar.llm.queries import pseudonymised_documents


@pytest.mark.parametrize("count", [1, 2, 10, 997, 5000])
def test_permutation(count):
    permutation = Permutation(b"key")
    images = [permutation.forward(i, count, "x") for i in range(count)]
    assert sorted(images) == list(range(count))
    assert [permutation.back(i, count, "x") for i in images] == list(range(count))


VALUES = {
    "card": ["4111111111111111", "4111-1111-1111-1111", "5500 0000 0000 0004"],
    "phone": ["+1 (017) 555-7713", "+49 30 123456", "(212) 555-0187", "212-555-0187"],
    "address": ["10.0.0.255", "233.254.104.120"],
    "date": ["1984-02-29", "31/12/1999", "12/31/1999", "01.02.2003", "7/4/1976", "3.7.1985", "12/4/1976", "2001-2-3"],
    "social": ["123-45-6789"],
    "account": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "CH93 0076 2011 6238 5295 7"],
    "mail": ["ann.34@mail7.example.com"],
}


@pytest.mark.parametrize("kind, value", [(k, v) for k, values in VALUES.items() for v in values])
def test_values_keep_their_format(kind, value):
    pseudonyms = Pseudonyms(b"key")
    text = f"see {value}, or {value}."
    found = pseudonyms.find(text)
    assert [kind, kind] == [hit[0] for hit in found]
    result = replaced(text, found)
    assert value not in result
    new = result.removeprefix("see ").split(", or ")[0]
    assert result == f"see {new}, or {new}."
    assert pseudonyms.find(new)[0][0] == kind
    if kind == "card":
        digits = "".join(filter(str.isdigit, new))
        assert luhn_digit(digits[:-1]) == digits[-1] and len(new) == len(value)
    if kind == "account":
        plain = new.replace(" ", "")
        assert account_digits(plain[:2], plain[4:]) == plain[2:4]
    assert Pseudonyms(b"other").find(text)[0][3] != found[0][3]


@pytest.mark.parametrize("behind", ["12/27", "123", "12 27", "EUR", "100 EUR", "USD 5 PAID", "Euro"])
@pytest.mark.parametrize("kind, value", [
    ("card", "4111 1111 1111 1111"), ("card", "4111-1111-1111-1111"), ("card", "378282246310005"),
    ("account", "DE89 3704 0044 0532 0130 00"), ("account", "DE89370400440532013000"),
    ("account", "CH93 0076 2011 6238 5295 7")])
def test_numbers_and_capitals_may_follow(kind, value, behind):
    pseudonyms = Pseudonyms(b"key")
    found = pseudonyms.find(f"{value} {behind}")
    assert found == pseudonyms.find(value)
    assert [(kind, 0, len(value))] == [hit[:3] for hit in found]


def test_formats_of_one_card_stay_linked():
    one, two = (Pseudonyms(b"k").find(t)[0][3] for t in ("4111111111111111", "4111 1111 1111 1111"))
    assert one == two.replace(" ", "")


@pytest.mark.parametrize("text", [
    "", "no data at all", "4111111111111112", "300.1.1.1", "1.2.3.4.5", "2023-02-30", "99/99/2000", "version 12.5",
    'token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"', "a@b", "@home", "000-12-3456", "DE00370400440532013000",
    "1234567", "x" * 100_000, "1 2 3 4 5 6 7 8 9 10 11"])
def test_other_text_is_left_alone(text):
    assert Pseudonyms(b"key").find(text) == []


def test_documents(spark):
    rows = [(1, "call +1 (017) 555-7713 now", 5, "x"), (2, None, None, None), (3, "é +1 (017) 555-7713", 1, ""),
            (3, "clean", 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int, rest string")
    result = pseudonymise(docs, b"key")
    assert result.select("record.*").columns == docs.columns
    found = [(r.record.text, [h.start for h in r.found]) for r in result.collect()]
    phone = found[0][0][5:-4]
    assert found == [(f"call {phone} now", [5]), (None, []), (f"é {phone}", [2]), ("clean", [])]
    assert pseudonymise(docs.limit(0), b"key").count() == 0


@pytest.mark.parametrize("length", [63, 64, 65, 100, 257, 20_000])
def test_long_mail_names_leave_nothing_in_clear_text(length):
    name = ("john.smith" * (length // 10 + 1))[:length - 1] + "x"
    text = f"mail {name}@example.com now"
    (kind, start, size, new), = Pseudonyms(b"key").find(text)
    assert (kind, start, size) == ("mail", 5, length) and len(new) == length
    assert "john" not in new and [c == "." for c in new] == [c == "." for c in name]
    others = {Pseudonyms(b"key").find(text.replace("x@", f"{c}@"))[0][3] for c in "xyz"}
    assert len(others) == 3


def test_values_are_permuted_by_a_keyed_feistel_network():
    """The permutation against its definition, step by step."""
    key, count, kind = b"key", 1000, "card"
    secret = blake2b(key, digest_size=32).digest()

    def mask(turn, half):
        return int.from_bytes(blake2b(f"{kind} {turn} 5 {half}".encode(), key=secret, digest_size=1).digest()) % 32

    def once(number):
        halves = list(divmod(number, 32))
        for turn in range(8):
            halves[1 - turn % 2] ^= mask(turn, halves[turn % 2])
        return halves[0] * 32 + halves[1]

    for number in range(0, count, 37):
        expected = once(number)
        while expected >= count:
            expected = once(expected)
        assert Permutation(key).forward(number, count, kind) == expected


def test_runs_without_a_key_link_values_and_cannot_be_undone(spark, tmp_path):
    mail = "ann.example.long@mail.example.com"
    spark.createDataFrame([(1, mail), (2, f"to {mail}")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))

    def run():
        rows = {r.doc_id: r.text for r in pseudonymised_documents(spark, str(tmp_path)).collect()}
        assert rows[2] == f"to {rows[1]}" and rows[1] != mail
        return rows[1]

    assert run() != run()
    spark.conf.set("spark.bazaar.pseudonymKey", "a key made up for the test")
    try:
        assert run() == run()
    finally:
        spark.conf.unset("spark.bazaar.pseudonymKey")
