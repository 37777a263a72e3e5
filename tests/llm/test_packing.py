"""Packed sequences: an exact round trip of every token, and a steady mix."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm.packing import LEAST, WHOLE, Shard, pack
from bazaar.llm.tokens import WordIds

LENGTH, END = 64, 2


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


# Odd words, made up to try the tokenizer's rules.
WORDS = ["The", "cat's", "naïve,", "Äh!", "I'LL", "x'", "'s", "a.b", "||", "|", "é", "İstan", "ΣΣ",
         "<|endoftext|>", "<|endoftext|>.", "12ab,", "\x1c", "a b", " ", "\U0001f600!", "ñandú", "STRASSE", "ß", ",",
         "word", "word.", "word;", "日本語", "ﬁn", "Å"]


def test_words_apart_give_the_ids_of_the_text(tokenizer):
    ids, dice = WordIds(tokenizer, "<u2"), random.Random(1)
    for _ in range(300):
        text = "".join(dice.choice(WORDS) + dice.choice([" ", "\n", "\t ", "  "]) for _ in range(9))
        packed = b"".join(map(ids.__getitem__, text.encode().split()))
        assert np.frombuffer(packed, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("words_apart", [True, False])
def test_every_token_lies_in_one_piece(spark, tokenizer, definition, words_apart):
    dice = random.Random(3)
    rows = [(i, " ".join(dice.choices(WORDS, k=dice.choice([0, 1, 5, 40, 900]))),
             dice.choice(["a", "a", "b", None]), 0) for i in range(150)]
    rows += [(900, None, "b", 0), (901, "same id", "a", 0), (901, "same id", "a", 0), (None, "no id", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard long").repartition(3)
    pieces = pack(docs, definition, END, LENGTH, words_apart=words_apart).collect()
    sequences, texts = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault((p.doc_id, p.source), []).append((p.start, ids, p.doc_tokens))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= LENGTH and end.bit_count() == 1
    for doc_id, text, source, _ in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        copies = 2 if doc_id == 901 else 1
        found = sorted(texts[doc_id, source], key=lambda piece: piece[0])
        assert {total for *_, total in found} == {len(expected)}
        assert sorted(i for _, ids, _ in found for i in ids) == sorted(expected * copies)
        if copies == 1:
            assert [i for _, ids, _ in found for i in ids] == expected


def test_sequences_hold_the_sources_in_proportion(spark, definition):
    rows = [(i, "word " * 7, "a" if i % 4 else "b") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").orderBy("source")
    pieces = pack(docs, definition, END, 256, words_apart=True)
    full = pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` = 256").count()
    parts = (pieces.where("source = 'b'").groupBy("sequence_id").agg({"length": "sum"})
             .toDF("sequence_id", "tokens").toPandas().tokens)
    assert full > 200
    assert ((parts > 32) & (parts < 96)).mean() > 0.9


def test_long_documents_leave_room_for_other_sources(spark, definition):
    rows = [(i, "word " * (3000 if i % 4 else 1000), "a" if i % 4 else "b") for i in range(1600)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), definition, END, 256,
                  words_apart=True)
    found = (pieces.groupBy("sequence_id").agg(F.sum("length").alias("all"), F.count("*").alias("pieces"), F.sum(
        F.when(F.col("source") == "b", F.col("length")).otherwise(0)).alias("b")).where("all = 256").toPandas())
    assert len(found) > 15_000
    # A tenth of all tokens are of source b, so 25.6 of each sequence; it waits until it can send 16.
    assert found.b.mean() == pytest.approx(25.6, abs=1)
    assert (found.b <= 64).mean() > 0.9 and (found.b > 0).mean() > 0.7
    assert found.pieces.max() <= 6


def test_a_shard_serves_queues_as_a_plain_round_robin(definition):
    """Against rounds that are walked through one by one."""
    dice = random.Random(4)
    docs = [(dice.choice("ab"), i, dice.choice([1, 3, 8, 9, 40, 200])) for i in range(300)]
    pay = {"a": 48.0, "b": 16.0}
    shard = Shard(0, LENGTH)
    for source in pay:
        shard.join(source, pay[source] / LENGTH, 0)
    for source, doc_id, size in docs:
        shard.add(source, doc_id, np.full(size, doc_id, np.uint16))
    shard.finish()
    found = [i for piece in shard.done for i in np.frombuffer(piece[-1], "<u4").tolist()]

    queues = {s: [[i, n, n] for source, i, n in docs if source == s] for s in pay}
    credit, expected = dict.fromkeys(pay, 0.0), []
    while any(queues.values()):
        for source, queue in queues.items():
            credit[source] += pay[source]
            while queue and credit[source] >= (
                    queue[0][1] if queue[0][2] <= LENGTH * WHOLE else min(queue[0][1], LENGTH * LEAST)):
                sent = min(queue[0][1], int(credit[source]))
                expected += [queue[0][0]] * sent
                credit[source] -= sent
                queue[0][1] -= sent
                if not queue[0][1]:
                    queue.pop(0)
    assert found == expected


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack(docs, definition, END).count() == 0
