"""Words and hashes of Arrow columns against plain Python."""

import pyarrow as pa

from bazaar.llm.text import WordHasher, blocks, lowered, word_spans

TEXTS = ["The  Cat\tsat", None, "", "\n", "ÉA é b", "x", "the end ", "A"]


def words(text):
    return (text or "").encode().lower().split()


def test_spans_are_the_words_of_each_text():
    data, offsets = lowered(pa.array(TEXTS))
    starts, ends, first = word_spans(data, offsets)
    found = [data[a:b] for a, b in zip(starts, ends)]
    assert [found[a:b] for a, b in zip(first[:-1], first[1:])] == [words(t) for t in TEXTS]


def test_equal_words_have_equal_hashes():
    data, offsets = lowered(pa.array(TEXTS))
    starts, ends, _ = word_spans(data, offsets)
    hashes = WordHasher()(data, starts, ends).tolist()
    by_word = {}
    for a, b, value in zip(starts, ends, hashes):
        assert by_word.setdefault(data[a:b], value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_blocks_keep_every_row_once():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(TEXTS).slice(1), "n": list(range(7))})
    rows = []
    for part, data, offsets in blocks(iter([batch]), "text", max_bytes=4):
        rows += [(n, data[a:b]) for n, a, b in
                 zip(part.column("n").to_pylist(), offsets[:-1], offsets[1:])]
    assert rows == [(n, (t or "").encode().lower()) for n, t in enumerate(TEXTS[1:])]
