"""Scoring texts with a class-based bigram language model.

Every word belongs to a class; a text's probability is the product, over its tokens, of
the class's probability after the class before it and the word's probability within its
class. Tokens are words with A-Z lower-cased, then one end token per text.

All words of the training texts are counted, by 64-bit hashes. The most frequent words,
and the groups of all other words with the same ending, are the units that exchange
clustering assigns to classes: each in turn moves to the class that makes the
units' bigrams likeliest, until few move. From there every counted word goes its own way:
over a few rounds, all words move to the class that is likeliest between the classes of
their neighbours. A word never seen has the class that its ending began with. Within a class every word counts once more
than it was seen, and one place is kept for words never seen.

The counts and classes of frequent words are sent to every task, one word at most for each
slot of a table of fixed size. Other words of a text meet theirs in a join.

Defined cases: a null or empty text is its end token alone; without training texts
every token is unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.scratch import Scratch, prompt_cleanup
from bazaar.llm.text import WordHasher, blocks, mixed, word_spans
from bazaar.session import ensure_checkpoint_dir

END = 0x5EED
SLOTS = 1 << 20
# Units: the end token, the most frequent words, and the endings of all other words.
FREQUENT = 767
ENDINGS = 256
UNITS = 1 + FREQUENT + ENDINGS
# Tokens whose counts a task adds up before it passes them on.
COUNTED = 1 << 22
# Bigrams of a class seen before its successors' own frequencies lose weight.
PRIOR = 20.0
# A word's neighbours are counted as n << BITS | context: the class before it, the class
# behind it plus the number of classes, or, with the word's own class for n, twice that number.
BITS = 8
CONTEXTS = "word long, contexts array<long>"


def token_hashes(data: bytes, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each token, end tokens included, and the number of tokens before each text."""
    starts, ends, first = word_spans(data, offsets)
    letters = np.frombuffer(data, np.uint8).astype(np.uint64)
    last = letters[ends - 1] << np.uint64(8)
    last[ends - starts > 1] |= letters[ends[ends - starts > 1] - 2]
    endings = (mixed(last) % np.uint64(ENDINGS)).astype(np.int64)
    words = hasher(data, starts, ends).view(np.int64)
    return (np.insert(words, first[1:], END), np.insert(endings, first[1:], 0),
            first + np.arange(len(first)))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` of every token in the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def summed() -> pa.RecordBatch:
            words, endings = (np.concatenate(column) for column in zip(*held))
            words, first, counts = np.unique(words, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(words), pa.array(endings[first]), pa.array(counts)], ["word", "ending", "n"])

        for _, data, offsets in blocks(batches, "text"):
            words, endings, _ = token_hashes(data, offsets, hasher)
            held.append((words, endings))
            size += len(words)
            if size > COUNTED:
                yield summed()
                held, size = [], 0
        if held:
            yield summed()

    return (texts.select("text").mapInArrow(run, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Assign units to classes so that their bigrams are likeliest; unit 0 keeps class 0 for itself."""
    units = len(bigrams)
    order = np.argsort(-(bigrams.sum(axis=0) + bigrams.sum(axis=1)), kind="stable")
    order = order[order != 0]
    of = np.zeros(units, np.int64)
    of[order] = 1 + np.arange(units - 1) % (classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ bigrams @ member

    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for unit in order:
            own = bigrams[unit, unit]
            after, before = bigrams[unit] @ member, bigrams[:, unit] @ member
            old = of[unit]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            diagonal = table.diagonal()
            gain = ((weight(table + after) - weight(table)).sum(axis=1)
                    + (weight(table + before[:, None]) - weight(table)).sum(axis=0)
                    + weight(diagonal + after + before + own) - weight(diagonal + after)
                    - weight(diagonal + before) + weight(diagonal))
            for margin, added in ((table.sum(axis=1) + before, after.sum() + own),
                                  (table.sum(axis=0) + after, before.sum() + own)):
                gain -= weight(margin + added) - weight(margin)
            gain[0] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-9 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            if new != old:
                moved += 1
                of[unit] = new
                member[unit, old], member[unit, new] = 0, 1
        if moved * 100 <= units:
            break
    return of


@dataclass
class Frequent:
    """The most frequent word of each slot, with its count and class."""

    word: np.ndarray
    count: np.ndarray
    of: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each word, and whether the word is the one in it."""
        slot = words & (len(self.word) - 1)
        return slot, (self.word[slot] == words) & (self.count[slot] > 0)


def frequent_words(counts: DataFrame, slots: int) -> Frequent:
    """The table of ``slots`` places that goes to every task."""
    tops = (counts.groupBy(F.col("word").bitwiseAND(slots - 1).alias("slot"))
            .agg(F.max(F.struct("n", "word", "class")).alias("top")).select("slot", "top.*").toArrow())
    slot = tops["slot"].to_numpy()
    found = Frequent(np.zeros(slots, np.int64), np.zeros(slots, np.int64), np.zeros(slots, np.int16))
    found.word[slot], found.count[slot], found.of[slot] = (tops[c].to_numpy() for c in ("word", "n", "class"))
    return found


def lists(rows: np.ndarray, values: np.ndarray, count: int) -> pa.ListArray:
    """One list for each row number below ``count``, from values in the order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)),
                                    pa.array(values))


def rare_neighbours(texts: DataFrame, frequent: Frequent, classes: int) -> DataFrame:
    """``word``, ``side`` and ``other`` of each token beside a word that no slot holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for _, data, offsets in blocks(batches, "text"):
            words, _, _ = token_hashes(data, offsets, hasher)
            rare = np.flatnonzero(~frequent.find(words)[1])
            behind, ahead = rare[rare + 1 < len(words)], rare[rare > 0]
            ahead = ahead[words[ahead - 1] != END]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words[behind + 1], words[ahead - 1])),
                 pa.array(np.repeat([0, classes], [len(behind), len(ahead)])),
                 pa.array(np.append(words[behind], words[ahead]))], ["word", "side", "other"])

    return texts.select("text").mapInArrow(run, "word long, side long, other long")


def count_neighbours(texts: DataFrame, counts: DataFrame, rare: DataFrame, frequent: Frequent,
                     classes: int) -> DataFrame:
    """For every word, its class and how often each class stands before and behind it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def summed() -> pa.RecordBatch:
            tokens, before, behind = (np.concatenate(column) for column in zip(*held))
            words, row = np.unique(tokens, return_inverse=True)
            row <<= BITS
            pairs = np.append((row + before)[before >= 0],
                              (row + classes + behind)[(behind >= 0) & (tokens != END)])
            pairs, n = np.unique(pairs, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(words[pairs >> BITS]), pa.array(n << BITS | pairs & ((1 << BITS) - 1))], ["word", "context"])

        for _, data, offsets in blocks(batches, "text"):
            words, _, _ = token_hashes(data, offsets, hasher)
            slot, sent = frequent.find(words)
            of = np.where(sent, frequent.of[slot], np.int16(-1))
            # A block begins after an end token and ends with one.
            held.append((words, np.append(np.int16(0), of[:-1]), np.append(of[1:], np.int16(0))))
            size += len(words)
            if size > COUNTED // 4:
                yield summed()
                held, size = [], 0
        if held:
            yield summed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = np.empty(0, np.int64), np.empty((0, 2 * classes + 1), np.int64)

        def packed(words: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
            row, context = np.nonzero(table)
            return pa.RecordBatch.from_arrays(
                [pa.array(words), lists(row, table[row, context] << BITS | context, len(words))],
                ["word", "contexts"])

        for batch in batches:
            words, row = np.unique(batch.column("word").to_numpy(), return_inverse=True)
            table = count_table(row, batch.column("context").to_numpy(), len(words), classes)
            if len(last) and len(words) and words[0] == last[0]:
                table[0] += held[0]
            else:
                words, table = np.append(last, words), np.concatenate((held, table))
            yield packed(words[:-1], table[:-1])
            last, held = words[-1:], table[-1:]
        yield packed(last, held)

    # One row a context, so that the shuffle carries plain numbers.
    others = (rare.join(counts.select(F.col("word").alias("other"), "class"), "other")
              .select("word", (F.col("side") + F.col("class") + (1 << BITS)).alias("context")))
    own = counts.select("word", F.shiftleft("class", BITS).bitwiseOR(2 * classes).alias("context"))
    return (texts.select("text").mapInArrow(count, "word long, context long").union(others).union(own)
            .repartition("word").sortWithinPartitions("word").mapInArrow(merge, CONTEXTS))


def count_table(row: np.ndarray, contexts: np.ndarray, rows: int, classes: int) -> np.ndarray:
    """A row of counts by context for each word, from packed contexts and the rows they belong to."""
    width = 2 * classes + 1
    cells = row * width + (contexts & ((1 << BITS) - 1))
    return np.bincount(cells, contexts >> BITS, rows * width).astype(np.int64).reshape(-1, width)


def unpacked(batch: pa.RecordBatch, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The different words of a batch in order, and a row of counts by context for each."""
    words, row = np.unique(batch.column("word").to_numpy(), return_inverse=True)
    contexts = batch.column("contexts")
    row = np.repeat(row, contexts.value_lengths().to_numpy())
    return words, count_table(row, contexts.flatten().to_numpy(), len(words), classes)


def transitions(neighbours: DataFrame, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each class's probability after each other one, and of the classes' sizes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((classes + 1, classes), np.int64)
        for batch in batches:
            _, table = unpacked(batch, classes)
            np.add.at(totals.T, table[:, -1], np.column_stack((table[:, :classes], np.ones(len(table), np.int64))))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["pair", "n"])

    found = neighbours.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros((classes + 1) * classes)
    totals[found["pair"].to_numpy()] = found["n"].to_numpy()
    table, types = np.split(totals.reshape(classes + 1, classes), [classes])
    size = table.sum(axis=0) + types[0] + 1
    follows = (table + PRIOR * size / size.sum()) / (table.sum(axis=1, keepdims=True) + PRIOR)
    return np.log10(follows), np.log10(size)


def moved(neighbours: DataFrame, follows: np.ndarray, size: np.ndarray) -> DataFrame:
    """``word``, ``class`` and ``n``, each word in the class that is likeliest between its neighbours."""
    classes = len(size)
    weights = np.concatenate((follows - size, follows.T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, table = unpacked(batch, classes)
            likelihood = table[:, :-1] @ weights
            likelihood[:, 0] = -np.inf
            of = np.where(words == END, 0, likelihood.argmax(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words), pa.array(of), pa.array(table[:, :classes].sum(axis=1))], ["word", "class", "n"])

    return neighbours.mapInArrow(run, "word long, class long, n long")


@dataclass
class ClassModel:
    """Counts and classes of the training tokens."""

    # word, class and n of every token seen.
    counts: DataFrame
    tokens: int
    types: int
    frequent: Frequent
    # For each pair of classes: log10 of the transition, less that of the second one's size.
    steps: np.ndarray
    ending_class: np.ndarray


def _units(slot_word: np.ndarray, slot_unit: np.ndarray, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The unit of each token."""
    slot = words & (len(slot_word) - 1)
    frequent = (slot_word[slot] == words) & (slot_unit[slot] > 0)
    units = np.where(frequent, slot_unit[slot], 1 + FREQUENT + endings)
    units[words == END] = 0
    return units


def count_bigrams(texts: DataFrame, slot_word: np.ndarray, slot_unit: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one; a text begins after an end token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, totals = WordHasher(), np.zeros(UNITS * UNITS, np.int64)
        for _, data, offsets in blocks(batches, "text"):
            words, endings, _ = token_hashes(data, offsets, hasher)
            units = _units(slot_word, slot_unit, words, endings)
            pairs = np.append(0, units[:-1]) * UNITS + units
            totals += np.bincount(pairs, minlength=len(totals))
        pairs = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals[pairs])], ["pair", "n"])

    bigrams = np.zeros(UNITS * UNITS)
    found = (texts.select("text").mapInArrow(run, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    bigrams[found["pair"].to_numpy()] = found["n"].to_numpy()
    return bigrams.reshape(UNITS, UNITS)


def train(texts: DataFrame, classes: int = 48, slots: int = SLOTS, rounds: int = 2) -> ClassModel:
    """Count all words of ``text`` and find their classes; the driver gets tables of fixed size only.

    ``slots``, a power of two, bounds the frequent words whose counts go to every task. In each
    of the ``rounds`` every word may change its class.
    """
    with prompt_cleanup(texts.sparkSession):
        return _train(texts, classes, slots, rounds)


def _train(texts: DataFrame, classes: int, slots: int, rounds: int) -> ClassModel:
    """Each pass stores its tables and deletes those of the pass before it."""
    scratch = Scratch(texts.sparkSession, "class-model")
    counts = scratch.store(count_words(texts), "words")
    total = counts.agg(F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    frequent = frequent_words(counts.withColumn("class", F.lit(0)), slots)
    slot_word, slot_unit = frequent.word, np.zeros(slots, np.int16)
    top = np.lexsort((slot_word, -frequent.count))
    top = top[(slot_word[top] != END) & (frequent.count[top] > 0)][:FREQUENT]
    slot_unit[top] = 1 + np.arange(len(top))
    unit_class = exchange(count_bigrams(texts, slot_word, slot_unit), classes)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, endings = (batch.column(c).to_numpy() for c in ("word", "ending"))
            of = unit_class[_units(slot_word, slot_unit, words, endings)]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(of), batch.column("n")],
                                             ["word", "class", "n"])

    rare = scratch.store(rare_neighbours(texts, frequent, classes), "rare")
    counts = scratch.store(counts.mapInArrow(start, "word long, class long, n long"), f"counts-{rounds}")
    scratch.drop("words")
    for left in range(rounds, -1, -1):
        frequent = frequent_words(counts, slots)
        neighbours = scratch.store(count_neighbours(texts, counts, rare, frequent, classes), f"neighbours-{left}")
        follows, size = transitions(neighbours, classes)
        if left:
            counts = scratch.store(moved(neighbours, follows, size), f"counts-{left - 1}")
            scratch.drop(f"counts-{left}")
        scratch.drop(f"neighbours-{left}")
    scratch.drop("rare")
    return ClassModel(counts, total.tokens, total.types, frequent, follows - size, unit_class[1 + FREQUENT:])


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` of every text.

    Both scores are log10 probabilities of the whole text; the base takes each word
    alone, by its frequency.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    frequent, steps, ending_class = model.frequent, model.steps, model.ending_class

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, row = WordHasher(), TaskContext.get().partitionId() << 33
        for part, data, offsets in blocks(batches, "text"):
            words, endings, first = token_hashes(data, offsets, hasher)
            slot, sent = frequent.find(words)
            classes = np.where(sent, frequent.of[slot], ending_class[endings]).astype(np.uint8)
            classes[words == END] = 0
            seen = np.where(sent, np.log10(frequent.count[slot] + 1), 0)
            heads, rare = first[:-1], np.flatnonzero(~sent)
            others = pa.array(np.searchsorted(rare, first).astype(np.int32))
            places = rare - np.repeat(heads, np.diff(first))[rare]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(part))), part.column("doc_id"), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(sent, heads, dtype=np.int64)),
                 pa.array(np.add.reduceat(seen, heads)),
                 pa.array([classes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                 pa.ListArray.from_arrays(others, pa.array(places)),
                 pa.ListArray.from_arrays(others, pa.array(words[rare]))],
                ["row", "doc_id", "n_tokens", "known", "seen", "classes", "places", "others"])
            row += len(part)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            if not len(sizes):
                continue
            heads = np.cumsum(sizes) - sizes
            classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint8).copy()
            found = batch.column("found")
            values = found.flatten().to_numpy()
            classes[np.repeat(heads, found.value_lengths().to_numpy()) + (values >> BITS)] = values & ((1 << BITS) - 1)
            sums = np.add.reduceat(steps[np.append(0, classes[:-1]), classes], heads)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_tokens", "n_known", "base_score")),
                 pa.array(batch.column("seen").to_numpy() + sums)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, known long, seen double, classes binary, "
             "places array<long>, others array<long>").checkpoint()
    rare = (scored.select("row", F.explode(F.arrays_zip("places", "others")).alias("rare"))
            .select("row", F.col("rare.places").alias("place"), F.col("rare.others").alias("word"))
            .join(model.counts, "word").groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_seen"),
                 F.collect_list(F.shiftleft("place", BITS).bitwiseOR(F.col("class"))).alias("found")))
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    return (scored.drop("places", "others").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    (seen - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"),
                    seen.alias("seen"), "classes",
                    F.coalesce("found", F.array().cast("array<long>")).alias("found"))
            .mapInArrow(walk, "doc_id long, n_tokens long, n_known long, base_score double, score double"))
