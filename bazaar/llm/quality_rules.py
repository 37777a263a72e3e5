"""Telling low-quality texts by a learned decision list.

Every text is described by a few statistics of its words, lines and characters. From rows
labelled good or bad, sequential covering learns short conjunctions of thresholds: a rule
grows by the condition that gains most information, is pruned on rows kept apart, and the
rows that it covers are set aside before the next rule is grown. The rules come out as one
ordered SQL expression, which anyone can read, edit and run without this module.

All work is done by DataFrame and SQL expressions. The driver sees one row for each
condition tried.

Defined cases: a null text is empty; its statistics are 0. Labels other than 0 and 1 don't
count, and of several labels of one document the lowest counts. Without labelled rows of
both kinds there are no rules, and no text is bad. Repeated rows are described one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir

SPACE = r"[ \x09-\x0D]+"
WINDOW = 5

# What rules may test, by name.
MEASURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of so many words that the array holds twice or more."""
    def in_order(keyed: Column) -> Column:
        def same(a: Column, at: Column) -> Column:
            return F.coalesce(F.get(keyed, at)["key"] == a["key"], F.lit(False))

        again = F.filter(keyed, lambda a, i: same(a, i - 1) | same(a, i + 1))
        return _with(F.sort_array(F.transform(again, lambda a: a["place"])), covered)

    def covered(places: Column) -> Column:
        until_next = F.transform(places, lambda at, i: F.least(
            F.lit(window), F.coalesce(F.get(places, i + 1) - at, F.lit(window))))
        return F.aggregate(until_next, F.lit(0), lambda total, n: total + n)

    def repeats(keys: Column) -> Column:
        keyed = F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("place")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(
            _with(F.sort_array(keyed), in_order))

    starts = F.sequence(F.lit(0), F.size(words) - window)
    keys = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) <= window, 0).otherwise(_with(keys, repeats))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts of words, lines and characters of ``text``, and the ``MEASURES``."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    counted = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .select("doc_id", "text", F.array_remove(F.split("text", SPACE), "").alias("words"),
                       lines.alias("lines"))
               .select("doc_id", F.size("words").alias("n_words"),
                       F.char_length(F.array_join("words", "")).alias("word_chars"),
                       F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                       F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
                       F.size("lines").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                       repeated_words(F.col("words")).alias("n_repeat_words")))
    return counted.select("doc_id", *[F.col(c).cast("long") for c in counted.columns[1:]]).select(
        "*", *[F.coalesce(F.expr(f"try_divide({how.replace(' / ', ', ')})"), F.lit(0.0)).alias(name)
               for name, how in MEASURES.items()])


@dataclass(frozen=True)
class DecisionList:
    """Rules in order, each an SQL condition on the measures; a text is bad if one holds."""

    rules: Sequence[str]

    def first_match(self) -> Column:
        """The text of the first rule that holds, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        return F.expr("CASE " + " ".join(f"WHEN {rule} THEN '{rule}'" for rule in self.rules) + " END")


def _best_condition(rows: DataFrame) -> str | None:
    """The threshold that tells most about bad rows, among cuts between neighbouring bins.

    It lies halfway between the values on both sides. None if no condition gains anything.
    """
    bins = (rows.select("bad", F.explode("measures").alias("m")).select("bad", "m.*").groupBy("name", "bin")
            .agg(F.sum("bad").alias("bad"), F.count("*").alias("n"), F.min("value").alias("low"),
                 F.max("value").alias("high")))
    every = Window.partitionBy("name")
    below = every.orderBy("bin")
    above = below.rowsBetween(1, Window.unboundedFollowing)
    cuts = bins.select(
        "name", ((F.max("high").over(below) + F.min("low").over(above)) / 2).alias("cut"),
        F.sum("bad").over(every).alias("all_bad"), F.sum("n").over(every).alias("all_n"),
        *[F.struct(F.lit(sign).alias("sign"), F.sum("bad").over(side).alias("bad"), F.sum("n").over(side).alias("n"))
          .alias(side_name) for sign, side, side_name in (("<", below, "under"), (">", above, "over"))])
    gain = F.expr("bad * (log2(bad / n) - log2(all_bad / all_n))")
    best = (cuts.where("cut IS NOT NULL").select("name", "cut", "all_bad", "all_n",
                                                 F.inline(F.array("under", "over")))
            .where("bad > 0").select("name", "sign", "cut", gain.alias("gain")).where("gain > 1e-9")
            .orderBy(F.desc("gain"), "name", "sign", "cut").first())
    return None if best is None else f"{best.name} {best.sign} {best.cut!r}D"


def _pruned(rows: DataFrame, conditions: list[str]) -> tuple[str, float, int]:
    """The beginning of a rule that does best on other rows, its precision and the bad rows it covers."""
    counts = []
    for n in range(1, len(conditions) + 1):
        rule = F.expr(" AND ".join(conditions[:n]))
        counts += [F.count_if(rule & (F.col("bad") == 1)), F.count_if(rule)]
    found = rows.agg(*[c.alias(str(i)) for i, c in enumerate(counts)]).first()
    kept = max(range(len(conditions)),
               key=lambda n: ((2 * found[2 * n] - found[2 * n + 1]) / max(found[2 * n + 1], 1), -n))
    bad, covered = found[2 * kept], found[2 * kept + 1]
    return " AND ".join(conditions[:kept + 1]), bad / max(covered, 1), bad


def learn(statistics: DataFrame, labels: DataFrame, max_rows: int = 50_000, max_rules: int = 12,
          max_conditions: int = 4, precision: float = 0.95, bins: int = 64) -> DecisionList:
    """Learn rules for documents whose ``quality`` in ``labels`` is 0.

    ``max_rows`` bounds the labelled rows learned from; if there are more, a hash of the id
    chooses them. A third of them only prunes. A rule stays if that third confirms it:
    ``precision`` of the rows it covers are bad.
    """
    ensure_checkpoint_dir(statistics.sparkSession)
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    share = min(1.0, max_rows / max(marks.count(), 1))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = statistics.join(F.broadcast(marks), "doc_id").select(
        "bad", *MEASURES, (F.pmod(F.xxhash64(F.lit("prune"), "doc_id"), F.lit(3)) == 0).alias("prunes"))
    edges = rows.agg(*[F.array_distinct(F.percentile_approx(m, [i / bins for i in range(bins)], 10_000)).alias(m)
                       for m in MEASURES]).first()

    def placed(name: str) -> Column:
        value = F.col(name)
        passed = F.filter(F.lit(edges[name] or [0.0]), lambda edge: edge < value)
        return F.struct(F.lit(name).alias("name"), value.alias("value"), F.size(passed).alias("bin"))

    rows = rows.withColumn("measures", F.array(*map(placed, MEASURES))).coalesce(8).checkpoint()

    rules: list[str] = []
    while len(rules) < max_rules:
        conditions: list[str] = []
        growing = rows.where("NOT prunes")
        while len(conditions) < max_conditions and (condition := _best_condition(growing)):
            conditions.append(condition)
            growing = growing.where(condition)
        if not conditions:
            break
        rule, right, confirmed = _pruned(rows.where("prunes"), conditions)
        if right < precision or not confirmed:
            break
        rules.append(rule)
        rows = rows.where(f"NOT ({rule})")
    return DecisionList(tuple(rules))
