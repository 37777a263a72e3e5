"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a weight and a target number of words; a target stops at ``repeats``
times the source's size, and what it leaves goes to the other sources by weight. A
source first gives all its documents as often as its target holds whole epochs. For
the rest, its documents stand in the order of exponential keys divided by their
quality (Efraimidis and Spirakis), so that better texts tend to come first, and are
taken until their summed sizes come nearest to the target.

The order is never sorted as a whole. Keys fall into equal slices of their
distribution; sizes are summed per source and slice, and only the slice in which a
source's target ends is looked at row by row. Sources, not documents, meet in one task.

Defined cases: a null text has no words, a null source is a source of its own and
comes last, and rows that repeat an id and a text are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir, new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
# Letters with their marks and the full-width or native stops of scripts that set no spaces around them.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}、。，．！？；：।؟،؛]+[.,;:!?]?(?![^\x20\x09-\x0D])"
LEAST_QUALITY = 0.1
# Parts of each source's order; the part that holds the end of a target goes to one task. Whatever
# the texts' quality, about 1 / (SLICES * LEAST_QUALITY) of a source's texts fall into a part at most.
SLICES = 4096


def quality(text: Column, size: Column) -> Column:
    """Share of a text's words that are letters with at most one closing mark, 0.1 at least."""
    plain = F.regexp_count(text, F.lit(PLAIN_WORD))
    return F.greatest(F.lit(LEAST_QUALITY), plain / F.greatest(size, F.lit(1)))


def _ordered(rows: DataFrame, text: str, doc_id: str, seed: int) -> DataFrame:
    """Add each document's ``size`` in words, its exponential ``key`` and the key's ``slice``."""
    content = F.coalesce(F.col(text), F.lit(""))
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, content), 11) + 0.5) / 2.0**53
    return (rows.withColumn("size", F.regexp_count(content, F.lit(WORD)).cast("long"))
            .withColumn("key", -F.log(unit) / quality(content, F.col("size")))
            .withColumn("slice", F.least(F.lit(SLICES - 1), F.floor(
                (1 - F.exp(-LEAST_QUALITY * F.col("key"))) * SLICES))))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   repeats: float) -> DataFrame:
    """Add each source's ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn. Together they
    get ``share`` of all words. A source whose target would pass its limit stops there;
    this is so if all sources together, raised to that source's ratio of limit to
    weight, would still take no more than there is to share.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    upto = (Window.orderBy("ratio", F.col("source").asc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    return (sources.withColumn("weight", weight.cast("double"))
            .withColumn("limit", F.col("source_size") * float(repeats))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything) * float(share))
            .withColumn("heavier", F.sum("weight").over(everything) - F.sum("weight").over(upto))
            .withColumn("full", F.sum("limit").over(upto) + F.col("ratio") * F.col("heavier")
                        <= F.col("budget"))
            .withColumn("left", F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit"))
                                                        .otherwise(0.0)).over(everything))
            .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
            .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
                F.least("limit", F.col("left") * F.col("weight") / F.col("open"))).alias("target")))


def _cuts(ordered: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """One row per source: target, whole epochs, and the slice and key where its last epoch ends.

    Stored as a small table, so that the planner knows its size before it joins texts.
    """
    slices = ordered.groupBy("source", "slice").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, repeats)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "name").checkpoint())
    upto = Window.partitionBy("source").orderBy("slice")
    last = (slices.withColumn("through", F.sum("words").over(upto))
            .join(targets, F.col("source").eqNullSafe(F.col("name")))
            .where(F.col("through") > F.col("rest"))
            .groupBy("name").agg(F.min(F.struct("slice", (F.col("through") - F.col("words")).alias("before"),
                                                "rest")).alias("last"))
            .select("name", "last.*"))
    within = Window.partitionBy("name").orderBy("key")
    keys = (ordered.join(last.withColumnRenamed("slice", "last_slice"),
                         F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("last_slice")))
            .groupBy("name", "key").agg(F.sum("size").alias("words"), F.first("before").alias("before"),
                                        F.first("rest").alias("rest"))
            .withColumn("middle", F.col("before") + F.sum("words").over(within) - F.col("words") / 2)
            .where(F.col("middle") <= F.col("rest"))
            .groupBy("name").agg(F.max("key").alias("last_key")))
    cuts = (targets.join(last.select(F.col("name").alias("a"), F.col("slice").alias("last_slice")),
                         F.col("name").eqNullSafe(F.col("a")), "left")
            .join(keys.withColumnRenamed("name", "b"), F.col("name").eqNullSafe(F.col("b")), "left")
            .select("name", "source_size", "target", "epochs", "last_slice", "last_key"))
    path = new_run_dir(ordered.sparkSession, "source-mix")
    cuts.write.parquet(path)
    return ordered.sparkSession.read.parquet(path)


def _times() -> Column:
    """How often the mix takes a document that stands beside its source's cut."""
    ahead = (F.col("slice") < F.col("last_slice")) | (
        (F.col("slice") == F.col("last_slice")) & (F.col("key") <= F.col("last_key")))
    return F.col("epochs") + F.coalesce(ahead, F.lit(False)).cast("long")


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
            repeats: float = 2, seed: int = 17) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    Sizes and targets are in words; ``taken`` counts repeats.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ordered = _ordered(docs.select("doc_id", "source", "text"), "text", "doc_id", seed)
    ordered = ordered.select("doc_id", "source", "size", "key", "slice").checkpoint()
    cuts = _cuts(ordered, weights, share, repeats)
    return (ordered.join(cuts, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (_times() * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    repeats: float = 2, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, columns unchanged."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("record"), F.col("source"))
    ordered = _ordered(rows, "record.text", "record.doc_id", seed)
    cuts = _cuts(ordered.select("source", "size", "key", "slice").checkpoint(), weights, share, repeats)
    return (ordered.join(cuts, F.col("source").eqNullSafe(F.col("name")))
            .select("record", F.explode(F.array_repeat(F.lit(0), _times().cast("int"))))
            .select("record.*"))
