"""Mixing sources to target weights by weighted sampling without replacement.

Sources share a token budget by weight; none receives more than a set number
of passes over its own documents, and what it cannot take is shared among the
rest. A source first contributes its complete passes; the fraction that is
left goes to the documents with the smallest exponential keys, -ln(u) / quality
(Efraimidis and Spirakis), until their sizes reach the budget.

The cut in each source is found without sorting it: sizes are summed per
(source, key cell), running totals over the cells find the one in which the
budget ends, and only the documents of that cell are sorted. Cells are of equal
width in the key's logarithm, so that none holds more than a small share of a
source, whatever its documents' quality. Documents are then chosen by comparing
their key with the cut, so texts are never shuffled.

Defined results: a null text has size 0 and is taken only by complete passes; a
null source is a source of its own, last in order; rows that share an id, have
none or repeat each other are drawn one by one; an empty table gives no rows;
other columns keep their values, whatever their names. Keys come from ids and
texts, so reruns agree; only among identical rows is it open which are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.llm.near_duplicates import small
from pitchlog.llm.words import words_of
from pitchlog.operators.ordering import exclusive_running_sum
from pitchlog.session import saved

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_PASSES = 2
CELLS = 1024
NO_SOURCE = ""


def quality_weight(text: Column) -> Column:
    """Share of letters, digits and spaces among the characters, from 0.1 to 1."""
    body = F.coalesce(text, F.lit(""))
    plain = F.length(F.regexp_replace(body, r"[^\p{L}\p{N}\s]", "")) / F.greatest(F.length(body), F.lit(1))
    return F.greatest(F.lit(0.1), plain * plain)


def source_targets(totals: DataFrame) -> DataFrame:
    """(slot, source_size, target) for sources of (slot, size): the budget by weight, at most ``MAX_PASSES`` sizes each.

    A source is full if its limit lies below its share. The share per weight
    grows as the excess of full sources goes to the others, until no more fill.
    """
    places = totals.select("slot", "size").sort(F.col("slot") == NO_SOURCE, "slot")
    # Ids that follow a global sort grow with it, but have gaps between partitions.
    placed = saved(places.withColumn("place", F.monotonically_increasing_id()).withColumn("one", F.lit(1)), "sources")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("position") % len(WEIGHTS) + 1).cast("int"))
    ranked = exclusive_running_sum(placed, "place", "one", "position")
    sources = saved(ranked.select("slot", "size", weight.alias("weight")), "weights")
    most = MAX_PASSES * F.col("size")
    budget, share, full = BUDGET * (sources.agg(F.sum("size")).head()[0] or 0), 0.0, -1
    while True:
        filled = most < share * F.col("weight")
        now, taken, weights = sources.agg(
            F.count_if(filled), F.sum(F.when(filled, most).otherwise(0)), F.sum(F.when(filled, 0).otherwise(F.col("weight")))
        ).head()
        if now == full or not weights:
            break
        full, share = now, (budget - taken) / weights
    target = F.least(most.cast("double"), share * F.col("weight"))
    return sources.select("slot", F.col("size").alias("source_size"), target.alias("target"))


def mix_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """Every document as a struct ``document`` of its own columns and a struct ``mix``.

    ``mix`` has size, source_size, target, passes and taken words: ``passes`` is
    how often the mix repeats a document, ``taken`` is that many times its size.
    """
    slot = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(NO_SOURCE))
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    hashed = F.xxhash64(doc_id, F.coalesce("text", F.lit("")), F.lit(seed))
    uniform = (F.shiftrightunsigned(hashed, 11) + 0.5) / float(1 << 53)
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    drawn = documents.select(
        own.alias("document"),
        slot.alias("slot"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"),
        (-F.log(uniform) / quality_weight(F.col("text"))).alias("key"),
        # Tells identical rows apart, and nothing else depends on it.
        F.monotonically_increasing_id().alias("row"),
    )
    draw = F.struct(F.floor(F.log("key") * CELLS).alias("cell"), "key", "row")
    drawn = drawn.select("document", "slot", "size", draw.alias("draw"))

    keys = saved(drawn.select("slot", "size", "draw"), "draws").withColumn("cell", F.col("draw")["cell"])
    cells = saved(keys.groupBy("slot", "cell").agg(F.sum("size").alias("size")), "cells")
    targets = source_targets(cells.groupBy("slot").agg(F.sum("size").alias("size")))
    complete = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-12)
    targets = targets.withColumn("complete", complete).withColumn(
        "rest", F.col("target") - F.col("complete") * F.col("source_size")
    )
    targets = saved(targets, "targets")
    before = F.sum("size").over(Window.partitionBy("slot").orderBy("cell")) - F.col("size")
    edge = (
        cells.withColumn("before", before)
        .join(targets.select("slot", "rest"), "slot")
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
        .select("slot", "cell", "before", "rest")
    )
    edge = saved(edge, "edges")
    # Within the last cell, a document is taken while that brings the source nearer to its target.
    order = Window.partitionBy("slot").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        keys.join(small(edge, 128), ["slot", "cell"])
        .withColumn("running", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
        .where(F.col("running") + F.col("size") / 2 <= F.col("rest"))
        .groupBy("slot")
        .agg(F.max("draw").alias("cut"))
    )
    start = F.struct("cell", F.lit(-1.0).alias("key"), F.lit(0).cast("long").alias("row"))
    plan = targets.join(edge.select("slot", start.alias("start")), "slot", "left").join(cut, "slot", "left")
    plan = saved(plan.select("slot", "source_size", "target", "complete", F.coalesce("cut", "start").alias("cut")), "cuts")
    passes = F.col("complete") + (F.coalesce(F.col("draw") <= F.col("cut"), F.lit(False)) & (F.col("size") > 0)).cast("long")
    return drawn.join(small(plan, 128), "slot").select(
        "document", F.struct("size", "source_size", "target", passes.alias("passes"), (passes * F.col("size")).alias("taken")).alias("mix")
    )


def repeat_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its source's target asks, with its own columns."""
    mixed = mix_documents(documents).where("mix.passes > 0")
    copies = F.explode(F.array_repeat("document", F.col("mix.passes").cast("int")))
    return mixed.select(copies.alias("document")).select("document.*")


def source_mix_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document enter a mix of one and a half times all words."""
    mixed = mix_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.select("document.doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
