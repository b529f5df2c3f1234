"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot i takes the point frac(i * golden ratio),
and the source whose share of the unit interval holds that point, so every
stretch of the mix has each source in its proportion. A source's documents,
shuffled, form one ring of words that its slots take in blocks of equal size.
Everything is DataFrame operations; the order depends on ids alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.llm.shared import running_total, staged
from gambit.sources.tables import read_table

GOLDEN = (5**0.5 - 1) / 2
SHUFFLE_BLOCKS = 4096  # parts of a source that are summed on their own
CELLS = 1024  # parts of the unit interval by which slots find their source


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``number`` (by code point, null last),
    ``source_size`` and ``target``, its words in the mix.

    ``share`` of all words is divided by weight, the weights repeating over
    the sources. No source gets more than ``most`` times its size; what it
    cannot take goes to the others by weight, until none is above."""
    total = Window.partitionBy()
    everything = total.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name, by_fill = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fill", "number")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    filled = sources.withColumn("weight", weight).withColumn("fill", limit / F.col("weight"))
    capped = F.coalesce(F.sum(limit).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - capped) / open_weight
    found = filled.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(limit, F.col("weight") * F.col("level")).cast("double")
    return found.select("source", "number", "source_size", target.alias("target"))


def _schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``number`` of its source, ``rank`` among that source's slots
    and their count ``slots``. A source too small for the sequence to hit gets
    one slot at the end."""
    spark = targets.sparkSession
    by_number = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    spans = targets.where("target > 0").withColumn("upto", F.sum("target").over(by_number))
    spans = spans.withColumn("high", F.col("upto") / F.max("upto").over(Window.partitionBy()))
    spans = spans.withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("number")))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    cells = spans.select("number", "low", "high", F.explode(cells).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    hit = points.join(cells, "cell").where("point >= low and point < high").select("slot", "number")
    missed = spans.join(hit.select("number").distinct(), "number", "left_anti")
    drawn = staged(hit.unionByName(missed.select((F.lit(slots) + F.col("number")).alias("slot"), "number")), "slots")
    ranked = running_total(drawn.withColumn("part", F.shiftright("slot", 16)), ["number"], "part", ["slot"], F.lit(1), "rank")
    return ranked.join(drawn.groupBy("number").agg(F.count("slot").alias("slots")), "number").select("slot", "number", "rank", "slots")


def mix_sources(
    docs: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: float = 2.0, slot_words: int = 4096
) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents behind it.

    First result, one row per part of a document in a slot: ``slot``, ``row``,
    ``doc_id``, ``first_word`` (in the document) and ``words``. Second, one row
    per input row: ``row`` (its number), ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, ``target`` and ``taken``, the words of it that the
    mix takes, repeats counted. Each source gives its target to the word.

    A null or wordless text has size 0 and is never taken; a null source is a
    source. Rows that repeat a ``doc_id`` count one by one. An empty table
    gives two empty results."""
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    sized = staged(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = staged(source_targets(sized, weights, share, most), "targets")
    words = targets.agg(F.sum("target")).first()[0] or 0
    schedule = _schedule(targets, max(1, int(words // slot_words)))

    known = sized.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    order = F.xxhash64("doc_id")
    shuffled = known.where("size > 0").withColumn("order", order).withColumn("part", F.pmod(F.shiftright(order, 52), F.lit(SHUFFLE_BLOCKS)))
    placed = running_total(shuffled, ["number"], "part", ["order", "doc_id", "row"], F.col("size"), "before")

    counts = schedule.groupBy("number").agg(F.max("slots").alias("slots"))
    quota = F.round("target").cast("long")
    starts = F.explode(F.array("before", F.col("before") + F.col("source_size")))
    parts = placed.join(counts, "number").withColumn("quota", quota).withColumn("start", starts).where("start < quota")
    end = F.least(F.col("start") + F.col("size"), "quota")
    near = lambda x: F.floor(x * (F.col("slots") / F.col("quota")))
    ranks = F.sequence(F.greatest(near(F.col("start")) - 1, F.lit(0)), F.least(near(end) + 1, F.col("slots") - 1))
    edge = lambda rank: F.floor(F.col("quota") * (rank / F.col("slots"))).cast("long")
    parts = parts.withColumn("end", end).withColumn("rank", F.explode(ranks))
    parts = parts.withColumn("low", F.greatest("start", edge(F.col("rank")))).withColumn("high", F.least("end", edge(F.col("rank") + 1)))
    parts = parts.where("high > low").select("number", "rank", "row", "doc_id", (F.col("low") - F.col("start")).alias("first_word"), (F.col("high") - F.col("low")).alias("words"))
    mix = parts.join(schedule.select("number", "rank", "slot"), ["number", "rank"]).select("slot", "row", "doc_id", "first_word", "words")
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    described = known.join(taken, "row", "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return mix, described


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as often as the mix takes them (0, 1 or 2 times under the
    default limits, at most one per source rounded), with all their columns.
    Documents without words drop out. Rows that share a ``doc_id``, null
    included, are taken equally often: as often as the most wanted of them."""
    _, described = mix_sources(docs, **options)
    often = F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("__copies")
    copies = described.where("taken > 0").groupBy(F.col("doc_id").alias("__id")).agg(often)
    often = docs.join(copies.where("__copies > 0"), F.col("doc_id").eqNullSafe(F.col("__id")))
    return often.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def documents_mixed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    _, described = mix_sources(read_table(spark, data_dir, "documents"))
    return described.select("doc_id", "size", "source_size", "target", "taken", "source")
