"""Mix sources to target weights, exactly to the word.

Each source gets a target of words to take.  Its documents are drawn in the
order of a hash of their ids: whole epochs first, then documents from the
start of that order until the target is met.  Where the order is cut follows
from prefix sums over range-partitioned rows: sums per range first, then
running sums within the one range that holds each source's cut.  So the text
is neither sorted nor shuffled, and a source of any size spreads over ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_small, materialize, shuffle_partitions

#: Relative weights of the sources in order of name, repeating.
WEIGHTS = (1, 2, 3)
#: No source gives more than this many times its words.
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """The number of runs of characters other than white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    The sources share the sum of all sizes by weight.  A target above
    `max_epochs` times its source's size stops there, and the excess is shared
    again by weight among the others, until none is above.

    Sources reach their limit in the order of limit over weight, so a running
    sum in that order finds the level, in words per weight, of the others.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("ratio", F.col("source_size") * F.lit(max_epochs) / F.col("weight"))
    spent = F.coalesce(F.sum(F.col("source_size") * F.lit(max_epochs)).over(by_limit), F.lit(0))
    used = F.coalesce(F.sum("weight").over(by_limit), F.lit(0))
    level = (F.sum("source_size").over(every) - spent) / (F.sum("weight").over(every) - used)
    # The level rises while limits lie below it and falls afterwards, so its highest value is the final one.
    share = F.max("level").over(every)
    limit = (F.col("source_size") * max_epochs).cast("double")
    return rows.withColumn("level", level).select("source", "source_size", F.least(limit, share * F.col("weight")).alias("target"))


def _draw(doc_id: str) -> Column:
    return F.xxhash64(doc_id, F.lit("mix"))


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """The rows of `docs` with size, source_size, target and taken.

    `taken` counts the words the mix takes from a document, repeats included:
    its size once per whole epoch of its source, and once more if it lies
    before the cut.  The document at the cut gives just the words that are
    missing, so a source's taken words equal its target rounded down.  Null
    sources form one source.  Rows that share a doc_id share their place in
    the order, and their words are taken together.  Existing columns named
    like the new ones are replaced.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(source).alias("source"), _draw(doc_id).alias("draw"), word_count(F.col(text)).alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("draw")]
    # Rows of one draw, such as copies, stand or fall together.
    places = rows.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    ranged = places.repartitionByRange(shuffle_partitions(spark), *order).withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, "mix-order")
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = materialize(sums.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))), "range-sums")
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    whole = F.floor(F.col("target") + 1e-6)
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide(whole, F.col("source_size"))), F.lit(0))).withColumn(
        "rest", F.coalesce(whole - F.col("epochs") * F.col("source_size"), F.lit(0))
    )
    targets = broadcast_small(materialize(targets, "targets"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    cut_range = sums.join(targets, same(sums, targets)).where("rest > before and rest <= before + range_size")
    cut_range = cut_range.select(sums["source"].alias("cut_source"), F.col("range").alias("cut_range"), "before", "rest")
    inside = ranged.join(broadcast_small(materialize(cut_range, "cut-ranges")), F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("range") == F.col("cut_range")))
    running = F.sum("size").over(Window.partitionBy("source", "range").orderBy("draw")) + F.col("before")
    cuts = inside.withColumn("end", running).where("end >= rest and end - size < rest")
    cuts = cuts.select("cut_source", F.col("draw").alias("cut"), (F.col("rest") - F.col("end") + F.col("size")).alias("part"), F.col("size").alias("cut_size"))
    plan = targets.join(cuts, targets["source"].eqNullSafe(cuts["cut_source"]), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "epochs", "cut", "part", "cut_size"
    )
    plan = broadcast_small(materialize(plan, "mix-plan"))
    size = word_count(F.col(text))
    fresh = ["size", "source_size", "target", "taken"]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in fresh or c in (text, doc_id, source)])
    placed = kept.withColumns({"size": size, "_draw": _draw(doc_id)}).join(plan, F.col(source).eqNullSafe(F.col("_source")))
    again = (
        F.when(F.col("_draw") < F.col("cut"), F.col("size"))
        .when(F.col("_draw") == F.col("cut"), F.floor(F.try_divide(F.col("part") * F.col("size"), F.col("cut_size"))))
        .otherwise(0)
    )
    return placed.withColumn("taken", (F.col("size") * F.col("epochs") + again).cast("long")).drop("_draw", "_source", "epochs", "cut", "part", "cut_size")


def sampled_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with `taken`: how many of their words, repeats included."""
    return mix_sources(docs).where("taken > 0").select(*docs.columns, "taken")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents of a tables folder by source."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
