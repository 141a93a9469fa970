"""Mix sources to target weights by hash thresholds.

Every document has a fixed pseudo-random number. A source's share is met by
taking whole passes over it plus every document whose number lies below the
source's threshold. The threshold comes from histograms: sizes are summed by
source and hash bucket, the bucket in which the budget runs out is found, and
only that bucket is split further. No documents are sorted, and because
thresholds are nested, a larger budget takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.llm.staging import null_safe, staged

WORD = r"[^\x20\x09-\x0D]+"
PICK_BITS = 60
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pick_number(key: Column, seed: int = 0) -> Column:
    """A document's fixed pseudo-random number in [0, 2**60)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - PICK_BITS)


def cycled_weights(sources: DataFrame, weights: list[int]) -> DataFrame:
    """Give sources, in code point order with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (place % len(weights) + 1).cast("int")))


def share_targets(sources: DataFrame, budget: float = 1.0, most: float = 3.0) -> DataFrame:
    """Split a budget over sources by weight, none above ``most`` times its own size.

    ``sources`` has one row per source with ``source_size`` and ``weight``; the
    budget is a share of all sizes. What a source cannot use goes to the others
    by weight, until none is above its limit. Adds ``target``.

    Sources fill up in the order of limit / weight, so one running sum over that
    order finds the level at which the rest share the budget.
    """
    limits = sources.withColumn("_cap", F.col("source_size") * most).withColumn("_fill", F.col("_cap") / F.col("weight"))
    before = Window.orderBy("_fill", F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    level = ((F.sum("source_size").over(total) * budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = limits.withColumn("_level", level)
    reached = F.min(F.when(F.col("_level") <= F.col("_fill"), F.struct("_fill", "_level"))).over(total)["_level"]
    return (levels.withColumn("_reached", reached)
            .withColumn("target", F.when(F.col("_reached").isNull(), F.col("_cap"))
                        .otherwise(F.least("_cap", F.col("_reached") * F.col("weight"))))
            .drop("_cap", "_fill", "_level", "_reached"))


def thresholds(sized: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Find, per source, the whole passes and the hash threshold that meet its target.

    ``sized`` has ``source``, ``size`` and ``pick`` per document; ``targets`` has
    ``source``, ``source_size`` and ``target``. Returns the targets with
    ``passes`` and ``below``: a document is taken ``passes`` times, once more if
    its pick is under ``below``. The document at which the budget runs out is
    taken if that comes nearer to the target, so a source misses its target by
    at most half of that document. Documents with equal picks go together.

    Each round reads only the bucket in which a source's budget ran out, 1/4096
    of the round before. A bucket that holds one pick is settled.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    todo = staged(targets.withColumn("passes", passes)
                  .withColumn("_rest", F.col("target") - F.col("passes") * F.col("source_size"))
                  .withColumn("_from", F.lit(0).cast("long")), folder, "mix_0")
    keep = [*targets.columns, "passes"]
    settled, shift = [], PICK_BITS
    while shift > 0:
        bound, shift = shift, shift - LEVEL_BITS
        open_ = todo.select(F.col("source").alias("_source"), "_from")
        inside = sized.join(open_, null_safe(F.col("source"), F.col("_source"))
                            & (F.shiftright("pick", bound) == F.shiftright("_from", bound)))
        buckets = (inside.groupBy("source", F.shiftright("pick", shift).alias("_bucket"))
                   .agg(F.sum("size").alias("_size"), F.min("pick").alias("_first"), F.max("pick").alias("_last")))
        upto = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        running = buckets.withColumn("_upto", F.sum("_size").over(upto)).withColumnRenamed("source", "_source")
        edge = (todo.join(running, null_safe(F.col("source"), F.col("_source")) & (F.col("_upto") > F.col("_rest")), "left")
                .groupBy(*keep, "_rest", "_from")
                .agg(F.min(F.struct("_bucket", "_size", "_upto", "_first", "_last")).alias("_edge"))
                .withColumn("_left", F.col("_rest") - (F.col("_edge._upto") - F.col("_edge._size"))))
        edge = staged(edge, folder, f"edge_{shift}")
        one = F.col("_edge._first") == F.col("_edge._last")
        settled.append(edge.where(F.col("_edge").isNull() | one | F.lit(shift == 0)).select(
            *keep, F.when(F.col("_edge").isNull(), F.lit(1 << PICK_BITS))
            .when(F.col("_left") * 2 >= F.col("_edge._size"), F.col("_edge._first") + 1)
            .otherwise(F.col("_edge._first")).alias("below")))
        todo = staged(edge.where(F.col("_edge").isNotNull() & ~one).select(
            *keep, F.col("_left").alias("_rest"), F.shiftleft("_edge._bucket", shift).alias("_from")), folder, f"mix_{shift}")
        if todo.isEmpty():
            break
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return staged(found, folder, "thresholds")


def with_copies(docs: DataFrame, found: DataFrame, source: Column, pick: Column, name: str = "copies") -> DataFrame:
    """Add ``name``, how often the mix takes each document, and ``name``_plan, its source's figures."""
    plan = f"{name}_plan"
    return (docs.join(found.select(F.struct(*found.columns).alias(plan)), null_safe(source, F.col(f"{plan}.source")))
            .withColumn(name, F.col(f"{plan}.passes") + (pick < F.col(f"{plan}.below")).cast("long")))


def mix(docs: DataFrame, folder: str, weights: list[int], budget: float = 1.0, most: float = 3.0, key: str = "doc_id") -> DataFrame:
    """Size and mix ``docs`` (``key``, ``text``, ``source``) to ``weights`` over its sources in turn.

    Returns ``key``, ``source``, ``size`` in words, ``source_size``, ``target``
    and ``copies``, how often the mix takes the document: from 0 to ``most``
    times, rounded up. The choice depends only on the key, so reruns agree. A
    null text has size 0, a null source is a source of its own, and an empty
    table gives an empty mix. Other columns of ``docs`` play no part.
    """
    sized = staged(docs.select(F.col(key), F.col("source"), word_count(F.col("text")).alias("size"), pick_number(F.col(key)).alias("pick")),
                   folder, "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = share_targets(cycled_weights(sources, weights), budget, most)
    found = thresholds(sized, targets, folder)
    return (with_copies(sized, found, F.col("source"), F.col("pick"))
            .select(key, "source", "size", "copies_plan.source_size", "copies_plan.target", "copies"))
