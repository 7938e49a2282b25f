"""Mix the documents of several sources to target weights.

Documents get hash-random keys. Within each source they are laid out in key
order, distributed prefix sums of their sizes say where the source's budget
ends, and everything before that point is taken; budgets beyond a source's own
size repeat it in whole epochs first. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from arenaflow.session import scratch_path

_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text, runs of characters other than ASCII white space; a null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def source_targets(totals: DataFrame, budget: float = 1.0, least_epochs: int = 0,
                   most_epochs: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The budget is a multiple of all sizes together. Each source first gets
    ``least_epochs`` times its size; the rest is shared by weight, and what
    would lift a source above ``most_epochs`` times its size goes to the others.
    """
    room = (most_epochs - least_epochs) * F.col("source_size")
    by_ratio = Window.orderBy(F.col("_ratio").asc_nulls_last(), F.col("weight"))
    everything = Window.partitionBy()
    before, after = Window.unboundedPreceding, Window.unboundedFollowing
    shared = totals.withColumn("_ratio", F.when(F.col("weight") > 0, room / F.col("weight")))
    # With the sources that fill up first taken out, the rest is shared at one level per
    # unit of weight. That level is the highest over all numbers of sources taken out.
    rest = ((budget - least_epochs) * F.sum("source_size").over(everything)
            - F.sum(room).over(by_ratio.rowsBetween(before, Window.currentRow)) + room)
    weights = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, after))
    return (shared.withColumn("_level", F.when(weights > 0, rest / weights))
            .withColumn("_level", F.greatest(F.max("_level").over(everything), F.lit(0.0)))
            .withColumn("target", least_epochs * F.col("source_size") + F.coalesce(
                F.least(room.cast("double"), F.col("weight") * F.col("_level")), F.lit(0.0)))
            .drop("_ratio", "_level"))


def mix_sources(docs: DataFrame, weight_cycle: list[float], key: str = "doc_id",
                source: str = "source", text: str = "text", budget: float = 1.0,
                least_epochs: int = 0, most_epochs: int = 3) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every document.

    Sources, ordered by code point with a null last, have the weights of
    ``weight_cycle`` in turn. ``taken`` is how many of its words the mix takes
    from a document, repeats counted. The words taken from a source add up to
    its target, rounded down; where rows share the key at which the budget ends,
    they share the remaining words evenly, each rounded down.

    Reruns take the same documents. Documents without words have size and
    ``taken`` 0. Columns with the name of a result are replaced.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("size", word_count(F.col(text)))
    order_key = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 1)
    keyed = sized.select(F.col(source).alias("_source"), "size", order_key.alias("_key"))

    ordered = Window.orderBy(F.col("_source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in weight_cycle])
    totals = (keyed.groupBy("_source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(
                  weights, (F.row_number().over(ordered) - 1) % len(weight_cycle) + 1)))
    targets = source_targets(totals, budget, least_epochs, most_epochs)
    targets = (targets.withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", (F.col("target") - F.col("_epochs") * F.col("source_size"))
                    .cast("long")))

    # Prefix sums in two levels: over key ranges, then over the keys inside a range.
    by_key = (keyed.where("size > 0")
              .withColumn("_range", F.shiftright("_key", 63 - _RANGE_BITS))
              .groupBy("_source", "_range", "_key").agg(F.sum("size").alias("_words")))
    range_order = Window.partitionBy("_source").orderBy("_range")
    ranges = (by_key.groupBy("_source", "_range").agg(F.sum("_words").alias("_range_words"))
              .withColumn("_start", F.sum("_range_words").over(range_order)
                          - F.col("_range_words")))
    cut_ranges = (ranges.alias("r").join(
        targets.select(F.col("_source").alias("_of"), "_rest"),
        F.col("_source").eqNullSafe(F.col("_of")))
        .where("_rest > _start and _rest <= _start + _range_words")
        .select("_of", F.col("_range").alias("_cut_range"), F.col("_rest") - F.col("_start"))
        .toDF("_of", "_cut_range", "_left"))
    within = Window.partitionBy("_source", "_range").orderBy("_key")
    cuts = (by_key.join(cut_ranges, F.col("_source").eqNullSafe(F.col("_of"))
                        & (F.col("_range") == F.col("_cut_range")))
            .withColumn("_before", F.sum("_words").over(within) - F.col("_words"))
            .where("_left > _before and _left <= _before + _words")
            .select("_of", F.col("_key").alias("_cut"), (F.col("_left") - F.col("_before"))
                    .alias("_cut_words"), F.col("_words").alias("_cut_size")))

    # Written and read again, so that Spark knows the size of this table when it
    # chooses the join with the documents: one row per source.
    path = scratch_path(spark, "mix")
    (targets.join(cuts, F.col("_source").eqNullSafe(F.col("_of")), "left")
     .drop("_of", "weight").coalesce(1).write.parquet(path))
    plan = spark.read.parquet(path)
    taken = (F.col("_epochs") * F.col("size")
             + F.when(order_key < F.col("_cut"), F.col("size"))
             .when(order_key == F.col("_cut"),
                   F.floor(F.col("size") * F.col("_cut_words") / F.col("_cut_size")))
             .otherwise(0))
    return (sized.drop("source_size", "target", "taken")
            .join(plan, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("taken", taken.cast("long"))
            .drop("_source", "_epochs", "_rest", "_cut", "_cut_words", "_cut_size"))


def mixed_documents(docs: DataFrame, weight_cycle: list[float], budget: float,
                    least_epochs: int = 1, most_epochs: int = 3, **columns: str) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it.

    Documents stay whole: the one at which a source's budget ends comes once
    more if the mix takes at least half of it. Documents without words are kept
    as they are. The columns are those of ``docs``.
    """
    whole = docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    mixed = mix_sources(whole, weight_cycle, budget=budget, least_epochs=least_epochs,
                        most_epochs=most_epochs, **columns)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1)
    return (mixed.select("_row", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select("_row.*"))
