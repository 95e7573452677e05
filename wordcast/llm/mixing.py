"""Mix sources to target weights.

Every document gets the exponential key ``-ln(u) / quality`` of
Efraimidis-Spirakis sampling, with ``u`` a fixed hash of the document.  A
source whose target is beyond its size is first taken whole, once per complete
epoch; the rest of its target is filled with documents in key order until
their sizes add up to it.

The running total per source is taken in two steps, so that no task sorts a
whole source: first over ranges of the key's logarithm, then over the
documents of the one range in which the target is reached.  A range holds at
most about 0.6% of a source whatever the quality weights are, because the
logarithm of an exponential variable has a bounded density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.llm.tables import keeps_columns, same, stored, word_count

RANGES_PER_UNIT = 64


def sampling_key(identity: Column, quality: Column, seed: int = 0) -> Column:
    """``-ln(u) / quality`` with u in (0, 1) from a hash of the document."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11)
    u = (bits.cast("double") + 0.5) / F.lit(float(2 ** 53))
    weight = F.when(quality > 0, quality).otherwise(F.lit(1e-6))
    return -F.log(u) / F.coalesce(weight, F.lit(1.0))


def source_targets(sizes: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Targets of sources ``(source, source_size, weight)``.

    The sources share ``share`` times all sizes by weight.  A source gets at
    most ``most_epochs`` times its size; what it can't take is shared again by
    weight among the others.  That ends with every source at its cap or at one
    common ratio of target to weight, which is found here directly: sources
    are capped in the order of cap to weight.  One row per source.
    """
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    upto = by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    capped = sizes.withColumn("_cap", F.col("source_size") * F.lit(float(most_epochs)))
    capped = capped.withColumn("_ratio", F.col("_cap") / F.col("weight"))
    totals = capped.withColumns({
        "_budget": F.sum("source_size").over(everything) * F.lit(float(share)),
        "_cap_before": F.sum("_cap").over(upto) - F.col("_cap"),
        "_weight_left": F.sum("weight").over(everything) - F.sum("weight").over(upto)
        + F.col("weight"),
    })
    # With every earlier source at its cap, the rest shares what is left.
    level = (F.col("_budget") - F.col("_cap_before")) / F.col("_weight_left")
    leveled = totals.withColumn("_level", F.when(level <= F.col("_ratio"), level))
    leveled = leveled.withColumn("_level", F.first("_level", ignorenulls=True).over(
        by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least(F.col("_cap"), F.col("weight") * F.coalesce("_level", F.col("_ratio")))
    return leveled.select("source", "source_size", "weight", target.alias("target"))


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give sources, in code point order with null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle))) + 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), position))


def selection_rule(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: complete epochs, and the largest key taken once more.

    ``facts`` holds ``(source, size, key)``.  A document at the border is
    taken if that brings the total nearer to the target.  Documents with
    equal keys (repeated rows) are taken together.
    """
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    goals = stored(targets.withColumn("epochs", whole).withColumn(
        "_rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    sized = facts.where("size > 0").withColumn(
        "_range", F.floor(F.log("key") * RANGES_PER_UNIT))
    in_order = Window.partitionBy("source").orderBy("_range")
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    ranges = ranges.withColumn("_before", F.sum("_size").over(in_order) - F.col("_size"))
    g, r = goals.alias("g"), ranges.alias("r")
    border = stored(r.join(g, same(F.col("g.source"), F.col("r.source")))
                    .where("_before <= _rest and _rest < _before + _size")
                    .select("r.source", "_range", "_before", "_rest"), "mix-border")
    s, b = sized.alias("s"), border.alias("b")
    inside = (s.join(b, same(F.col("s.source"), F.col("b.source"))
                     & (F.col("s._range") == F.col("b._range")))
              .groupBy("b.source", "_before", "_rest", "key").agg(F.sum("size").alias("_size")))
    by_key = Window.partitionBy("source").orderBy("key")
    middle = F.col("_before") + F.sum("_size").over(by_key) - F.col("_size") / 2
    inside = inside.withColumn("_taken", middle <= F.col("_rest"))
    # Nothing taken inside the border range: the cut lies just below its keys.
    cuts = inside.groupBy("source").agg(
        F.max(F.when(F.col("_taken"), F.col("key"))).alias("_last"),
        F.min("key").alias("_first"))
    cuts = cuts.select("source", F.coalesce(
        F.col("_last"), F.col("_first") * F.lit(1 - 1e-12)).alias("cut"))
    c = cuts.alias("c")
    return stored(
        g.join(c, same(F.col("g.source"), F.col("c.source")), "left")
        .select("g.source", "source_size", "weight", "target", "epochs", F.coalesce(
            F.col("cut"), F.lit(-1.0)).alias("cut")), "mix-rule")


def copies(key: Column) -> Column:
    """How often the mix takes a document, given its source's rule (joined as ``r``)."""
    return F.col("r.epochs") + F.when(key <= F.col("r.cut"), 1).otherwise(0)


def prose_quality(text: Column, size: Column) -> Column:
    """1 for texts whose words have the usual length of prose, 0.25 for others."""
    per_word = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(per_word.between(3, 12), 1.0).otherwise(0.25)


def _keyed(docs: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    size = word_count(F.col("text"))
    rated = docs.withColumn("_size", size)
    weight = prose_quality(F.col("text"), F.col("_size")) if quality is None else quality
    identity = F.xxhash64("doc_id", "source", "text")
    return rated.withColumn("_key", sampling_key(identity, weight, seed))


def mix_plan(docs: DataFrame, quality: Column | None = None,
             cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             most_epochs: float = 2.0, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Facts of all documents ``(doc_id, source, size, key)``, and the rule per source.

    ``quality`` is an expression over the columns of ``docs``: the relative
    chance of a document to be among those taken once more
    (:func:`prose_quality` unless given).  Null text has size 0 and is never
    taken; null sources form one source.
    """
    facts = stored(_keyed(docs, quality, seed).select(
        "doc_id", "source", F.col("_size").alias("size"), F.col("_key").alias("key")),
        "mix-facts")
    sizes = facts.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(sizes, cycle), share, most_epochs)
    return facts, selection_rule(facts, targets)


def mix_sources(docs: DataFrame, quality: Column | None = None, **settings) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken, copies.

    One row per row of ``docs``, in any order; an empty table gives no rows.
    """
    facts, rule = mix_plan(docs, quality, **settings)
    f, r = facts.alias("f"), rule.alias("r")
    return f.join(r, same(F.col("f.source"), F.col("r.source")), "left").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies(F.col("key"))).alias("taken"),
        copies(F.col("key")).alias("copies"))


@keeps_columns
def mixed_documents(docs: DataFrame, quality: Column | None = None, seed: int = 0,
                    **settings) -> DataFrame:
    """The documents themselves, each as often as the mix takes it.

    The rule is one short row per source, so the texts are read again and
    kept or repeated in place; they are never shuffled.  Documents without a
    word are left out.
    """
    _, rule = mix_plan(docs, quality, seed=seed, **settings)
    d, r = _keyed(docs, quality, seed).alias("d"), rule.alias("r")
    times = copies(F.col("_key")).cast("int")
    return (d.join(r, same(F.col("d.source"), F.col("r.source")))
            .where((F.col("_size") > 0) & (times > 0))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
            .select(*[F.col(f"d.`{name}`") for name in docs.columns]))


def mix_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the whole documents table, its sources weighing 5, 2, 1 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
