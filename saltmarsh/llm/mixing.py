"""Source mixtures by Pareto order sampling.

Each source gets a target in words. A document enters the mix as many whole
times as is certain; for the rest, documents are ranked by their random odds
divided by their inclusion odds, and the best ranks are taken until the
source's target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.llm.ranking import BUCKET, with_running_total
from saltmarsh.llm.storage import documents, stored
from saltmarsh.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, broadcast_size_bound

WORD = r"[^\x20\x09-\x0D]+"

# Cuts of a source's ranking; each is ordered by a task of its own.
RANK_BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: ``source_size``, ``target`` and its weight's place in the list.

    The targets sum to ``share`` of all sizes, in proportion to the weights
    (dealt to the sources by code point, null last, repeating), but none is
    above ``most`` times its source's size: the excess goes to the others.
    That is a water level: the target is the lower of the cap and weight x
    level, and the level is the largest one found when sources are capped one
    by one in the order in which they reach their caps.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = totals.select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("cap")
    )
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * float(share)
    level = (wanted - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    preference: str | None = None,
    seed: int = 17,
) -> DataFrame:
    """Columns ``key``, ``source``, ``size`` with ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix repeats the document, at most ``most``
    rounded up. ``preference`` names a column of relative weights that make
    some documents of a source likelier than others; without it they are all
    alike. A source's copies meet its target to within half the size of one
    document. Reruns return the same mix. Null sizes count as 0, a null source
    is a source of its own, and other columns are ignored.
    """
    liking = F.lit(1.0) if preference is None else F.greatest(F.coalesce(F.col(preference), F.lit(0.0)), F.lit(0.0))
    sizes = stored(
        docs.select(
            F.col(key),
            F.col("source"),
            F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
            liking.cast("double").alias("liking"),
        ),
        "sizes",
    )
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    liked = sizes.groupBy("source").agg(F.sum(F.col("liking") * F.col("size")).alias("liked"))
    rates = with_source(targets, liked).select(
        "source", "source_size", "target", F.try_divide("target", "liked").alias("rate")
    )
    expected = F.least(F.coalesce(F.col("rate") * F.col("liking"), F.lit(0.0)), F.lit(float(most)))
    chances = (
        with_source(sizes, rates)
        .withColumn("expected", expected)
        .withColumn("whole", F.floor("expected"))
        .withColumn("odds", (F.col("expected") - F.col("whole")) / (1 - F.col("expected") + F.col("whole")))
    )
    certain = stored(chances.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("certain")), "certain")
    # Uniform in (0, 1): 52 bits of a hash, at the middle of their interval.
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.col("size"), F.lit(seed)), 12) + 0.5) / float(1 << 52)
    rank = F.when(F.col("odds") > 0, draw / (1 - draw) / F.col("odds"))
    # Copies of documents without a rank are known already; they come last, spread over as many buckets.
    unranked = RANK_BUCKETS + F.pmod(F.xxhash64(F.col(key), F.col("size")), F.lit(RANK_BUCKETS))
    ranked = (
        with_source(chances, certain)
        .withColumn("rank", rank)
        .withColumn(BUCKET, F.coalesce(F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS), unranked))
        .withColumn("__source", F.xxhash64("source", F.col("source").isNull()))
    )
    order = [F.col("rank").asc_nulls_last(), F.col(key), F.col("size")]
    placed = with_running_total(ranked, "__source", order, F.col("size"), "before")
    room = F.col("target") - F.col("certain")
    more = F.col("rank").isNotNull() & (F.col("before") + F.col("size") / 2 <= room)
    return placed.select(
        key, "source", "size", "source_size", "target", (F.col("whole") + more.cast("long")).alias("copies")
    )


def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join one row per source to ``rows``; null matches null.

    The table of sources is sent to every task while its measured size allows
    it; beyond that Spark joins by shuffle and splits what is skewed.
    """
    right = per_source.withColumnRenamed("source", "__of")
    if broadcast_size_bound(right) <= DEFAULT_MAX_BROADCAST_BYTES:
        right = F.broadcast(right)
    return rows.join(right, F.col("source").eqNullSafe(F.col("__of"))).drop("__of")


def word_count(text: str = "text"):
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to 150% of their words, with sources weighted 3, 1, 2, repeating.

    ``taken`` counts the words the mix takes from a document, repeats included.
    """
    docs = documents(spark, root).select("doc_id", "source", word_count().alias("size"))
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with all its columns.

    Documents are told apart by ``key`` and text, so keys may be null or
    repeated; of rows that agree in both, one takes part. Documents that are not
    taken are left out.
    """
    digest = F.substring(F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)), 1, 16)
    one = F.struct(F.col(key).alias("id"), digest.alias("digest"))
    sizes = docs.select(one.alias("one"), "source", word_count(text).alias("size")).groupBy("one")
    sizes = stored(sizes.agg(F.min("source").alias("source"), F.min("size").alias("size"), F.count(F.lit(1)).alias("rows")), "words")
    taken = mix_sources(sizes, "one").where("copies > 0")
    taken = taken.select(F.col("one.id").alias("__id"), F.col("one.digest").alias("__of"), F.col("copies").cast("int").alias("__copies"))
    taken = stored(taken, "taken")
    if broadcast_size_bound(taken) <= DEFAULT_MAX_BROADCAST_BYTES // 4:
        taken = F.broadcast(taken)
    rows = docs.withColumn("__digest", digest)
    if sizes.where("rows > 1").limit(1).count():
        once = Window.partitionBy(key, "__digest").orderBy("source")
        rows = rows.withColumn("__once", F.row_number().over(once)).where("__once = 1")
    rows = rows.join(taken, F.col(key).eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__of")))
    return rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
