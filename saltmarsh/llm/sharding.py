"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a
table of the ring. Growing from ``n`` to ``n + 1`` shards moves about one key
in ``n + 1``, and only into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.ranking import BUCKET, with_running_total
from saltmarsh.llm.storage import documents, stored

# Jumps taken for every key; only a key that needs more walks on. A key jumps about ln(shards) times.
COMMON_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of ``key``.

    From shard ``b`` a key jumps ahead to ``floor((b + 1) / r)`` with ``r``
    uniform in (0, 1], until it would land beyond the last shard. The random
    number of each jump hashes the key and the jump's number, so both counts
    of shards see the same jumps. Null keys share one shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1).cast("double") / F.lit(float(1 << 31))
        ahead = F.least(F.floor((state["next"] + 1) / r), F.lit(shards)).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), ahead.alias("next"))
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    common = min(shards, COMMON_JUMPS)
    state = F.aggregate(F.sequence(F.lit(1), F.lit(common)), start, jump)
    if shards > common:
        rest = F.sequence(F.lit(common + 1), F.lit(shards))
        state = F.when(state["next"] >= shards, state).otherwise(F.aggregate(rest, state, jump))
    return state["at"].cast("int")


def assign_shards(df: DataFrame, key: str = "doc_id", shards: int = 16) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, 2, ... in each shard) and ``grown_shard`` (with one shard more).

    All other columns pass through; input columns with these three names are
    replaced. Equal keys share a shard, repeated rows get a slot each, and an
    empty table stays empty. A slot is the row's place in the stored order, so
    a shard of any size is numbered by many tasks.
    """
    rows = df.drop("shard", "slot", "grown_shard")
    rows = stored(
        rows.withColumns(
            {
                "shard": jump_shard(F.col(key), shards),
                "grown_shard": jump_shard(F.col(key), shards + 1),
                BUCKET: F.spark_partition_id(),
                "__row": F.monotonically_increasing_id(),
            }
        ),
        "shards",
    )
    return with_running_total(rows, "shard", [F.col("__row")], F.lit(1), "slot").drop("__row")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Put every document into one of 16 shards by its id, for parallel readers.

    ``size`` is the text's bytes plus one; ``text_crc32`` lets a reader check
    the text it finds in the shard. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
