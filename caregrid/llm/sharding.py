"""Sharding by a permutation-filled lookup table.

Each shard walks the slots of a table of prime size in an order of its own, and
the shards take turns claiming the next free slot. Every shard ends up with the
same number of slots, give or take one, and when a shard is added or removed
few slots change hands. A document's hash picks its slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number of each slot. ``slots`` must be prime, so that every
    step length visits all slots."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct and no more than the slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id",
                  slots: int = SLOTS) -> DataFrame:
    """``docs`` with a column ``shard``, replacing one of that name.

    Equal keys share a shard, NULL keys too; spread a key with very many rows
    by naming a finer key. The lookup table has ``slots`` rows whatever the
    data, so it is broadcast, and no document is moved.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, slots))], "slot int, shard string")
    placed = docs.select(F.struct("*").alias("_row"),
                         F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int").alias("slot"))
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() != "shard"]
    return placed.join(F.broadcast(table), "slot").select(*kept, "shard")


def write_shards(docs: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write documents with their ``shard`` as a folder of Parquet files per
    shard. More files per shard spread a large shard over more tasks."""
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"]), F.lit(files_per_shard))
    docs.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document: doc_id, shard."""
    return assign_shards(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id"))
