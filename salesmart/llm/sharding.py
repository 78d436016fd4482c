"""Placing documents on shards by a consistent-hash ring with bounded loads.

Every shard owns many positions of a ring and a document belongs to the shard
at its own hashed position. Shards have a capacity; what a full shard cannot
take continues clockwise to the next shard with room. Only the number of
documents per ring position reaches Spark's driver, and the ring's size is
fixed, so the walk around the ring costs the same for any table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

RING_BITS = 14
SHARDS = 40
#: Bytes that storing a document takes besides its text.
OVERHEAD = 16


def _mix(x: int) -> int:
    """A fixed 64-bit scrambling of an integer."""
    mask = (1 << 64) - 1
    x = (x + 0x9E3779B97F4A7C15) & mask
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & mask
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & mask
    return x ^ (x >> 31)


def ring_owners(shards: int, positions: int) -> list[int]:
    """The shard at each ring position: the one whose virtual node there hashes lowest."""
    return [min(range(shards), key=lambda s: _mix(_mix(p) ^ s)) for p in range(positions)]


def walk(counts: list[int], owners: list[int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs (position, first rank, end rank, shard, first slot) that place all documents within capacity.

    First every shard takes its own documents in ring order; what is left over
    moves clockwise from its position to the nearest shard with room.
    """
    load = [0] * len(capacity)
    runs, spare = [], []
    for p, n in enumerate(counts):
        s = owners[p]
        taken = min(n, capacity[s] - load[s])
        if taken:
            runs.append((p, 0, taken, s, load[s]))
            load[s] += taken
        if n > taken:
            spare.append((p, taken, n))
    ring = len(owners)
    for p, first, end in spare:
        step = 0
        while first < end:
            step += 1
            if step > ring:
                raise ValueError("capacities are smaller than the number of documents")
            s = owners[(p + step) % ring]
            taken = min(end - first, capacity[s] - load[s])
            if taken:
                runs.append((p, first, first + taken, s, load[s]))
                load[s] += taken
                first += taken
    return runs


def even_capacity(total: int, shards: int) -> list[int]:
    """Capacities that differ by at most one and add up to the total."""
    return [total // shards + (s < total % shards) for s in range(shards)]


def _position(bits: int):
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits).cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, ring_bits: int = RING_BITS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``docs`` needs doc_id and text. Shards hold numbers of documents at most
    one apart and slots count from 0 in each. A null text has size 16 and the
    checksum of no bytes. Repeated ids share a ring position, each row with a
    slot of its own, and so do null ids; an empty table gives no rows.
    """
    ring = 1 << ring_bits
    counts = [0] * ring
    for position, n in docs.select(_position(ring_bits).alias("p")).groupBy("p").count().collect():
        counts[position] = n
    runs = walk(counts, ring_owners(shards, ring), even_capacity(sum(counts), shards))
    return _place(docs, runs, ring_bits)


def _place(docs: DataFrame, runs: list[tuple], ring_bits: int) -> DataFrame:
    """Looks up each document's run by its position and its rank there."""
    by_position: dict[int, list[tuple]] = {}
    for p, first, end, shard, slot in runs:
        by_position.setdefault(p, []).append((end, shard, slot - first))
    spark = docs.sparkSession
    text = ";".join(
        f"{p}:" + ",".join(f"{end} {shard} {shift}" for end, shard, shift in sorted(found))
        for p, found in by_position.items()
    )
    table = (
        spark.range(1)
        .select(F.explode(F.split(F.lit(text), ";")).alias("line"))
        .where("line <> ''")
        .select(
            F.split_part("line", F.lit(":"), F.lit(1)).cast("int").alias("_p"),
            F.expr(
                "transform(split(split_part(line, ':', 2), ','), x -> struct("
                "cast(split_part(x, ' ', 1) as long) as end, cast(split_part(x, ' ', 2) as int) as shard,"
                " cast(split_part(x, ' ', 3) as long) as shift))"
            ).alias("_runs"),
        )
    )
    text_column = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text_column) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text_column.cast("binary")).alias("text_crc32"),
        _position(ring_bits).alias("_p"),
    )
    order = W.partitionBy("_p").orderBy("doc_id", "size", "text_crc32")
    ranked = rows.withColumn("_rank", (F.row_number().over(order) - 1).cast("long"))
    found = ranked.join(F.broadcast(table), "_p").withColumn(
        "_run", F.get(F.filter("_runs", lambda r: r["end"] > F.col("_rank")), F.lit(0))
    )
    return found.select(
        "doc_id", "size", "text_crc32", F.col("_run.shard").alias("shard"),
        (F.col("_rank") + F.col("_run.shift")).alias("slot"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 40 shards that hold equal numbers of documents."""
    placed = assign_shards(spark.read.parquet(f"{tables}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
