"""Training shards that all match the corpus mixture, by proportional interleaving.

Texts are shuffled by a seeded hash and ranked within their source; the rank as a fraction
of the source's size places every source evenly along one line, which is then cut into
shards of equal row counts. Rankings number fixed slices of the order separately and
add the counts of the slices before, so no task ever sorts a whole source.

Copies of a text take one place on the line, so that at most one text at each cut is split. Only a
text with more copies than a shard holds is dealt row by row, and so fills no shard alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.session import materialize

SLICE_BITS = 12  # slices of a ranking, as leading bits of the hash that orders it
PART_BITS = 6    # the same for the copies of one text


def _leading(hashed: str, bits: int) -> Column:
    """The slice of a 64-bit hash, in the order of the hashes."""
    return F.shiftright(hashed, 64 - bits)


def _counted_before(rows: DataFrame, groups: list[str], slices: str, order: list[str], weight: Column, name: str) -> DataFrame:
    """Add the total ``weight`` of the rows before each row, per group in the order of (slices, order)."""
    keys = [*groups, slices]
    before = (Window.unboundedPreceding, -1)
    slice_order = Window.partitionBy(*groups).orderBy(slices).rowsBetween(*before)
    offsets = (rows.groupBy(*keys).agg(F.sum(weight).alias("weight"))
               .select(*keys, F.coalesce(F.sum("weight").over(slice_order), F.lit(0)).alias("offset")))
    place = F.coalesce(F.sum(weight).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*before)), F.lit(0))
    return rows.withColumn("place", place).join(offsets, keys).withColumn(name, F.col("place") + F.col("offset")).drop(
        "place", "offset")


def mixture_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all documents into ``shards`` shards of equal row counts and equal mixture.

    Returns (doc_id, size, text_crc32, shard, slot): ``size`` is the UTF-8 length of the
    text plus 16, ``slot`` numbers a shard's rows from 0. Counts differ by one at most. Copies
    of a text share a shard unless a cut falls between them or they outnumber a shard; a text
    with copies in several sources counts for the source of one of them. A
    null text counts as empty, a null source as the empty source. The result depends only on
    the rows and the seed; rows equal in source, text and id are interchangeable.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("stratum"),
        (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), text).alias("by_text"), F.xxhash64(F.lit(seed), "doc_id").alias("by_id")), "shards")
    total = rows.count()
    # Fewer texts than shards can have more copies than a shard has rows.
    crowds = rows.groupBy("by_text").count().where(F.col("count") * shards > max(total, shards)).select("by_text", F.lit(True).alias("crowd"))
    rows = (rows.join(F.broadcast(crowds), "by_text", "left")
            .withColumn("at", F.when(F.col("crowd"), F.col("by_id")).otherwise(F.col("by_text"))).drop("crowd"))
    units = materialize(rows.groupBy("by_text", "at").agg(
        F.count("*").alias("copies"), F.min(F.struct("by_id", "stratum"))["stratum"].alias("stratum"))
        .withColumn("slice", _leading("at", SLICE_BITS)), "units")
    ranked = _counted_before(units, ["stratum"], "slice", ["at", "by_text"], F.col("copies"), "rank")
    sizes = units.groupBy("stratum").agg(F.sum("copies").alias("rows_of_stratum"))
    # A phase of its own keeps sources of one or two rows from piling up in the middle.
    phase = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / F.lit(1 << 20)
    spread = (ranked.join(sizes, "stratum")
              .withColumn("fraction", (F.col("rank") + phase * F.col("copies")) / F.col("rows_of_stratum"))
              .withColumn("slice", F.floor(F.col("fraction") * (1 << SLICE_BITS))))
    line = _counted_before(spread, [], "slice", ["fraction", "stratum", "at", "by_text"], F.col("copies"), "start")
    numbered = _counted_before(rows.withColumn("part", _leading("by_id", PART_BITS)), ["by_text", "at"], "part",
                               ["by_id", "doc_id", "stratum"], F.lit(1), "nth")
    placed = (numbered.join(line.select("by_text", "at", "start"), ["by_text", "at"])
              .withColumn("position", F.col("start") + F.col("nth")))
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("position") - first).cast("long"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def training_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards of ``documents`` with equal row counts and the corpus mixture in each."""
    return mixture_shards(read_corpus(spark, base_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
