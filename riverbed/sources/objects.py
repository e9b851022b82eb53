"""Listing a live object store (or any Arrow-supported file system) from executors.

A listing must hold every key under the prefix, compared by name only: zero-byte
objects, folder markers and names starting with '_' or '.' included, which is why
Spark's own file sources (which skip hidden names and empty files) are not used.
A task walks down from its folders until it has seen its share of entries and hands back the
folders still to open, which are then spread over all tasks, so neither the driver nor
one task ever walks a whole bucket, and deep folders take no round each.

File systems show a store's folder markers (keys that end in '/') as folders, and list one folder
in one task. Where such keys count, or a folder holds very many, read the store's own inventory.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import materialize

LISTING_SCHEMA = "key STRING, size_bytes BIGINT, etag STRING, last_modified TIMESTAMP"
SHARE = 10_000  # entries that a task sees before it hands back the rest


def _etag(info: fs.FileInfo) -> str | None:
    """A tag that changes when an object is overwritten: modification time and size in hex.

    Arrow does not pass on the store's own tags.
    """
    return f"{info.mtime_ns:x}-{info.size or 0:x}" if info.mtime_ns is not None else None


def _walk(root: str, prefix: str, share: int):
    """Per-partition function: files found below the given folders, and folders still to open."""
    top = prefix.rpartition("/")[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for batch in batches:
            waiting, seen = list(batch["folder"]), 0
            rows = []
            while waiting and seen < share:
                folder = waiting.pop()
                # The prefix's own folder need not exist; a root or another folder that vanished is a failure.
                infos = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=folder == top != ""))
                seen += len(infos) + 1
                for info in infos:
                    key = info.path[len(base) + 1:]
                    if not key.startswith(prefix):
                        continue
                    if info.type == fs.FileType.Directory:
                        waiting.append(key)
                    else:
                        mtime = info.mtime if isinstance(info.mtime, dt.datetime) else None
                        rows.append((key, info.size, _etag(info), mtime, False))
            rows += [(folder, None, None, None, True) for folder in waiting]
            yield pd.DataFrame(rows, columns=["key", "size_bytes", "etag", "last_modified", "is_folder"]).astype(
                {"size_bytes": "Int64", "last_modified": "datetime64[us, UTC]"})
    return run


def list_objects(spark: SparkSession, root: str, prefix: str = "", share: int = SHARE) -> DataFrame:
    """Every key below ``root`` that starts with ``prefix`` (a plain string prefix).

    Only folders that can hold such keys are opened. An empty store gives no rows; a failing
    listing raises rather than returning a partial or empty listing, so it can never look
    like a mass deletion.
    """
    filesystem, base = fs.FileSystem.from_uri(root)
    if filesystem.get_file_info([base])[0].type == fs.FileType.NotFound:
        raise FileNotFoundError(root)
    tasks = spark.sparkContext.defaultParallelism * 4
    folders = spark.createDataFrame([(prefix.rpartition("/")[0],)], "folder STRING")
    found = spark.createDataFrame([], LISTING_SCHEMA)
    while not folders.isEmpty():
        walked = materialize(folders.repartition(tasks, "folder").mapInPandas(
            _walk(root, prefix, share), f"{LISTING_SCHEMA}, is_folder BOOLEAN"), "listing")
        found = found.unionByName(walked.where("NOT is_folder").drop("is_folder"))
        folders = walked.where("is_folder").select(F.col("key").alias("folder"))
    return found


def inventory_objects(spark: SparkSession, manifest: str, root: str, prefix: str = "") -> DataFrame:
    """Every key that starts with ``prefix`` in an S3 inventory, folder markers included.

    ``manifest`` is the inventory's ``manifest.json``, ``root`` the place of the bucket that holds its
    files (CSV, ORC or Parquet), which all tasks read together. Old versions and deleted objects are left out.
    """
    described = json.loads(spark.read.text(manifest, wholetext=True).first()["value"])
    files, kind = [f"{root}/{file['key']}" for file in described["files"]], described["fileFormat"].lower()
    if not files:
        return spark.createDataFrame([], LISTING_SCHEMA)
    if kind == "csv":
        names = [name.strip() for name in described["fileSchema"].split(",")]
        rows = spark.read.schema(", ".join(f"`{name}` STRING" for name in names)).csv(files, escape='"')
    else:
        rows = spark.read.format(kind).load(files)
    # The formats write the same names as LastModifiedDate and last_modified_date.
    rows = rows.toDF(*[name.replace("_", "").lower() for name in rows.columns])
    if kind == "csv":
        rows = rows.withColumn("key", F.url_decode("key"))
    for column, wanted in (("islatest", True), ("isdeletemarker", False)):
        if column in rows.columns:
            rows = rows.where(F.col(column).cast("boolean") == wanted)
    return rows.where(F.col("key").startswith(prefix)).select(
        "key", F.col("size").cast("bigint").alias("size_bytes"), "etag", F.col("lastmodifieddate").cast("timestamp").alias("last_modified"))


def capture_listing(spark: SparkSession, root: str, bucket: str, prefix: str, poll_id: int,
                    polls_dir: str, listings_dir: str, inventory: str | None = None) -> tuple[DataFrame, DataFrame]:
    """List ``root`` now and store it as a new poll with its listing.

    The listing is written first and the poll row last, so a reader never sees a poll
    whose listing is missing; a failed listing stores a poll with status 'error' and
    no listing rows.
    """
    poll, listing = poll_bucket(spark, root, bucket, prefix, poll_id, inventory)
    if poll.first()["status"] == "ok":
        listing.write.mode("append").parquet(listings_dir)
        listing = spark.read.schema(listing.schema).parquet(listings_dir).where(F.col("poll_id") == poll_id)
    poll.write.mode("append").parquet(polls_dir)
    return poll, listing


def poll_bucket(spark: SparkSession, root: str, bucket: str, prefix: str, poll_id: int,
                inventory: str | None = None) -> tuple[DataFrame, DataFrame]:
    """List ``root`` now: the poll, and its listing, which is empty if the poll's status is 'error'.

    With the manifest of an ``inventory`` whose files are in ``root``, that is the listing.
    """
    polled_at = dt.datetime.now(dt.timezone.utc)
    try:
        if inventory:
            listing = materialize(inventory_objects(spark, inventory, root, prefix), "listing")
        else:
            listing = list_objects(spark, root, prefix)
        status = "ok"
    except Exception:
        # Stores fail in many ways; none of them may pass for an empty bucket or end a monitor.
        listing, status = spark.createDataFrame([], LISTING_SCHEMA), "error"
    poll = spark.createDataFrame([(poll_id, bucket, prefix, polled_at, status)],
                                 "poll_id BIGINT, bucket STRING, prefix STRING, polled_at TIMESTAMP, status STRING")
    return poll, listing.select(F.lit(poll_id).cast("bigint").alias("poll_id"), "*")
