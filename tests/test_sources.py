"""Sources: live object listing and the graph reader."""

import json
import os
from unittest.mock import MagicMock

import pandas as pd
import pytest

from riverbed.sources import objects
from riverbed.sources.graph import read_graph
from riverbed.sources.objects import capture_listing, inventory_objects, list_objects
from riverbed.streaming.topic_streams import kafka_source


def test_listing_keeps_hidden_empty_and_nested_objects(spark, scratch):
    root = f"{scratch}/bucket"
    files = {"_SUCCESS": b"", ".hidden": b"x", "a/b/c.txt": b"abc", "a/zero": b"", "logs/2026/x.log": b"12",
             "logs/y name é.txt": b"1"}
    for key, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with open(f"{root}/{key}", "wb") as f:
            f.write(data)
    got = {r.key: r.size_bytes for r in list_objects(spark, root).collect()}
    assert got == {k: len(v) for k, v in files.items()}
    prefixed = {r.key for r in list_objects(spark, root, prefix="logs/2").collect()}
    assert prefixed == {"logs/2026/x.log"}
    plain_prefix = {r.key for r in list_objects(spark, root, prefix="a").collect()}
    assert plain_prefix == {"a/b/c.txt", "a/zero"}


def test_deep_folders_and_small_shares(spark, scratch):
    keys = {"/".join(["d"] * depth + [f"f{depth}"]) for depth in range(1, 40)}
    for key in keys:
        os.makedirs(os.path.dirname(f"{scratch}/{key}"), exist_ok=True)
        with open(f"{scratch}/{key}", "wb"):
            pass
    assert {r.key for r in list_objects(spark, scratch).collect()} == keys
    assert {r.key for r in list_objects(spark, scratch, share=30).collect()} == keys


def test_empty_store_lists_nothing(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    assert list_objects(spark, f"{scratch}/empty").count() == 0


def test_listing_opens_only_folders_of_the_prefix(spark, scratch):
    for key in ("in/2026/a", "in/2025/b", "out/c"):
        os.makedirs(os.path.dirname(f"{scratch}/{key}"), exist_ok=True)
        with open(f"{scratch}/{key}", "wb") as f:
            f.write(b"x")
    # Opening a folder that links to itself would never end.
    os.symlink(f"{scratch}/out", f"{scratch}/out/loop")
    assert [r.key for r in list_objects(spark, scratch, prefix="in/2026").collect()] == ["in/2026/a"]
    assert list_objects(spark, scratch, prefix="none/x").count() == 0


def test_overwritten_objects_get_another_etag(spark, scratch):
    tags = set()
    for time in (1_000, 2_000):
        with open(f"{scratch}/a", "wb") as f:
            f.write(b"x")
        os.utime(f"{scratch}/a", (time, time))
        tags.add(list_objects(spark, scratch).first().etag)
    assert len(tags) == 2 and None not in tags


def test_inventory_lists_folder_markers_and_current_versions(spark, scratch):
    # A made-up inventory: bucket, key, latest, deleted, size, time, tag. CSV keys are URL-encoded.
    rows = [("b", "in/", "true", "false", "0", "2026-01-01T00:00:00.000Z", "t0"), ("b", "in/a+b%2Fc", "true", "false", "7", "2026-01-02T00:00:00.000Z", "t1"),
            ("b", "in/old", "false", "false", "1", "2026-01-01T00:00:00.000Z", "t2"), ("b", "in/gone", "true", "true", "", "2026-01-03T00:00:00.000Z", ""),
            ("b", "out/x//", "true", "false", "0", "2026-01-01T00:00:00.000Z", "t3")]
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/1.csv", "w") as f:
        f.writelines(",".join(f'"{value}"' for value in row) + "\n" for row in rows)
    described = {"fileFormat": "CSV", "fileSchema": "Bucket, Key, IsLatest, IsDeleteMarker, Size, LastModifiedDate, ETag", "files": [{"key": "files/1.csv"}]}
    manifest = f"{scratch}/manifest.json"
    with open(manifest, "w") as f:
        json.dump(described, f, indent=1)
    assert {r.key: (r.size_bytes, r.etag) for r in inventory_objects(spark, manifest, scratch).collect()} == {
        "in/": (0, "t0"), "in/a b/c": (7, "t1"), "out/x//": (0, "t3")}
    poll, listing = capture_listing(spark, scratch, "b", "in", 4, f"{scratch}/polls", f"{scratch}/listings", manifest)
    assert poll.first().status == "ok" and {r.key for r in listing.collect()} == {"in/", "in/a b/c"}
    os.remove(f"{scratch}/files/1.csv")
    assert capture_listing(spark, scratch, "b", "in", 5, f"{scratch}/polls", f"{scratch}/listings", manifest)[0].first().status == "error"


def test_failed_first_capture_is_an_error_poll(spark, scratch):
    _, listing = capture_listing(spark, f"{scratch}/missing", "b", "", 1, f"{scratch}/polls", f"{scratch}/listings")
    assert listing.count() == 0
    assert spark.read.parquet(f"{scratch}/polls").first().status == "error"


def test_graph_reader_takes_any_format(spark, data_dir, scratch):
    nodes = spark.read.parquet(f"{data_dir}/sf0.001/graph_nodes.parquet")
    edges = spark.read.parquet(f"{data_dir}/sf0.001/graph_edges.parquet")
    nodes.write.json(f"{scratch}/nodes")
    edges.write.json(f"{scratch}/edges")
    got_nodes, got_edges = read_graph(spark, f"{scratch}/nodes", f"{scratch}/edges", fmt="json")
    assert got_nodes.count() == nodes.count()
    assert got_edges.count() == edges.count()
    assert got_nodes.schema["labels"].dataType.simpleString() == "array<string>"


def test_topic_reader_subscribes_from_the_given_offsets():
    reader = MagicMock()
    reader.readStream.format.return_value = reader.option.return_value = reader
    kafka_source(reader, "broker:9092", "app.messages", "earliest")
    reader.readStream.format.assert_called_once_with("kafka")
    assert dict(call.args for call in reader.option.call_args_list) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "app.messages", "startingOffsets": "earliest"}
    reader.load.assert_called_once_with()


def test_root_that_vanishes_during_a_listing_is_a_failure(scratch):
    top = pd.DataFrame({"folder": [""]})
    assert [len(rows) for rows in objects._walk(scratch, "", 10)(iter([top]))] == [0]
    with pytest.raises(FileNotFoundError):
        list(objects._walk(f"{scratch}/gone", "", 10)(iter([top])))
