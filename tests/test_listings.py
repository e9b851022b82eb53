"""Bucket monitor semantics on small hand-built listings."""

import datetime as dt

import pytest

from riverbed.operators import listings

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

POLL_SCHEMA = "poll_id BIGINT, bucket STRING, prefix STRING, polled_at TIMESTAMP, status STRING"
LIST_SCHEMA = "poll_id BIGINT, key STRING, size_bytes BIGINT, etag STRING, last_modified TIMESTAMP"


def _polls(spark, rows):
    return spark.createDataFrame(
        [(pid, "b", "", T0 + dt.timedelta(hours=h), status) for pid, h, status in rows], POLL_SCHEMA)


def _listing(spark, rows):
    return spark.createDataFrame(
        [(pid, key, size, etag, T0) for pid, key, size, etag in rows], LIST_SCHEMA)


def _joined_rows(monkeypatch):
    """Listing rows that jobs pass on to be joined, a table for each job."""
    joined, key_sets = [], listings.key_sets
    monkeypatch.setattr(listings, "key_sets", lambda rows, *rest: joined.append(rows) or key_sets(rows, *rest))
    return joined


def test_rename_overwrite_failed_poll_and_empty_bucket(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "ok"), (3, 2, "error"), (4, 3, "ok"), (5, 4, "ok"), (6, 5, "ok")])
    rows = [(1, "a", 1, "e1"), (1, "b", 1, "e1"), (1, "b", 1, "e1"),
            (2, "a", 5, "e2"), (2, "c", 1, "e1"),          # a overwritten, b renamed to c
            (4, "a", 5, "e2"), (4, "c", 1, "e1"),          # unchanged after a failed poll
            (6, "A", 1, "e9")]                             # poll 5 lists nothing; case differs
    changes = sorted(tuple(r) for r in listings.listing_changes(polls, _listing(spark, rows))
                     .select("poll_id", "key", "change").collect())
    assert changes == [(2, "b", "removed"), (2, "c", "added"),
                       (5, "a", "removed"), (5, "c", "removed"), (6, "A", "added")]
    mods = [(r.poll_id, r.key, r.old_etag, r.new_etag)
            for r in listings.object_modifications(polls, _listing(spark, rows)).collect()]
    assert mods == [(2, "a", "e1", "e2")]


@pytest.mark.parametrize("span", [2, 128])
def test_modifications_join_only_overwritten_objects(spark, monkeypatch, span):
    monkeypatch.setattr(listings, "SPAN_POLLS", span)
    joined = _joined_rows(monkeypatch)
    polls = _polls(spark, [(p, p, "ok") for p in range(1, 7)])
    rows = [(p, key, p, etag) for p in range(1, 7) for key, etag in (("stays", "s"), ("stays", "s"), ("changes", f"e{p}"), (None, f"e{p}"))]
    # No etag differs from none; of a key listed twice, each version is compared.
    rows += [(1, "unknown", 1, None), (2, "unknown", 1, "u"), (3, "twice", 1, "a"), (4, "twice", 1, "a"), (4, "twice", 2, "b")]
    got = {tuple(r)[3:] for r in listings.object_modifications(polls, _listing(spark, rows)).collect()}
    assert got == {("changes", f"e{p - 1}", f"e{p}", p - 1, p) for p in range(2, 7)} | {("twice", "a", "b", 1, 2)}
    assert {r.key for r in joined[0].collect()} == {"changes", "twice", None}


@pytest.mark.parametrize("job", [listings.object_modifications, listings.object_lifetimes])
def test_listing_rows_are_never_broadcast(spark, scratch, job):
    _polls(spark, [(1, 0, "ok"), (2, 1, "ok")]).write.parquet(f"{scratch}/polls")
    _listing(spark, [(p, f"k{i}", 1, f"e{p}") for p in (1, 2) for i in range(3)]).write.parquet(f"{scratch}/listings")
    found = job(spark.read.parquet(f"{scratch}/polls"), spark.read.parquet(f"{scratch}/listings"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [poll_id#" in line and ", key#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert found.count() == 3


def test_quiet_runs_are_reported_once(spark):
    # quiet, quiet, changed, quiet, quiet after the baseline
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "ok"), (3, 2, "ok"), (4, 3, "ok"), (5, 4, "ok"), (6, 5, "ok")])
    rows = [(p, "k", 1, "e") for p in (1, 2, 3)] + [(p, "k2", 1, "e") for p in (4, 5, 6)]
    report = [(r.poll_id, r.status) for r in listings.change_report(polls, _listing(spark, rows)).collect()]
    assert report == [(2, "no_change"), (4, "changed"), (5, "no_change")]


def test_lifetimes_count_spans(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "ok"), (3, 2, "timeout"), (4, 3, "ok"), (5, 4, "ok")])
    rows = [(1, "k", 1, "e"), (2, "k", 1, "e"), (5, "k", 1, "e"), (4, "j", 1, "e")]
    got = {r.key: (r.n_polls, r.n_spans, r.present_at_end)
           for r in listings.object_lifetimes(polls, _listing(spark, rows)).collect()}
    assert got == {"k": (3, 2, True), "j": (1, 1, False)}


def test_snapshot_diff_requires_ok_polls(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "error"), (3, 2, "ok")])
    rows = [(1, "a", 1, "e"), (3, "b", 1, "e")]
    listing = _listing(spark, rows)
    diff = sorted(tuple(r) for r in listings.snapshot_diff(polls, listing, 1, 3).collect())
    assert diff == [("a", "removed"), ("b", "added")]
    swapped = sorted(tuple(r) for r in listings.snapshot_diff(polls, listing, 3, 1).collect())
    assert swapped == [("a", "added"), ("b", "removed")]
    assert listings.snapshot_diff(polls, listing, 1, 1).count() == 0
    with pytest.raises(ValueError):
        listings.snapshot_diff(polls, listing, 1, 2)
    with pytest.raises(ValueError):
        listings.snapshot_diff(polls, listing, 1, 42)


def test_snapshot_as_of_and_prefix(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 5, "ok")])
    rows = [(1, "logs/a", 1, "e"), (1, "x", 1, "e"), (2, "logs/b", 1, "e")]
    snap = listings.bucket_snapshot(polls, _listing(spark, rows), as_of=T0 + dt.timedelta(hours=1),
                                    key_prefix="logs/")
    assert [(r.key, r.poll_id) for r in snap.collect()] == [("logs/a", 1)]


def test_anomalies(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "error")])
    polls = polls.union(spark.createDataFrame([(3, "b", "in/", T0, "ok")], POLL_SCHEMA))
    rows = [(1, "a", 1, "e"), (1, "a", 1, "e"), (2, "b", 1, "e"), (3, "out", 1, "e"), (9, "z", 1, "e")]
    got = sorted(tuple(r) for r in listings.listing_anomalies(polls, _listing(spark, rows)).collect())
    assert got == [(1, "a", "duplicate", 2), (2, "b", "failed_poll", 1), (3, "out", "outside_prefix", 1),
                   (9, "z", "orphan_poll", 1)]


def test_law_previous_plus_added_minus_removed(spark, data_dir):
    from riverbed.sources.tables import read_bucket_listings, read_bucket_polls
    base = f"{data_dir}/sf0.01"
    polls, rows = read_bucket_polls(spark, base), read_bucket_listings(spark, base)
    seq = {r.poll_id: r.prev_poll_id for r in listings.poll_sequence(polls).collect()}
    sets = {}
    for r in rows.collect():
        if r.poll_id in seq:
            sets.setdefault(r.poll_id, set()).add(r.key)
    changes = {}
    for r in listings.listing_changes(polls, rows).collect():
        changes.setdefault(r.poll_id, {"added": set(), "removed": set()})[r.change].add(r.key)
    for pid, prev in seq.items():
        if prev is None:
            continue
        c = changes.get(pid, {"added": set(), "removed": set()})
        assert (sets.get(prev, set()) | c["added"]) - c["removed"] == sets.get(pid, set())


def test_detection_lag_against_python(spark, data_dir):
    from collections import defaultdict

    from riverbed.sources.tables import read_bucket_listings, read_bucket_polls
    base = f"{data_dir}/sf0.01"
    polls, rows = read_bucket_polls(spark, base), read_bucket_listings(spark, base)
    when = {r.poll_id: r.polled_at for r in polls.collect()}
    modified = {(r.poll_id, r.key): r.last_modified for r in rows.collect()}
    lags = defaultdict(list)
    for r in listings.listing_changes(polls, rows).where("change = 'added'").collect():
        lags[(r.bucket, r.prefix)].append((when[r.poll_id] - modified[(r.poll_id, r.key)]).total_seconds())
    for r in listings.detection_lag(polls, rows).collect():
        values = sorted(lags[(r.bucket, r.prefix)])
        assert r.n_added == len(values)
        assert abs(r.max_lag_seconds - values[-1]) < 1e-6
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - r.p50_lag_seconds) < 1e-6]
        assert ranks and min(abs(k - 0.5 * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_folder_usage_counts_markers_and_empty_names(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "ok"), (3, 2, "error")])
    rows = [(1, "old", 9, "e"), (2, "a/b/c", 1, "e"), (2, "a/b/c", 1, "e"), (2, "a/b/", 0, "e"), (2, "a//b", 2, "e"), (2, "top", 4, "e"),
            (2, "A/x\ny/z", 8, "e"), (2, "/lead", 16, "e")]
    got = {r.folder: (r.n_objects, r.total_bytes) for r in listings.folder_usage(polls, _listing(spark, rows)).collect()}
    assert got == {"": (6, 31), "a/": (3, 3), "a/b/": (2, 1), "a//": (1, 2), "A/": (1, 8), "A/x\ny/": (1, 8), "/": (1, 16)}


def test_folder_usage_of_an_empty_listing(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "ok")])
    assert listings.folder_usage(polls, _listing(spark, [(1, "a", 1, "e")])).count() == 0


def test_moves_gather_keys_of_one_content(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "timeout"), (3, 2, "ok"), (4, 3, "ok")])
    rows = [(1, "b", 1, "same"), (1, "a", 1, "same"), (1, "stays", 1, "copied"), (1, "gone", 1, "gone"), (1, "over", 1, "x"), (1, "away", 1, "y"),
            (3, "d", 1, "same"), (3, "c", 1, "same"), (3, "C", 1, "same"), (3, "stays", 1, "copied"), (3, "copy", 1, "copied"),
            (3, "over", 1, "y"),                 # overwritten by the content of a removed key: no new key has it
            (4, "e", 1, "same")]
    got = {(r.poll_id, r.etag): (r.old_keys, r.new_keys) for r in listings.object_moves(polls, _listing(spark, rows)).collect()}
    assert got == {(3, "same"): (["a", "b"], ["C", "c", "d"]), (4, "same"): (["C", "c", "d"], ["e"])}


@pytest.mark.parametrize("span", [2, 128])
def test_moves_join_only_keys_that_came_or_went(spark, monkeypatch, span):
    monkeypatch.setattr(listings, "SPAN_POLLS", span)
    joined = _joined_rows(monkeypatch)
    polls = _polls(spark, [(p, p, "ok") for p in range(1, 7)])
    rows = [(p, key, 1, etag) for p in range(1, 7) for key, etag in (("stays", "s"), ("stays", "s"), (f"name {p}", "m"))]
    got = {(r.poll_id, r.etag): (r.old_keys, r.new_keys) for r in listings.object_moves(polls, _listing(spark, rows)).collect()}
    assert got == {(p, "m"): ([f"name {p - 1}"], [f"name {p}"]) for p in range(2, 7)}
    assert {r.key for r in joined[0].collect()} == {f"name {p}" for p in range(1, 7)}


def test_moves_match_nothing_without_key_or_etag(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "ok"), (3, 2, "ok")])
    rows = [(1, "a", 1, None), (1, "b", 1, "x"), (2, "a", 1, "x"), (2, "a", 1, "x"), (3, "a", 1, None), (3, "c", 1, "x"),
            (1, None, 1, "n"), (2, None, 1, "n"), (1, "d", 1, None), (2, "e", 1, None)]
    got = {(r.poll_id, r.etag): (r.old_keys, r.new_keys) for r in listings.object_moves(polls, _listing(spark, rows)).collect()}
    assert got == {(2, "x"): (["b"], ["a"]), (3, "x"): (["a"], ["c"]), (2, "n"): ([], [])}


def test_files_are_late_after_the_marker_only(spark):
    polls = _polls(spark, [(1, 0, "ok"), (2, 1, "ok"), (3, 2, "error"), (4, 3, "ok"), (5, 4, "ok")])
    rows = [(1, "d/early", 1, "x"), (2, "d/_SUCCESS", 0, "m"), (2, "d/early", 1, "y"), (2, "d/back", 1, "x"), (2, "d/e/_SUCCESS", 0, "m"),
            (3, "d/unseen", 1, "x"), (4, "d/_SUCCESS", 0, "m2"), (4, "d/early", 1, "y"), (4, "d/e/deep", 1, "x"), (4, "dd/other", 1, "x"),
            # An overwritten file is late, one that only comes back isn't. Another folder's marker is a file.
            (5, "d/early", 1, "x"), (5, "d/back", 1, "x"), (5, "d/", 0, "x"), (5, "d/f/_SUCCESS", 0, "m"), (5, "x_SUCCESS", 0, "m")]
    got = {(r.folder, r.key): (r.completed_at - T0, r.late_at - T0) for r in listings.writes_after_success(polls, _listing(spark, rows)).collect()}
    hour = dt.timedelta(hours=1)
    assert got == {("d/", "d/early"): (hour, 4 * hour), ("d/", "d/"): (hour, 4 * hour), ("d/", "d/f/_SUCCESS"): (hour, 4 * hour),
                   ("d/", "d/e/deep"): (hour, 3 * hour), ("d/e/", "d/e/deep"): (hour, 3 * hour)}
