"""Native expressions against plain-Python definitions on many generated strings."""

import random
import re

from pyspark.sql import functions as F

from riverbed.functions.text import count_lines, extract_categories, is_hidden_path, split_lines

ALPHABET = ["a", "b", " ", "\n", "\r", "\r\n", "[[", "]]", "Category:", "[[Category:", "|", "\u0085", " ", "é"]


def _strings(seed, n=400, max_parts=12):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randrange(max_parts))) for _ in range(n)]


def _python_lines(body):
    if body == "":
        return []
    parts = re.split(r"\r\n|\n|\r", body)
    if re.search(r"(\r\n|\n|\r)\Z", body):
        parts = parts[:-1]
    return parts


def test_line_splitting_matches_python(spark):
    bodies = _strings(1)
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i INT, body STRING")
    got = {r.i: (r.lines, r.n) for r in df.select("i", split_lines("body").alias("lines"),
                                                 count_lines("body").alias("n")).collect()}
    for i, body in enumerate(bodies):
        assert got[i][0] == _python_lines(body), repr(body)
        assert got[i][1] == len(_python_lines(body)), repr(body)


def test_tag_extraction_matches_python_findall(spark):
    values = [v.replace("\n", " ").replace("\r", " ") for v in _strings(2, max_parts=20)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, value STRING")
    got = {r.i: r.tags for r in df.select("i", extract_categories("value").alias("tags")).collect()}
    for i, value in enumerate(values):
        assert got[i] == re.findall(r"\[\[Category:(.*?)\]\]", value), repr(value)


def test_hidden_paths(spark):
    paths = ["a/b.txt", "_SUCCESS", "a/_SUCCESS", "a/.x.crc", ".hidden/f", "a/_temporary/0/f", "a/b_c/d.e",
             "a.b/c", "dir/sub/x_.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "path STRING")
    got = {r.path: r.hidden for r in df.select("path", is_hidden_path("path").alias("hidden")).collect()}
    want = {p: any(seg.startswith(("_", ".")) for seg in p.split("/")) for p in paths}
    assert got == want
    assert F is not None
