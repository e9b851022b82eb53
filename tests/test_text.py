"""Category extraction, pages and approximate category statistics."""

from collections import Counter

from pyspark.sql import functions as F

from riverbed.operators import categories
from riverbed.sources.tables import read_dump_lines


def _lines(spark, values, dump_file="d.xml"):
    return spark.createDataFrame([(dump_file, i + 1, v) for i, v in enumerate(values)],
                                 "dump_file STRING, line_no BIGINT, value STRING")


def test_tag_rules(spark):
    rows = [
        "[[Category:A]] x [[Category:A]]",
        "[[Category:A|key]]",
        "[[Category: A ]]",
        "[[Category:]]",
        "[[category:A]] [[:Category:B]] [[CATEGORY:C]] [[Category:D",
        "[[Category:A [[Category:B]]",
        "[[Category:X Y]] [[Category:P\u0085Q]]",
        "[[Category:split",
        "over]]",
        None,
    ]
    got = {r.line_no: r.categories for r in categories.line_categories(_lines(spark, rows)).collect()}
    assert got[1] == ["A", "A"]
    assert got[2] == ["A|key"]
    assert got[3] == [" A "]
    assert got[4] == [""]
    assert got[5] == []
    assert got[6] == ["A [[Category:B"]
    assert got[7] == ["X Y", "P\u0085Q"]
    assert got[8] == [] and got[9] == []


def test_lowercase_and_link_tags_do_not_match(spark):
    rows = ["[[category:A]]", "[[:Category:B]]", "[[CATEGORY:C]]", "[[Category:D"]
    got = [r.categories for r in categories.line_categories(_lines(spark, rows)).orderBy("line_no").collect()]
    assert got == [[], [], [], []]


def test_top_categories_ties_and_limit(spark):
    rows = ["[[Category:b]][[Category:a]]", "[[Category:c]]", "[[Category:a]][[Category:b]]"]
    top = [tuple(r) for r in categories.top_categories(_lines(spark, rows), k=2).collect()]
    assert top == [("a", 2), ("b", 2)]


def test_pages_need_a_closing_line_and_copies_count(spark):
    rows = ["<mediawiki>", "  <page>", "<title>One</title>", "<id>7</id>", "<id>99</id>",
            "[[Category:X]][[Category:Y]]", "  </page>",
            "[[Category:Outside]]",
            "<page>", "<title>Broken</title>", "<id>8</id>", "[[Category:Z]]",
            "<page>", "<title>One again</title>", "<id>7</id>", "[[Category:Y]][[Category:W]]", "</page>"]
    pages = {r.page_id: r for r in categories.page_categories(_lines(spark, rows)).collect()}
    assert set(pages) == {7, 8}
    assert pages[8].categories == ["W", "Y", "Z"]  # up to the closing line of the next page
    assert pages[7].n_copies == 2
    assert pages[7].title == "One"
    assert pages[7].categories == ["W", "X", "Y"]
    counts = dict(categories.category_page_counts(_lines(spark, rows)).collect())
    assert counts == {"W": 2, "X": 1, "Y": 2, "Z": 1}
    pairs = {(r.cat_a, r.cat_b): r.n_pages for r in categories.category_cooccurrence(_lines(spark, rows)).collect()}
    assert pairs == {("W", "X"): 1, ("W", "Y"): 2, ("W", "Z"): 1, ("X", "Y"): 1, ("Y", "Z"): 1}


def test_pages_spanning_many_line_buckets(spark):
    body = ["<page>", "<id>5</id>"] + ["filler"] * 2500 + ["[[Category:Far]]", "</page>"]
    tags = categories.pages(_lines(spark, body))[1].collect()
    assert [(r.page_id, r.category) for r in tags] == [(5, "Far")]


def test_frequent_and_distinct_categories_within_bounds(spark, data_dir):
    lines = read_dump_lines(spark, f"{data_dir}/sf0.01")
    true = Counter(r.category for r in categories.category_occurrences(lines).collect())
    n = sum(true.values())
    for tracked, error in ((10000, 0.001 * n), (800, 3.5 / 800 * n)):
        got = {r.category: r.est_count for r in categories.frequent_categories_approx(lines, tracked=tracked).collect()}
        for cat, c in true.items():
            if c >= 0.01 * n:
                assert cat in got
        for cat, est in got.items():
            assert true[cat] >= 0.005 * n
            assert abs(est - true[cat]) <= error
    d = categories.distinct_categories_approx(lines).first().n_categories
    assert abs(d - len(true)) <= 0.05 * len(true)


def test_text_scan_keeps_blank_and_repeated_lines(spark, data_dir):
    lines = read_dump_lines(spark, f"{data_dir}/sf0.01")
    assert lines.count() == lines.select("dump_file", "line_no").distinct().count()
    assert lines.where(F.col("value") == "").count() > 0


def test_page_boundaries_across_small_line_buckets(spark):
    rows = ["<page>", "<id>1</id>", "[[Category:A]]", "</page>", "x", "<page>", "<id>2</id>", "x", "x",
            "[[Category:B]]", "</page>", "<page>", "<id>3</id>", "[[Category:C]]"]
    spans = sorted(tuple(r) for r in categories.page_spans(_lines(spark, rows), bucket=2)
                   .select("start", "end").collect())
    assert spans == [(1, 4), (6, 11)]


def test_python_extractor_agrees_with_native(spark, data_dir):
    from riverbed.functions.text import python_category_extractor
    lines = read_dump_lines(spark, f"{data_dir}/sf0.01")
    native = {tuple(r) for r in categories.category_counts(lines).collect()}
    python = {tuple(r) for r in categories.category_counts(lines, python_category_extractor()).collect()}
    assert native == python


def test_read_lines_round_trip(spark, scratch):
    import os
    os.makedirs(f"{scratch}/objects")
    with open(f"{scratch}/objects/a.txt", "w", newline="") as f:
        f.write("one\n\ntwo [[Category:T]]\r\nthree")
    from riverbed.sources.text import read_lines
    got = [r.value for r in read_lines(spark, f"{scratch}/objects").collect()]
    assert sorted(got) == sorted(["one", "", "two [[Category:T]]", "three"])


def test_titles_keep_line_separator_characters(spark):
    rows = ["<page>", "<title>A B\rC</title>", "<id>3</id>", "</page>"]
    pages = categories.page_categories(_lines(spark, rows)).collect()
    assert [(r.page_id, r.title) for r in pages] == [(3, "A B\rC")]


def test_articles_keep_their_text_across_line_buckets(spark):
    body = [f"line {i}" if i % 7 else "" for i in range(3000)]
    rows = ["<page>", "<title>Long &amp; old</title>", "<id>5</id>", '<text xml:space="preserve">first ', *body, " last</text>", "</page>",
            " <page> ", "<id>6</id>", "<id>7</id>", "<text", "bytes='1'>x</text> y</text>", "</page>",
            "<page>", "<title>No id</title>", "<text>z</text>", "</page>",
            "<page>", "<title></title>", "<id>8</id>", "<text>never closed", "</page>",
            "<page>", "<title>Copy</title>", "<id>5</id>", "<text>copy</text>", "</page>"]
    lines = _lines(spark, rows).unionByName(_lines(spark, ["<page>", "<id>6</id>", "</page>"], "c.xml"))
    got = {r.page_id: (r.title, r.text, r.dump_file) for r in categories.articles(lines.repartition(7)).collect()}
    assert got == {5: ("Long &amp; old", "\n".join(["first ", *body, " last"]), "d.xml"), 6: (None, None, "c.xml"), 8: ("", None, "d.xml")}


def test_links_between_pages(spark):
    rows = ["<page>", "<title>Target page</title>", "<id>1</id>", "[[target_page#part|shown]] [[ :Category:X ]] [[:category:y]]", "</page>",
            "<page>", "<id>2</id>", "[[Target page]] [[Target_page]] [[Category:X]] [[category:Z]] [[#here]] [[|]] [[_]] [[ßa]] [[a[[éb]]", "</page>",
            "<page>", "[[Target page]]", "</page>", "[[Outside]]"]
    got = {r.target: (r.n_pages, r.has_page) for r in categories.page_link_counts(_lines(spark, rows)).collect()}
    assert got == {"Target page": (2, True), "Category:X": (1, False), "Category:y": (1, False), "ßa": (1, False), "Éb": (1, False)}
