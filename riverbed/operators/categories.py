"""Wiki dump text: category tags, their rankings and the pages they belong to.

Tag extraction is the native ``regexp_extract_all`` expression, so the scan,
extraction, explode and partial count run in one generated stage and only
(category, partial count) pairs are shuffled.

Pages are runs of lines between a '<page>' line and the next '</page>' line of the
same dump file. Instead of a window over whole dump files (one task per file), the
page boundaries are found on the marker lines only, and the few lines that matter
(ids, titles and tag lines) are assigned to pages by an equi-join on
(dump_file, line bucket) followed by a range check, so no task ever holds more
than one bucket of lines per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.text import extract_categories
from riverbed.session import materialize

LINE_BUCKET = 1024

# DuckDB: one row per tag occurrence of every dump line.
TAGS_CTE = r"""
tags AS (
  SELECT dump_file, line_no, unnest(regexp_extract_all(value, '\[\[Category:([^\n]*?)\]\]', 1)) AS category
  FROM dump_lines)
"""


def line_categories(lines: DataFrame) -> DataFrame:
    """Each line's tags as an ordered list (empty when it has none)."""
    return lines.select("dump_file", "line_no", extract_categories("value").alias("categories"))


LINE_CATEGORIES_SQL = r"""
SELECT dump_file, line_no, regexp_extract_all(value, '\[\[Category:([^\n]*?)\]\]', 1) AS categories
FROM dump_lines
"""


def category_occurrences(lines: DataFrame, extractor=extract_categories) -> DataFrame:
    """One row per tag occurrence.

    ``extractor`` maps the line column to an array of tags; the default is the native
    pattern extraction, and any other ``Column -> Column`` function (a different
    pattern, or a user-defined function) can be passed in its place.
    """
    return lines.select(F.explode(extractor(F.col("value"))).alias("category"))


def category_counts(lines: DataFrame, extractor=extract_categories) -> DataFrame:
    """Occurrences per distinct category (the full histogram)."""
    return category_occurrences(lines, extractor).groupBy("category").agg(F.count("*").alias("count"))


CATEGORY_COUNTS_ALL_SQL = f"""
WITH {TAGS_CTE}
SELECT category, count(*) AS count FROM tags GROUP BY category
"""


def top_categories(lines: DataFrame, k: int = 50, extractor=extract_categories) -> DataFrame:
    """The ``k`` most frequent categories, ties by category in code point order.

    Planned as a partial and final count followed by a top-k that keeps only ``k``
    rows per partition.
    """
    return category_counts(lines, extractor).orderBy(F.desc("count"), "category").limit(k)


TOP_CATEGORIES_SQL = f"""
WITH {TAGS_CTE}
SELECT category, count(*) AS count FROM tags GROUP BY category ORDER BY count DESC, category LIMIT 50
"""


def distinct_categories_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct category strings.

    ``rsd`` = 1% puts the required 5% bound at five standard deviations; below a few
    thousand distinct values the sketch counts exactly.
    """
    return category_occurrences(lines).agg(
        F.approx_count_distinct("category", rsd).cast("bigint").alias("n_categories"))


DISTINCT_CATEGORIES_EXACT_SQL = f"""
WITH {TAGS_CTE}
SELECT count(DISTINCT category) AS n_categories FROM tags
"""


def frequent_categories_approx(lines: DataFrame, support: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Categories holding at least ``support`` of all tag occurrences, with estimated counts.

    Spark's frequent-items sketch tracks ``tracked`` categories; an estimate is at most
    3.5 / ``tracked`` of all occurrences above the true count, never below it. So every category
    at or above the support appears, and none that is below it by more than that error.
    """
    # Room for all categories that an estimate can lift to the support.
    most = min(tracked, int(2 / support) + 1)
    top = category_occurrences(lines).agg(F.count("*").alias("total"),
                                          F.expr(f"approx_top_k(category, {most}, {tracked})").alias("top"))
    return (top.select("total", F.explode("top").alias("one")).where(F.col("one.count") >= support * F.col("total"))
            .select(F.col("one.item").alias("category"), F.col("one.count").alias("est_count")))


FREQUENT_CATEGORIES_EXACT_SQL = f"""
WITH {TAGS_CTE}
SELECT category, count(*) AS est_count FROM tags GROUP BY category
HAVING count(*) >= 0.01 * (SELECT count(*) FROM tags)
"""


def page_spans(lines: DataFrame, bucket: int = LINE_BUCKET) -> DataFrame:
    """(dump_file, start, end) of every page: a '<page>' line and the next '</page>' line.

    A page without its own closing line runs on to that of a later page. Only marker lines
    take part, and the closing line is found in two levels so no window spans a whole
    dump file: inside buckets of ``bucket`` line numbers, and beyond the bucket from a
    per-file window over bucket summaries (one row per bucket holding markers).
    """
    marks = (lines.select("dump_file", "line_no", F.trim("value").alias("mark"))
             .where(F.col("mark").isin("<page>", "</page>"))
             .withColumn("b", F.floor(F.col("line_no") / bucket)))
    closing = F.when(F.col("mark") == "</page>", F.col("line_no"))
    inner = Window.partitionBy("dump_file", "b").orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)
    local = marks.select("dump_file", "b", "line_no", "mark", F.first(closing, ignorenulls=True).over(inner).alias("end"))
    following = Window.partitionBy("dump_file").orderBy("b").rowsBetween(1, Window.unboundedFollowing)
    carry = (marks.groupBy("dump_file", "b").agg(F.min(closing).alias("first_end"))
             .select("dump_file", "b", F.first("first_end", ignorenulls=True).over(following).alias("carry_end")))
    return (local.where(F.col("mark") == "<page>").join(carry, ["dump_file", "b"])
            .select("dump_file", F.col("line_no").alias("start"), F.coalesce("end", "carry_end").alias("end"))
            .where(F.col("end").isNotNull()))


def assign_to_pages(rows: DataFrame, spans: DataFrame, bucket: int = LINE_BUCKET) -> DataFrame:
    """Attach (start) of the enclosing page to line rows, by bucketed range join."""
    span_buckets = spans.select(
        "dump_file", "start", "end",
        F.explode(F.sequence(F.floor(F.col("start") / bucket), F.floor(F.col("end") / bucket))).alias("bucket"))
    return (rows.withColumn("bucket", F.floor(F.col("line_no") / bucket))
            .join(span_buckets, ["dump_file", "bucket"])
            .where(F.col("line_no").between(F.col("start"), F.col("end")))
            .drop("bucket", "end"))


def pages(lines: DataFrame, extractor=extract_categories) -> tuple[DataFrame, DataFrame]:
    """(page copies, page tags).

    Copies: (dump_file, start, page_id, title) for every page whose first '<id>' line
    holds an integer. Tags: distinct (page_id, category) over all copies, of what
    ``extractor`` finds in a line. The few lines that matter are placed on pages once and stored.
    """
    spans = page_spans(lines)
    useful = (lines.select(
        "dump_file", "line_no",
        F.regexp_extract("value", r"(?s)<id>(.*?)</id>", 1).alias("id_text"),
        F.col("value").contains("<id>").alias("has_id"),
        F.regexp_extract("value", r"(?s)<title>(.*?)</title>", 1).alias("title"),
        F.col("value").rlike(r"(?s)<title>.*?</title>").alias("has_title"),
        extractor(F.col("value")).alias("categories"))
        .where(F.col("has_id") | F.col("has_title") | (F.size("categories") > 0)))
    placed = materialize(assign_to_pages(useful, spans), "page_lines")
    id_lines = placed.where(F.col("id_text") != "").select("dump_file", "start", "line_no", "id_text")
    first_id = (id_lines.groupBy("dump_file", "start")
                .agg(F.min_by("id_text", "line_no").alias("id_text"))
                .select("dump_file", "start", F.col("id_text").try_cast("bigint").alias("page_id"))
                .where(F.col("page_id").isNotNull()))
    first_title = (placed.where(F.col("has_title")).groupBy("dump_file", "start")
                   .agg(F.min_by("title", "line_no").alias("title")))
    copies = first_id.join(first_title, ["dump_file", "start"], "left")
    tags = (placed.where(F.size("categories") > 0)
            .select("dump_file", "start", F.explode("categories").alias("category"))
            .join(first_id, ["dump_file", "start"])
            .select("page_id", "category").distinct())
    return copies, tags


PAGES_CTES = r"""
marks AS (
  SELECT dump_file, line_no, trim(value, ' ') AS mark FROM dump_lines WHERE trim(value, ' ') IN ('<page>', '</page>')),
spans AS (
  SELECT dump_file, line_no AS start, "end" FROM (
    SELECT *, min(CASE WHEN mark = '</page>' THEN line_no END) OVER (
      PARTITION BY dump_file ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS "end"
    FROM marks) m
  WHERE mark = '<page>' AND "end" IS NOT NULL),
placed AS (
  SELECT s.dump_file, s.start, l.line_no, l.value
  FROM spans s JOIN dump_lines l ON l.dump_file = s.dump_file AND l.line_no BETWEEN s.start AND s."end"),
copies AS (
  SELECT dump_file, start,
         TRY_CAST(arg_min(regexp_extract(value, '<id>(.*?)</id>', 1), line_no)
                  FILTER (WHERE regexp_extract(value, '<id>(.*?)</id>', 1) <> '') AS BIGINT) AS page_id,
         arg_min(regexp_extract(value, '<title>(.*?)</title>', 1), line_no)
                  FILTER (WHERE regexp_matches(value, '<title>.*?</title>')) AS title
  FROM placed GROUP BY dump_file, start),
page_tags AS (
  SELECT DISTINCT c.page_id, unnest(regexp_extract_all(p.value, '\[\[Category:([^\n]*?)\]\]', 1)) AS category
  FROM placed p JOIN copies c ON c.dump_file = p.dump_file AND c.start = p.start WHERE c.page_id IS NOT NULL)
"""


def page_categories(lines: DataFrame) -> DataFrame:
    """One row per page id: title of its first copy, number of copies, sorted category set."""
    copies, tags = pages(lines)
    per_page = copies.groupBy("page_id").agg(
        F.min_by("title", F.struct("dump_file", "start")).alias("title"),
        F.count("*").alias("n_copies"))
    cats = tags.groupBy("page_id").agg(F.sort_array(F.collect_list("category")).alias("categories"))
    return (per_page.join(cats, "page_id", "left")
            .select("page_id", "title", "n_copies",
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))


PAGE_CATEGORIES_SQL = f"""
WITH {PAGES_CTES}
SELECT c.page_id, arg_min(c.title, (c.dump_file, c.start)) AS title, count(*) AS n_copies,
       coalesce((SELECT list_sort(list(t.category)) FROM page_tags t WHERE t.page_id = c.page_id), []) AS categories
FROM copies c WHERE c.page_id IS NOT NULL GROUP BY c.page_id
"""


def category_page_counts(lines: DataFrame) -> DataFrame:
    """Distinct pages per category."""
    _, tags = pages(lines)
    return tags.groupBy("category").agg(F.count("*").alias("n_pages"))


CATEGORY_PAGE_COUNTS_SQL = f"""
WITH {PAGES_CTES}
SELECT category, count(*) AS n_pages FROM page_tags GROUP BY category
"""


def category_cooccurrence(lines: DataFrame) -> DataFrame:
    """Pages tagged with both categories of every co-occurring pair (cat_a < cat_b).

    The pair list is the output; the self-join on page emits each page's pairs once.
    """
    _, tags = pages(lines)
    a = tags.select("page_id", F.col("category").alias("cat_a"))
    b = tags.select("page_id", F.col("category").alias("cat_b"))
    return (a.join(b, "page_id").where(F.col("cat_a") < F.col("cat_b"))
            .groupBy("cat_a", "cat_b").agg(F.count("*").alias("n_pages")))


CATEGORY_COOCCURRENCE_SQL = f"""
WITH {PAGES_CTES}
SELECT a.category AS cat_a, b.category AS cat_b, count(*) AS n_pages
FROM page_tags a JOIN page_tags b ON a.page_id = b.page_id AND a.category < b.category
GROUP BY 1, 2
"""


TEXT_SCAN_SQL = "SELECT dump_file, line_no, value FROM dump_lines"


def page_links(value: Column) -> Column:
    """Titles that a line links to, category tags and empty links aside.

    A title ends at '|' or '#', '_' in it stands for a space, one ':' in front is left out, and its
    first character is a capital where there is one.
    """
    def title(link: Column) -> Column:
        name = F.trim(F.translate(F.regexp_extract(link, "^[^|#]*", 0), "_", " "))
        name = F.trim(F.when(name.startswith(":"), F.substring(name, F.lit(2), F.length(name))).otherwise(name))
        first = F.upper(F.substring(name, 1, 1))
        return F.when(F.length(first) == 1, F.concat(first, F.substring(name, F.lit(2), F.length(name)))).otherwise(name)

    links = F.regexp_extract_all(value, F.lit(r"\[\[([^\[\]]*)\]\]"), 1)
    return F.filter(F.transform(F.filter(links, lambda link: ~F.lower(link).startswith("category:")), title), lambda name: name != "")


def page_link_counts(lines: DataFrame) -> DataFrame:
    """Pages that link to each title, and whether the dumps hold a page of that title."""
    copies, links = pages(lines, page_links)
    titles = copies.select(F.col("title").alias("target"), F.lit(True).alias("has_page")).distinct()
    return (links.groupBy(F.col("category").alias("target")).agg(F.count("*").alias("n_pages"))
            .join(titles, "target", "left").select("target", "n_pages", F.coalesce("has_page", F.lit(False)).alias("has_page")))


PAGE_LINK_COUNTS_SQL = rf"""
WITH {PAGES_CTES},
links AS (
  SELECT c.page_id, unnest(regexp_extract_all(p.value, '\[\[([^\[\]]*)\]\]', 1)) AS link
  FROM placed p JOIN copies c ON c.dump_file = p.dump_file AND c.start = p.start WHERE c.page_id IS NOT NULL),
names AS (
  SELECT page_id, trim(regexp_replace(trim(replace(regexp_extract(link, '^[^|#]*'), '_', ' '), ' '), '^:', ''), ' ') AS name
  FROM links WHERE NOT starts_with(lower(link), 'category:')),
targets AS (SELECT DISTINCT page_id, upper(name[1]) || name[2:] AS target FROM names WHERE name <> '')
SELECT target, count(*) AS n_pages, target IN (SELECT title FROM copies WHERE page_id IS NOT NULL AND title IS NOT NULL) AS has_page
FROM targets GROUP BY target
"""


def articles(lines: DataFrame) -> DataFrame:
    """Every wiki page with its title and whole text: (page_id, title, text, dump_file).

    A page's lines come together by dump file and page, so a dump file is spread over many tasks and
    no task holds more than a page at once. Of pages exported more than once, the first copy
    counts; copies are settled by their places before any text is compared.
    """
    placed = assign_to_pages(lines.select("dump_file", "line_no", "value"), page_spans(lines))
    in_order = F.array_sort(F.array_distinct(F.collect_list(F.struct("line_no", "value"))))
    page = F.array_join(F.transform(in_order, lambda line: line["value"]), "\n")
    title = r"<title>([^\n]*?)</title>"
    inside = F.split(F.get(F.split("page", "<text[^>]*>", 2), F.lit(1)), "</text>", 2)
    whole = materialize(placed.groupBy("dump_file", "start").agg(page.alias("page")).select(
        "dump_file", "start", F.regexp_extract("page", r"<id>([^\n]+?)</id>", 1).try_cast("bigint").alias("page_id"),
        F.when(F.col("page").rlike(title), F.regexp_extract("page", title, 1)).alias("title"),
        F.when(F.size(inside) == 2, inside[0]).alias("text")).where("page_id IS NOT NULL"), "pages")
    first = whole.groupBy("page_id").agg(F.min(F.struct("dump_file", "start")).alias("first")).select("first.*")
    return whole.join(first, ["dump_file", "start"], "left_semi").select("page_id", "title", "text", "dump_file")


ARTICLES_SQL = rf"""
WITH {PAGES_CTES},
bodies AS (SELECT dump_file, start, string_agg(value, chr(10) ORDER BY line_no) AS page FROM placed GROUP BY dump_file, start),
first_copies AS (
  SELECT page_id, min((dump_file, start)) AS first FROM copies WHERE page_id IS NOT NULL GROUP BY page_id)
SELECT c.page_id, c.title, CASE WHEN regexp_matches(b.page, '(?s)<text[^>]*>.*?</text>')
                                THEN regexp_extract(b.page, '(?s)<text[^>]*>(.*?)</text>', 1) END AS text, c.dump_file
FROM first_copies f JOIN copies c ON c.page_id = f.page_id AND (c.dump_file, c.start) = f.first
     JOIN bodies b ON b.dump_file = c.dump_file AND b.start = c.start
"""
