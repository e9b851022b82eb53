"""Wiki dump jobs over the dump-line export in a folder of tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.operators import categories
from riverbed.operators.graph import write_table
from riverbed.session import work_dir
from riverbed.sources.tables import read_dump_lines


def text_scan(spark, base_dir, dump_file: str | None = None, preview: bool = True):
    """Stored lines of the selected dump files (all files by default), as stored.

    With ``preview`` the first 20 lines are printed with values cut at 20 characters.
    """
    lines = read_dump_lines(spark, base_dir)
    if dump_file is not None:
        lines = lines.where(F.col("dump_file") == dump_file)
    if preview:
        lines.show(20, truncate=True)
    return lines


def top_categories(spark, base_dir, k: int = 50, show: bool = True):
    """The k most frequent category tags; ``show`` prints the ranking untruncated."""
    result = categories.top_categories(read_dump_lines(spark, base_dir), k)
    if show:
        # At most k rows: kept, so that printing does not run the job a second time.
        result = spark.createDataFrame(result.collect(), result.schema)
        result.show(k, truncate=False)
    return result


def category_counts_all(spark, base_dir, out_dir: str | None = None):
    """Write the full category histogram as a table and return it as stored."""
    out = out_dir or work_dir(spark, "category_counts_all")
    write_table(categories.category_counts(read_dump_lines(spark, base_dir)), f"{out}/histogram")
    return spark.read.parquet(f"{out}/histogram")


def line_categories(spark, base_dir):
    """The category tags of every dump line as an ordered list."""
    return categories.line_categories(read_dump_lines(spark, base_dir))


def page_categories(spark, base_dir):
    """Every wiki page with its title, number of exported copies and sorted category set."""
    return categories.page_categories(read_dump_lines(spark, base_dir))


def category_page_counts(spark, base_dir):
    """Distinct wiki pages per category (the per-article reading of the ranking)."""
    return categories.category_page_counts(read_dump_lines(spark, base_dir))


def category_cooccurrence(spark, base_dir):
    """For every pair of categories, the pages tagged with both."""
    return categories.category_cooccurrence(read_dump_lines(spark, base_dir))


def distinct_categories_approx(spark, base_dir):
    """Estimated number of distinct category strings (HyperLogLog++, 1% standard error)."""
    return categories.distinct_categories_approx(read_dump_lines(spark, base_dir))


def frequent_categories_approx(spark, base_dir):
    """Categories holding at least 1% of all tag occurrences, with estimated counts."""
    return categories.frequent_categories_approx(read_dump_lines(spark, base_dir))


def wiki_articles(spark, base_dir, out_dir: str | None = None):
    """Write the table of articles, each with title and full text, and return it as stored."""
    out = out_dir or work_dir(spark, "wiki_articles")
    write_table(categories.articles(read_dump_lines(spark, base_dir)), f"{out}/articles")
    return spark.read.parquet(f"{out}/articles")


def page_link_counts(spark, base_dir):
    """The most linked and the most wanted wiki articles: linking pages per title, and whether it exists."""
    return categories.page_link_counts(read_dump_lines(spark, base_dir))
