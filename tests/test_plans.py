"""Physical plan checks: pushdown, pruning, no Python in native paths, no Cartesian products.

Jobs that print return their stored result, so their own plan is the one without printing.
"""

from functools import partial

from riverbed.operators import categories
from riverbed.plans import graph_jobs, monitor_jobs, text_jobs, topic_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_ranking_has_no_python_stage_and_prunes_columns(spark, data_dir):
    plan = _plan(text_jobs.top_categories(spark, f"{data_dir}/sf0.01", show=False))
    assert "Python" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_label_scan_pushes_nothing_it_does_not_need(spark, data_dir):
    plan = _plan(graph_jobs.user_nodes(spark, f"{data_dir}/sf0.01", preview=False))
    assert "FileScan parquet" in plan


def test_graph_jobs_have_no_cartesian_products(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for job in (partial(graph_jobs.fraud_transaction_types, show=False), graph_jobs.second_degree_fraud_contacts,
                graph_jobs.graph_schema, graph_jobs.two_hop_path_counts, graph_jobs.derived_identity_links,
                graph_jobs.unsupported_shared_links, graph_jobs.fraud_exposed_merchants):
        plan = _plan(job(spark, base))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job


def test_monitor_and_topic_jobs_have_no_cartesian_products(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for job in (monitor_jobs.listing_changes, monitor_jobs.change_report, monitor_jobs.object_lifetimes,
                topic_jobs.late_records, topic_jobs.hot_keys):
        plan = _plan(job(spark, base))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_page_assignment_is_an_equi_join(spark, data_dir):
    from riverbed.sources.tables import read_dump_lines
    copies, tags = categories.pages(read_dump_lines(spark, f"{data_dir}/sf0.01"))
    plan = _plan(tags)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_command_line_lists_every_job():
    from riverbed.plans.cli import jobs
    names = jobs()
    assert {"top_categories", "listing_changes", "fraud_transaction_types", "topic_messages",
            "bucket_monitor_stream", "file_arrival_log"} <= set(names)
    assert "load_graph" not in names and "table_stream" not in names


def test_file_selection_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(text_jobs.text_scan(spark, f"{data_dir}/sf0.01", dump_file="dumps/x.xml"))
    assert "EqualTo(dump_file,dumps/x.xml)" in plan


def test_poll_status_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(monitor_jobs.listing_changes(spark, f"{data_dir}/sf0.01"))
    assert "EqualTo(status,ok)" in plan
