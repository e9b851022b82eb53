"""Every job with a SQL statement of its result is compared with DuckDB on the same tables.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from riverbed.operators import categories, graph, landing, listings, money, patterns, rings, topics
from riverbed.plans import graph_jobs, landing_jobs, monitor_jobs, stream_jobs, text_jobs, topic_jobs
from tests.oracle import assert_same, duckdb_connection

CASES = [
    (text_jobs.text_scan, categories.TEXT_SCAN_SQL),
    (text_jobs.top_categories, categories.TOP_CATEGORIES_SQL),
    (text_jobs.category_counts_all, categories.CATEGORY_COUNTS_ALL_SQL),
    (text_jobs.line_categories, categories.LINE_CATEGORIES_SQL),
    (text_jobs.page_categories, categories.PAGE_CATEGORIES_SQL),
    (text_jobs.category_page_counts, categories.CATEGORY_PAGE_COUNTS_SQL),
    (text_jobs.category_cooccurrence, categories.CATEGORY_COOCCURRENCE_SQL),
    (text_jobs.wiki_articles, categories.ARTICLES_SQL),
    (text_jobs.page_link_counts, categories.PAGE_LINK_COUNTS_SQL),
    (stream_jobs.category_counts_stream, categories.CATEGORY_COUNTS_ALL_SQL),
    (monitor_jobs.listing_changes, listings.LISTING_CHANGES_SQL),
    (monitor_jobs.change_report, listings.CHANGE_REPORT_SQL),
    (stream_jobs.bucket_monitor_stream, listings.LISTING_CHANGES_SQL),
    (monitor_jobs.bucket_snapshot, listings.BUCKET_SNAPSHOT_SQL),
    (monitor_jobs.bucket_period_diff, listings.BUCKET_PERIOD_DIFF_SQL),
    (monitor_jobs.object_modifications, listings.OBJECT_MODIFICATIONS_SQL),
    (monitor_jobs.object_lifetimes, listings.OBJECT_LIFETIMES_SQL),
    (monitor_jobs.bucket_growth, listings.BUCKET_GROWTH_SQL),
    (monitor_jobs.folder_change_counts_daily, listings.FOLDER_CHANGE_COUNTS_DAILY_SQL),
    (monitor_jobs.poll_health_daily, listings.POLL_HEALTH_DAILY_SQL),
    (monitor_jobs.listing_anomalies, listings.LISTING_ANOMALIES_SQL),
    (monitor_jobs.folder_usage, listings.FOLDER_USAGE_SQL),
    (monitor_jobs.object_moves, listings.OBJECT_MOVES_SQL),
    (monitor_jobs.writes_after_success, listings.WRITES_AFTER_SUCCESS_SQL),
    (landing_jobs.landing_corrections, landing.LANDING_CORRECTIONS_SQL),
    (landing_jobs.file_arrival_log, landing.FILE_ARRIVAL_LOG_SQL),
    (stream_jobs.file_arrivals_hourly, landing.FILE_ARRIVALS_HOURLY_SQL),
    (landing_jobs.file_versions, landing.FILE_VERSIONS_SQL),
    (stream_jobs.landing_folder_merge, landing.LANDING_FOLDER_MERGE_SQL),
    (stream_jobs.topic_ingest, topics.TOPIC_INGEST_SQL),
    (stream_jobs.topic_latest_by_key, topics.TOPIC_LATEST_BY_KEY_SQL),
    (stream_jobs.topic_counts_per_minute, topics.TOPIC_COUNTS_PER_MINUTE_SQL),
    (stream_jobs.key_sessions, topics.KEY_SESSIONS_SQL),
    (topic_jobs.hot_keys, topics.HOT_KEYS_SQL),
    (topic_jobs.partition_offsets_summary, topics.PARTITION_OFFSETS_SUMMARY_SQL),
    (topic_jobs.late_records, topics.LATE_RECORDS_SQL),
    (stream_jobs.alert_context, topics.ALERT_CONTEXT_SQL),
    (stream_jobs.live_bucket_monitor, landing.LIVE_BUCKET_SQL),
    (graph_jobs.fraud_graph_report, rings.FRAUD_GRAPH_REPORT_SQL),
    (graph_jobs.client_statements, money.CLIENT_STATEMENTS_SQL),
    (graph_jobs.graph_nodes_clean, graph.GRAPH_NODES_CLEAN_SQL),
    (graph_jobs.graph_edges_clean, graph.GRAPH_EDGES_CLEAN_SQL),
    (graph_jobs.dangling_edges, graph.DANGLING_EDGES_SQL),
    (graph_jobs.user_nodes, graph.USER_NODES_SQL),
    (graph_jobs.nodes_with_labels, graph.NODES_WITH_LABELS_SQL),
    (graph_jobs.graph_schema, graph.GRAPH_SCHEMA_SQL),
    (graph_jobs.node_count, graph.NODE_COUNT_SQL),
    (graph_jobs.edge_count, graph.EDGE_COUNT_SQL),
    (graph_jobs.label_set_counts, graph.LABEL_SET_COUNTS_SQL),
    (graph_jobs.edge_type_counts, graph.EDGE_TYPE_COUNTS_SQL),
    (graph_jobs.node_degrees, graph.NODE_DEGREES_SQL),
    (graph_jobs.top_hubs, graph.TOP_HUBS_SQL),
    (graph_jobs.transaction_amounts_by_type, graph.TRANSACTION_AMOUNTS_BY_TYPE_SQL),
    (graph_jobs.two_hop_path_counts, graph.TWO_HOP_PATH_COUNTS_SQL),
    (graph_jobs.fraud_transaction_types, patterns.FRAUD_TRANSACTION_TYPES_SQL),
    (graph_jobs.second_degree_fraud_contacts, patterns.SECOND_DEGREE_FRAUD_CONTACTS_SQL),
    (graph_jobs.fraud_exposed_merchants, patterns.FRAUD_EXPOSED_MERCHANTS_SQL),
    (graph_jobs.projected_ring_edges, rings.PROJECTED_RING_EDGES_SQL),
    (graph_jobs.weakly_connected_components, rings.WEAKLY_CONNECTED_COMPONENTS_SQL),
    (graph_jobs.component_sizes, rings.COMPONENT_SIZES_SQL),
    (graph_jobs.component_members, rings.COMPONENT_MEMBERS_SQL),
    (graph_jobs.fraud_rings_gt9, rings.FRAUD_RINGS_GT9_SQL),
    (graph_jobs.fraud_rings_gt10, rings.FRAUD_RINGS_GT10_SQL),
    (graph_jobs.fraud_ring_counts, rings.FRAUD_RING_COUNTS_SQL),
    (graph_jobs.ring_summary, rings.RING_SUMMARY_SQL),
    (graph_jobs.ring_triangles, rings.RING_TRIANGLES_SQL),
    (graph_jobs.shortest_hops_to_fraud, rings.SHORTEST_HOPS_TO_FRAUD_SQL),
    (graph_jobs.derived_identity_links, rings.DERIVED_IDENTITY_LINKS_SQL),
    (graph_jobs.shared_identifier_usage, rings.SHARED_IDENTIFIER_USAGE_SQL),
    (graph_jobs.unsupported_shared_links, rings.UNSUPPORTED_SHARED_LINKS_SQL),
]

_connections = {}


def _duck(folder):
    if folder not in _connections:
        _connections[folder] = duckdb_connection(folder)
    return _connections[folder]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = assert_same(job(spark, folder), _duck(folder), sql)
    if scale == "sf0.01":
        assert sum(got.values()) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ring_transfer_flows(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(graph_jobs.ring_transfer_flows(spark, folder), _duck(folder), rings.RING_TRANSFER_FLOWS_SQL)
