"""Jobs that must print: ranking untruncated, previews truncated, delivered messages, batches."""

from pyspark.sql import Row

from riverbed.plans import graph_jobs, text_jobs
from riverbed.streaming import topic_streams


def test_ranking_is_printed_untruncated(spark, data_dir, capsys):
    result = text_jobs.top_categories(spark, f"{data_dir}/sf0.01", show=True)
    out = capsys.readouterr().out
    longest = max((r.category for r in result.collect()), key=len)
    assert longest in out


def test_preview_cuts_long_values(spark, data_dir, capsys):
    text_jobs.text_scan(spark, f"{data_dir}/sf0.01", preview=True)
    out = capsys.readouterr().out
    assert "only showing top 20 rows" in out
    assert "..." in out


def test_fraud_rows_are_printed_in_full(spark, data_dir, capsys):
    result = graph_jobs.fraud_transaction_types(spark, f"{data_dir}/sf0.01", show=True)
    out = capsys.readouterr().out
    for row in result.collect():
        assert row.transactionType in out


def test_messages_are_echoed_with_a_marker(capsys):
    topic_streams._echo_partition(iter([Row(message="hello"), Row(message=" ")]))
    assert capsys.readouterr().out.splitlines() == [">>> hello", ">>>  "]
