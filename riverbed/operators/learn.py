"""Scoring clients as likely first-party fraudsters from their graph neighbourhood.

Features are computed with joins and grouped aggregates over the cleaned graph:
ring size and links, identifier usage and sharing, transaction activity, money
moved between clients, and how many *training* fraudsters sit in the same ring or
share a transaction. Labels of held-out clients are never read: every label-derived
feature uses training labels only, and a client's own label is excluded from its
own features. A logistic regression from Spark ML is fitted on the training
clients and scores every client.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.labels import has_label
from riverbed.operators import patterns, rings
from riverbed.session import materialize

FEATURES = ["log_ring_size", "n_links", "n_identifiers", "max_sharing", "n_transactions",
            "log_amount", "n_transfers_in", "n_transfers_out", "ring_train_fraud_share",
            "ring_train_fraud", "tx_train_fraud_contacts"]


def holdout_split(client_id) -> F.Column:
    """'test' for clients whose id is divisible by 5, 'train' for the rest."""
    return F.when(client_id % 5 == 0, "test").otherwise("train")


def client_features(nodes: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    clients = nodes.where(has_label("Client")).select(
        F.col("id").alias("client_id"),
        holdout_split(F.col("id")).alias("split"),
        has_label("FirstPartyFraudster").cast("int").alias("y"))
    train_fraud = (clients.where((F.col("split") == "train") & (F.col("y") == 1))
                   .select("client_id", F.lit(1).alias("is_train_fraud")))
    comp = components.select(F.col("nodeId").alias("client_id"), "componentId")
    sizes = rings.component_sizes(components)
    ring_fraud = (comp.join(train_fraud, "client_id")
                  .groupBy("componentId").agg(F.count("*").alias("ring_train_fraud_all")))
    _, links = rings.project_clients(nodes, edges)
    link_deg = (links.select(F.col("src").alias("client_id")).unionByName(links.select(F.col("dst").alias("client_id")))
                .groupBy("client_id").agg(F.count("*").alias("n_links")))
    uses = rings.identifier_usage(nodes, edges)
    sharing = uses.groupBy("identifier").agg(F.count("*").alias("sharing"))
    ident = (uses.join(sharing, "identifier").groupBy(F.col("client").alias("client_id"))
             .agg(F.count("*").alias("n_identifiers"), F.max("sharing").alias("max_sharing")))
    performed = patterns.performed_by(nodes, edges, ("Client",))
    amounts = nodes.select(F.col("id").alias("t"), "amount")
    activity = (performed.join(amounts, "t").groupBy(F.col("payer").alias("client_id"))
                .agg(F.count("*").alias("n_transactions"),
                     F.log1p(F.sum(F.abs(F.coalesce("amount", F.lit(0.0))))).alias("log_amount")))
    arcs = patterns.client_transfer_arcs(nodes, edges)
    t_in = arcs.groupBy(F.col("b").alias("client_id")).agg(F.sum("w").alias("n_transfers_in"))
    t_out = arcs.groupBy(F.col("a").alias("client_id")).agg(F.sum("w").alias("n_transfers_out"))
    ends = patterns.transaction_ends(nodes, edges).select("t", F.col("other").alias("client_id")).distinct()
    fraud_tx = ends.join(train_fraud, "client_id").select("t", F.col("client_id").alias("f")).distinct()
    contacts = (ends.join(fraud_tx, "t").where(F.col("client_id") != F.col("f"))
                .groupBy("client_id").agg(F.count_distinct("f").alias("tx_train_fraud_contacts")))
    feats = (clients.join(comp, "client_id", "left").join(sizes, "componentId", "left")
             .join(ring_fraud, "componentId", "left").join(train_fraud, "client_id", "left")
             .join(link_deg, "client_id", "left").join(ident, "client_id", "left")
             .join(activity, "client_id", "left").join(t_in, "client_id", "left")
             .join(t_out, "client_id", "left").join(contacts, "client_id", "left"))
    own = F.coalesce("is_train_fraud", F.lit(0))
    others_fraud = F.coalesce("ring_train_fraud_all", F.lit(0)) - own
    size = F.coalesce("clusterSize", F.lit(1))
    return feats.select(
        "client_id", "split", "y",
        F.log(size.cast("double")).alias("log_ring_size"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ["n_links", "n_identifiers", "max_sharing", "n_transactions", "log_amount",
                    "n_transfers_in", "n_transfers_out", "tx_train_fraud_contacts"]],
        others_fraud.cast("double").alias("ring_train_fraud"),
        F.when(size > 1, others_fraud / (size - 1)).otherwise(0.0).alias("ring_train_fraud_share"))


def fraudster_scores(nodes: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """(client_id, split, score): probability of being a first-party fraudster."""
    feats = materialize(client_features(nodes, edges, components), "client_features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select("client_id", "split", vector_to_array("probability")[1].alias("score"))
