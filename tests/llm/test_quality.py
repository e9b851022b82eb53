import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.llm.quality import QualityClassifier, fit_trees, held_out, quality_scores, text_features
from tests.llm.rows import documents, empty, odd_rows


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = read_corpus(spark, folder, "labels").where("quality IS NOT NULL")
    rows = (quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
            .select("quality", "score", "predicted").toPandas())
    good, bad = rows["score"][rows["quality"] == 1], rows["score"][rows["quality"] == 0]
    assert len(good) > 50 and len(bad) > 50
    assert (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.9
    assert (rows["predicted"] == rows["quality"]).mean() > 0.85


def test_flat_trees_walk_like_single_rows():
    rnd = np.random.default_rng(1)
    features = rnd.normal(size=(600, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    trees = fit_trees(features, labels)
    assert ((trees.predict(features) > 0.5) == labels).mean() > 0.95
    for row, score in zip(features[:20], trees.predict(features)[:20], strict=True):
        total = trees.start
        for feature, cut, leaf in zip(trees.feature, trees.cut, trees.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > cut[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_odd_rows_get_scores(spark):
    corpus = documents(spark, odd_rows())
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (4, 0), (None, 1), (5, None), (99, 1)], "doc_id BIGINT, quality INT")
    model = QualityClassifier.fit(corpus, labels)
    scores = [r[0] for r in corpus.select(model.score(F.col("text"))).collect()]
    assert len(scores) == len(odd_rows()) and all(0 <= s <= 1 for s in scores)


def test_no_documents_or_labels(spark):
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    model = QualityClassifier.fit(empty(spark), labels)
    assert empty(spark).select(model.score(F.col("text"))).count() == 0
    assert documents(spark, [(1, "a")]).select(model.score(F.col("text"))).first()[0] == pytest.approx(0.5)


def test_features_are_finite():
    assert all(np.isfinite(text_features(data)).all() for data in (b"", b" \n", b"a", "中".encode() * 10, b"\x00" * 100))


def test_held_out_is_a_fifth_by_checksum(spark):
    share = spark.range(10_000).select(F.avg(held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.17 < share < 0.23
