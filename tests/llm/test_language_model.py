import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm.corpus import read_corpus
from riverbed.llm.language_model import BOUNDARY, PRIOR, cross_entropy_difference, language_model_scores, model_words
from tests.llm.rows import documents, empty, odd_rows


def brute_force_loss(others, words, scale, vocabulary):
    """Mean bits for each word of a text, straight from the definition of the model."""
    one, two = Counter(), Counter()
    for other in others:
        one.update(other[1:])
        two.update(zip(other, other[1:]))
    total, bits = sum(one.values()) * scale, 0.0
    for a, b in zip(words, words[1:]):
        chance = (one[b] * scale + 1) / (total + vocabulary)
        bits -= math.log2((two[a, b] * scale + PRIOR * chance) / (one[a] * scale + PRIOR))
    return bits / (len(words) - 1)


@pytest.mark.parametrize("homes", [1, 3, 8])
def test_losses_match_the_definition(spark, homes):
    texts = {1: "The cat sat on the mat, the cat.", 2: "the dog sat", 3: "0101 0110 0101", 4: "", 5: None, 6: "été the cat",
             7: "the cat sat on the mat"}
    target = spark.createDataFrame([(1,), (2,), (2,), (None,), (99,)], "doc_id BIGINT")
    got = {r.doc_id: r for r in cross_entropy_difference(documents(spark, list(texts.items())), target, homes).collect()}
    lines = {i: [BOUNDARY, *model_words(text), BOUNDARY] for i, text in texts.items() if text}
    vocabulary = len({word for line in lines.values() for word in line})
    size = {i: len(line) - 1 for i, line in lines.items()}
    scale = (size[1] + size[2]) / sum(size.values())
    assert got.keys() == texts.keys()
    for i, line in lines.items():
        assert got[i].n_tokens == len(line) - 2
        good = [lines[j] for j in (1, 2) if j != i]
        everything = [lines[j] for j in lines if j != i]
        assert math.isclose(got[i].target_loss, brute_force_loss(good, line, 1, vocabulary), rel_tol=1e-9)
        assert math.isclose(got[i].background_loss, brute_force_loss(everything, line, scale, vocabulary), rel_tol=1e-9)
    assert got[7].score > got[3].score


def test_odd_rows_and_no_documents(spark):
    corpus = documents(spark, odd_rows())
    rows = cross_entropy_difference(corpus, corpus).collect()
    assert len(rows) == len(odd_rows())
    assert all(math.isfinite(r.score) for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {0} == {r.score for r in rows if r.doc_id in (1, 2, 3)}
    assert cross_entropy_difference(empty(spark), corpus).count() == 0
    assert all(abs(r.score) < 1e-9 for r in cross_entropy_difference(corpus, empty(spark)).collect())


def test_good_documents_score_higher(spark, data_dir):
    """A document's own label cannot help it, as its words are taken out of the counts."""
    labels = read_corpus(spark, f"{data_dir}/sf0.01", "labels").select("doc_id", F.col("quality").alias("good"))
    rows = language_model_scores(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").where("n_tokens > 0").collect()
    good, bad = (np.array([r.score for r in rows if r.good == label]) for label in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.7
