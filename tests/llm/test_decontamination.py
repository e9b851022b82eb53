"""Questions and documents are made up for the tests."""

import random

from pyspark.sql import functions as F

from riverbed.llm.decontamination import drop_leaks, find_leaks, template_words
from tests.llm.rows import documents, empty, odd_rows

QUESTION = ("A train leaves the station at 9 hours and travels 120 km before it meets Anna, who walks 9 km every day "
            "to see her brother in the next town. How long does the journey take?")


def benchmark(spark, questions):
    return spark.createDataFrame(list(questions), "item_id BIGINT, text STRING").withColumn("doc_id", F.lit(0))


def leaks(spark, texts, questions=((1, QUESTION),)):
    found = find_leaks(documents(spark, list(enumerate(texts))), benchmark(spark, questions))
    return {(r.doc_id, r.item_id): r for r in found.collect()}


def test_new_values_are_found_if_they_are_consistent(spark):
    other = QUESTION.replace("9", "7").replace("120", "80").replace("km", "miles").replace("Anna", "Peter")
    mixed = QUESTION.replace("9 hours", "4 hours").replace("9 km", "5 km")
    texts = [f"Before. {QUESTION} After.", f"Some words of another text first. {other}", mixed,
             "A train leaves the station at noon and nobody knows how long the journey to the next town will take."]
    found = leaks(spark, texts)
    assert set(found) == {(0, 1), (1, 1)}
    assert found[0, 1].same_values and not found[1, 1].same_values


def test_random_texts_match_brute_force(spark):
    rnd = random.Random(9)
    draw = lambda n: [rnd.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(n)]
    questions = [draw(rnd.randrange(12, 30)) for _ in range(20)]
    texts = []
    for _ in range(200):
        question = list(rnd.choice(questions))
        for place in rnd.sample(range(len(question)), rnd.choice((0, 1, len(question) // 5, len(question) // 2))):
            question[place] = "zzz"
        texts.append(draw(rnd.randrange(40)) + question[rnd.choice((0, 0, 8)):] + draw(rnd.randrange(40)))

    def share(question, text):
        text = [""] * len(question) + text + [""] * len(question)
        return max(sum(w in text[max(at + i - 1, 0):at + i + 2] for i, w in enumerate(question))
                   for at in range(len(text) - len(question))) / len(question)

    def five_in_a_row(question, text):
        """Five words of the question in a row, at a place where enough of the others agree."""
        text = [""] * len(question) + text + [""] * len(question)
        return any(question[i:i + 5] == text[at + i:at + i + 5] and
                   sum(w in text[at + j - 1:at + j + 2] for j, w in enumerate(question)) >= 0.8 * len(question)
                   for at in range(1, len(text) - len(question)) for i in range(len(question) - 4))

    want = {(d, q) for d, text in enumerate(texts) for q, question in enumerate(questions) if share(question, text) >= 0.8}
    sure = {(d, q) for d, q in want if five_in_a_row(questions[q], texts[d])}
    assert len(sure) > 80
    assert sure <= set(leaks(spark, map(" ".join, texts), [(i, " ".join(q)) for i, q in enumerate(questions)])) <= want


def test_slots(spark):
    text = "She paid 1,200.50 dollars to Anna in B2 for 3km. Then 007 left."
    words = documents(spark, [(1, text)]).select(template_words(F.col("text"))).first()[0]
    assert words == ["she", "paid", "0n120050", "0udollars", "to", "0panna", "in", "b2", "for", "0n3", "0ukm", "then", "0n007", "0u", "left"]


def test_odd_rows(spark):
    questions = [(1, None), (2, ""), (3, "too short"), (4, QUESTION), (4, QUESTION), (None, QUESTION), (5, "long long long long long long")]
    rows = [*odd_rows(), (20, QUESTION), (20, QUESTION)]
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, rows), benchmark(spark, questions)).collect()}
    assert found == {(20, 4), (20, None), (6, 5)}
    kept = drop_leaks(documents(spark, rows), benchmark(spark, questions))
    assert kept.count() == len(odd_rows()) - 1
    assert kept.columns == documents(spark, []).columns


def test_empty_tables(spark):
    assert find_leaks(empty(spark), benchmark(spark, [(1, QUESTION)])).count() == 0
    assert find_leaks(documents(spark, [(1, QUESTION)]), benchmark(spark, [])).count() == 0
    assert drop_leaks(documents(spark, [(1, QUESTION)]), benchmark(spark, [])).count() == 1
