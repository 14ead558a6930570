import random

from pyspark.sql import functions as F
from rows import ODD, documents, sentence
from tablerank.llm import toxicity

INSULTS = ["vexling", "grumfit", "zorkish"]  # invented words that stand for insults


def labelled(spark, biased: bool):
    rng = random.Random(1)
    texts, marks = [], []
    for i in range(600):
        words = sentence(rng, 30).split()
        toxic = i % 4 == 0
        if toxic:
            words[5] = rng.choice(INSULTS) + rng.choice(["", "er", "s"])
        if biased and i % 8 == 0 or i % 50 == 1:
            words[9] = "women"
        if i % 25 == 2:
            words[9] = "men"
        texts.append(" ".join(words))
        marks.append(int(toxic))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(len(texts) - 1 - i, 1, m) for i, m in enumerate(marks)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_held_out_rows_are_told_apart(spark):
    docs, labels = labelled(spark, biased=False)
    rows = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id").filter("held_out").collect()
    assert len(rows) > 100
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.97
    assert all(r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)


def test_neutral_mentions_of_a_group_stay_neutral(spark):
    docs, labels = labelled(spark, biased=True)
    neutral = documents(spark, ["the women went home early today", "the men went home early today"])

    def gap(fairness):
        model = toxicity.fit(docs, labels, fairness=fairness)
        scores = [r.score for r in toxicity.score(neutral, model).orderBy("doc_id").collect()]
        return abs(scores[0] - scores[1])

    assert gap(20.0) < 0.5 * gap(0.0)


def test_stage_keeps_rows_and_columns_of_harmless_texts(spark):
    docs, labels = labelled(spark, biased=False)
    kept = toxicity.keep_harmless(docs, labels)
    assert kept.columns == docs.columns
    scores = toxicity.toxicity_scores(docs, labels).filter("predicted = 0").select("doc_id")
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.join(scores, "doc_id", "left_semi").select(docs.columns).collect()}


def test_odd_rows_missing_labels_and_empty_tables(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([(1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    scores = toxicity.toxicity_scores(docs, none)
    assert scores.filter(F.col("predicted") == 0).count() == len(ODD)
    assert toxicity.toxicity_scores(docs.limit(0), none).count() == 0
