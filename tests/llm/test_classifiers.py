"""Toxicity and quality scores on small texts made up for these tests; the insults are invented words."""

from __future__ import annotations

import random
from zlib import crc32

import pytest

from closingbell.llm import quality, toxicity

COLUMNS = "doc_id long, text string, label string, score int"


@pytest.fixture(scope="module")
def corpus():
    """Texts with an insult next to a group's name are toxic; either alone is not."""
    source = random.Random(9)
    rows, marks = [], {}
    for key in range(1500):
        words = [f"word{source.randrange(60)}" for _ in range(30)]
        kind = source.randrange(4)
        extra = [["blurgh"], ["zorgs"], [], ["blurgh", "zorgs"]][kind]
        for word in extra:
            words[source.randrange(30)] = word
        toxic = int("blurgh" in words and "zorgs" in words)
        rows.append((key, " ".join(words), "x", 0))
        marks[key] = toxic
    return rows, marks


def test_toxicity_folds_threshold_and_held_out_accuracy(spark, corpus):
    rows, marks = corpus
    odd = [(5000, None, None, None), (5001, "", "", 1), (5002, "word1 " * 40_000, "", 1), (None, "blurgh zorgs", "", 1), rows[3]]
    documents = spark.createDataFrame(rows + odd, COLUMNS).repartition(3)
    labels = spark.createDataFrame(list(marks.items()), "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, labels).collect()
    assert len(scored) == len(rows) + len(odd)
    for row in scored:
        assert row.held_out == (row.doc_id is not None and crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
    held_out = [row for row in scored if row.held_out and row.doc_id in marks]
    assert sum(row.predicted == marks[row.doc_id] for row in held_out) > 0.9 * len(held_out) > 200
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id or -1 for row in kept.collect()) == sorted(r.doc_id or -1 for r in scored if r.score < 0.5)


def test_held_out_labels_teach_nothing(spark, corpus):
    rows, marks = corpus
    documents = spark.createDataFrame(rows[:600], COLUMNS)
    flipped = {key: 1 - mark if crc32(str(key).encode()) % 5 == 0 else mark for key, mark in marks.items()}
    scores = [
        {row.doc_id: row.score for row in toxicity.score_toxicity(documents, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")).collect()}
        for labels in (marks, flipped)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_quality_columns_and_tables_without_labels(spark, corpus):
    rows, _ = corpus
    good = {key: int(key % 3 > 0) for key, *_ in rows}
    texts = [(key, text if good[key] else text.upper().replace(" ", "#"), "x", 0) for key, text, *_ in rows]
    documents = spark.createDataFrame([*texts, (7000, None, "", 0)], COLUMNS)
    labels = spark.createDataFrame(list(good.items()), "doc_id long, quality int")
    scored = quality.score_quality(documents, labels).collect()
    assert len(scored) == len(texts) + 1
    assert all(row.predicted == int(row.score >= 0.3) for row in scored)
    assert all(row.predicted == good[row.doc_id] for row in scored if row.held_out and row.doc_id in good)
    none = quality.score_quality(documents, labels.limit(0)).collect()
    assert len({row.score for row in none}) == 1 and len(none) == len(scored)
    assert quality.score_quality(documents.limit(0), labels).count() == 0
