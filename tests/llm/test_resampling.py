"""Importance resampling equals a plain computation over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from closingbell.llm import resampling
from closingbell.session import work_dir


def features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_ngrams_are_all_runs_of_words(longest):
    pattern = resampling.ngram_pattern(longest)
    for text in (None, "", "--", "a", " a-b", "One, two  THREEé  four\n5 a a a"):
        found = list(resampling.ngrams(resampling.collapse(text), pattern))
        assert sorted(found) == sorted(features(text, longest)[1])


def expected_rows(rows, target, percent, buckets, least):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(crc32(f) % buckets for f in features(text, 2)[1])
    for text in target:
        wanted.update(crc32(f) % buckets for f in features(text, 2)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    scored = []
    for key, text in rows:
        words, found = features(text, 2)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
            for b in (crc32(f) % buckets for f in found)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        scored.append((key, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((-score, key) for key, words, _, _, score in scored if words >= least)
    ranks = {key: place for place, (_, key) in enumerate(order[: percent * len(order) // 100], 1)}
    return sorted((key, size, weight, score, ranks.get(key)) for key, _, size, weight, score in scored)


@pytest.mark.parametrize("buckets", [50, 100_000])
def test_resampling_equals_a_plain_computation(spark, buckets):
    source = random.Random(6)
    words = "alpha beta gamma delta one-two Three über 42".split()
    texts = [None, "", "...", "short text", "a" * 30_000] + [
        " ".join(source.choice(words) for _ in range(source.randint(1, 60))) for _ in range(150)
    ]
    texts += [texts[-1]] * 40
    rows = list(enumerate(texts))
    target = ["gamma delta " * 20, None, "one two"]
    found = resampling.resample(
        spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, buckets int").repartition(4),
        spark.createDataFrame([(t,) for t in target], "text string"),
        work_dir(spark, "test-resampling"),
        buckets=buckets,
    )
    assert sorted(found.collect()) == expected_rows(rows, target, 25, buckets, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none, work_dir(spark, "test-no-resampling")).collect() == []
    one = spark.createDataFrame([(5, "a b " * 20), (None, None)], "doc_id long, text string")
    found = resampling.resample(one, none, work_dir(spark, "test-no-target"), percent=100).collect()
    assert {(r.doc_id, r.n_features, r["rank"]) for r in found} == {(5, 79, 1), (None, 0, None)}
