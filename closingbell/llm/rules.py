"""Quality filtering by weak supervision.

Each rule looks at one trait of a text and votes good (1), bad (-1) or
abstains (0). Expectation-maximisation over all documents estimates how often
each rule votes which way on good and on bad texts, without labels. A document
is kept when its posterior probability of being good is high enough, so one
misfiring rule does not drop a text that the others support.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.text import map_texts, utf8
from closingbell.session import work_dir

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIX = np.uint64(0x9E3779B97F4A7C15)

TRAITS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
    "n_lines long, n_capitals long, n_marks long, n_stutters long"


def repeated_words(found: list[bytes]) -> int:
    """Words that lie in a five-word window occurring at least twice."""
    count = len(found) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for offset in range(WINDOW):
        windows = (windows ^ hashes[offset : offset + count]) * MIX
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(found) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def traits(text: str | None) -> tuple[int, ...]:
    """The counts named in TRAITS, over the whole text; null counts as empty."""
    data = utf8(text)
    found = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, SPACES))
    return (
        len(found),
        len(text or "") - spaces,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(found),
        len(lines),
        sum(map(bytes.isupper, found)),
        data.count(b"!") + data.count(b"?"),
        sum(map(bytes.__eq__, found, found[1:])),
    )


def vote(value: Column, good: float, bad: float) -> Column:
    """1 up to `good`, -1 above `bad`, 0 between."""
    return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)


def votes() -> list[Column]:
    """One vote per rule, from the counts of a text."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    width = F.col("word_chars") / words
    return [
        F.when(F.col("n_words") < 10, -1).when(F.col("n_words") >= 40, 1).otherwise(0),
        F.when((width >= 2.5) & (width <= 12), 1).when((width < 2) | (width > 20), -1).otherwise(0),
        vote(F.col("n_repeat_words") / words, 0.05, 0.2),
        vote(F.col("n_stutters") / words, 0.02, 0.1),
        vote(F.col("n_symbols") / words, 0.02, 0.1),
        vote(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.05, 0.5),
        vote(F.col("n_capitals") / words, 0.1, 0.3),
        vote(F.col("n_marks") / words, 0.05, 0.2),
    ]


#: How many good and bad texts the prior on votes counts for; more texts than that overrule it.
BELIEF = (200.0, 2.0)


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a good text for each pattern of votes.

    `patterns` has a row per distinct pattern and a column per rule with values
    -1, 0 and 1. Rules are taken as independent given the quality. Bad texts
    mostly fail in one way and look normal to the other rules, so the starting
    point takes any bad vote as a sign of a bad text. The prior says that a rule
    seldom votes bad on a good text; how it votes on bad texts is left to the data.
    """
    if not len(patterns):
        return np.zeros(0)
    good = 0.95 * 0.15 ** (patterns < 0).sum(axis=1)
    prior = {-1: (0.005, 0.3), 0: (0.045, 0.1), 1: (0.95, 0.6)}
    belief = np.array(BELIEF)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        weights = np.stack([counts * good, counts * (1 - good)])
        mass = weights.sum(axis=1)
        for rule in patterns.T:
            for value, expected in prior.items():
                chosen = rule == value
                if value:
                    share = (weights[:, chosen].sum(axis=1) + belief * expected) / (mass + belief)
                    odds[chosen] += np.log(share[0] / share[1])
        odds += np.log((mass[0] + 1) / (mass[1] + 1))
        after = 1 / (1 + np.exp(-np.clip(odds, -60, 60)))
        if np.abs(after - good).max() < 1e-6:
            break
        good = after
    return good


def judge_quality(documents: DataFrame, work: str, threshold: float = 0.5) -> DataFrame:
    """Per document row: doc_id, its counts, base_failed, probability and kept.

    Very short texts and texts made up of repeated passages fail outright
    (`base_failed`); the votes on the others train the model, and the posterior
    decides. Null and empty texts have no words and fail. `probability` is null
    for patterns that only failed texts have. The counts are written under `work`
    once, and the distinct vote patterns (at most 3 to the power of 8) go to the
    driver.
    """
    spark = documents.sparkSession
    map_texts(documents, traits, TRAITS).write.parquet(f"{work}/traits")
    measured = spark.read.parquet(f"{work}/traits").withColumn(
        "pattern", F.concat_ws(",", *(rule.cast("string") for rule in votes()))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    seen = measured.where(~F.col("base_failed")).groupBy("pattern").count().collect()
    patterns = np.array([row["pattern"].split(",") for row in seen], np.int64).reshape(len(seen), len(votes()))
    good = posteriors(patterns, np.array([row["count"] for row in seen], np.float64))
    table = spark.createDataFrame(
        [(row["pattern"], float(p)) for row, p in zip(seen, good)], "pattern string, probability double"
    )
    return (
        measured.join(F.broadcast(table), "pattern", "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "probability",
        )
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weakly supervised verdict on every document of the corpus."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "rule-verdicts"))
