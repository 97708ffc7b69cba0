"""Text quality scores from a factorisation machine.

Inputs are hashed words, word shapes, and binned statistics of the text's
structure and size. Pairwise factors let a statistic count differently
depending on the others, such as repetition in a short or a long text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.factorization import FactorisationMachine, slot, train
from closingbell.llm.text import fold_remainder, map_texts, utf8

MEMO = 300_000
#: Upper edges of the bins for shares between 0 and 1.
EDGES = (0.001, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.97)
LETTERS = re.compile(rb"[a-z\x80-\xff]+")
CAPITALS = re.compile(rb"[A-Z]+")
DIGITS = re.compile(rb"[0-9]+")
SYMBOLS = re.compile(rb"[^A-Za-z0-9\x80-\xff\s.,;:'\"()-]")


def word_slots(word: bytes) -> tuple[int, int]:
    """Hashed slots of a word and of its shape: runs of letters, capitals and digits become one sign each."""
    shape = DIGITS.sub(b"0", CAPITALS.sub(b"A", LETTERS.sub(b"a", word[:40])))
    return slot(b"w" + word.lower()), slot(b"s" + shape)


def binned(name: bytes, share: float) -> int:
    return slot(b"%s%d" % (name, sum(share > edge for edge in EDGES)))


def structure(data: bytes, found: list[bytes], counts: Counter) -> list[int]:
    """Binned statistics of a text: size, repetition, capitals, symbols and lines."""
    total = max(len(found), 1)
    lines = [line for line in data.split(b"\n") if line.strip()]
    capitals = sum(count for word, count in counts.items() if len(word) > 1 and word.isupper())
    repeats = sum(a == b for a, b in zip(found, found[1:]))
    return [
        slot(b"size%d" % len(found).bit_length()),
        slot(b"width%d" % (sum(map(len, found)) // total)),
        slot(b"lines%d" % len(lines).bit_length()),
        binned(b"distinct", len(counts) / total),
        binned(b"top", max(counts.values(), default=0) / total),
        binned(b"repeats", repeats / total),
        binned(b"capitals", capitals / total),
        binned(b"symbols", len(SYMBOLS.findall(data)) / total),
        binned(b"same-lines", 1 - len(set(lines)) / max(len(lines), 1)),
    ]


def features(text: str | None) -> set[int]:
    data = utf8(text)
    found = data.split()
    counts = Counter(found)
    slots = set(structure(data, found, counts))
    for word in counts:
        slots.update(word_slots(word))
    return slots


def scorer(model: FactorisationMachine) -> Callable[[str | None], tuple[float]]:
    """Score function for one text; remembers a bounded number of words."""
    memo: dict[bytes, tuple[int, ...]] = {}

    def kept(slots: tuple[int, ...] | list[int]) -> tuple[int, ...]:
        return tuple(model.columns[s] for s in slots if s in model.columns)

    def score(text: str | None) -> tuple[float]:
        data = utf8(text)
        found = data.split()
        counts = Counter(found)
        active = set(kept(structure(data, found, counts)))
        if len(memo) > MEMO:
            memo.clear()
        for word in counts:
            known = memo.get(word)
            if known is None:
                known = memo[word] = kept(word_slots(word))
            if known:
                active.update(known)
        return (model.probability(active),)

    return score


def score_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 12_000
) -> DataFrame:
    """Per document row: doc_id, held_out, score (0 to 1, higher is better) and predicted.

    The model learns `labels.quality` from at most about `sample_rows` labelled
    documents outside the held-out fifth. Null and empty texts are scored by
    their (zero) size; repeated rows are each scored.
    """
    model = train(documents, labels, "quality", features, sample_rows)
    return map_texts(documents, scorer(model), "score double").select(
        "doc_id",
        F.coalesce(fold_remainder("doc_id") == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document of the corpus."""
    return score_quality(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
