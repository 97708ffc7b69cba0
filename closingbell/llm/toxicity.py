"""Toxicity scores from a factorisation machine over hashed terms.

Terms are the words and their first letters, so inflected and compounded forms
of an insult share weight; pairwise factors raise or lower the score of terms
that stand together, which additive weights cannot do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.factorization import FactorisationMachine, slot, train
from closingbell.llm.text import filter_texts, fold_remainder, lower_words, map_texts

#: Characters stripped from both ends of a word before it becomes a term.
PUNCTUATION = b".,;:!?\"'()[]{}<>|*#$%&-_/\\"
MEMO = 300_000


def word_slots(word: bytes) -> tuple[int, ...]:
    """Hashed terms of one word: itself and its first four, five and six bytes."""
    word = word.strip(PUNCTUATION)
    if not word:
        return ()
    return (slot(b"w" + word), *(slot(b"%d" % size + word[:size]) for size in (4, 5, 6) if len(word) >= size))


def terms(text: str | None) -> set[int]:
    found: set[int] = set()
    for word in set(lower_words(text)):
        found.update(word_slots(word))
    return found


def scorer(model: FactorisationMachine) -> Callable[[str | None], tuple[float]]:
    """Score function for one text; remembers a bounded number of words."""
    memo: dict[bytes, tuple[int, ...]] = {}

    def score(text: str | None) -> tuple[float]:
        active: set[int] = set()
        if len(memo) > MEMO:
            memo.clear()
        for word in set(lower_words(text)):
            known = memo.get(word)
            if known is None:
                known = memo[word] = tuple(model.columns[s] for s in word_slots(word) if s in model.columns)
            if known:
                active.update(known)
        return (model.probability(active),)

    return score


def score_toxicity(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.5, sample_rows: int = 12_000
) -> DataFrame:
    """Per document row: doc_id, held_out, score (0 to 1) and predicted.

    The model learns `labels.toxic` from at most about `sample_rows` labelled
    documents outside the held-out fifth. Null and empty texts have no terms
    and get the score of the bias; repeated rows are each scored.
    """
    model = train(documents, labels, "toxic", terms, sample_rows)
    return map_texts(documents, scorer(model), "score double").select(
        "doc_id",
        F.coalesce(fold_remainder("doc_id") == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.5, sample_rows: int = 12_000
) -> DataFrame:
    """The documents that score below `threshold`, with all their columns."""
    score = scorer(train(documents, labels, "toxic", terms, sample_rows))
    return filter_texts(documents, lambda text: score(text)[0] < threshold)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus."""
    return score_toxicity(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
