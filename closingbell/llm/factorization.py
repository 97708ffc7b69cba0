"""Factorisation machines over hashed binary features.

A document is the set of its active features. Its log-odds are

    bias + sum_i w_i + sum_{i<j} <v_i, v_j>

and the pairwise sum is computed in time linear in the number of features as
half of (square of the summed vectors - sum of the squared vectors).

Features live in a hashed space; training keeps only the slots that tell the
classes apart, so the model is small whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.text import fold_remainder, map_texts
from closingbell.session import work_dir

SLOTS = 1 << 24


def slot(feature: bytes) -> int:
    return crc32(feature) & (SLOTS - 1)


@dataclass
class FactorisationMachine:
    """Weights of the kept slots; `columns` maps a slot to its row in the arrays."""

    columns: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, active: Iterable[int]) -> float:
        """Probability of the positive class for a set of active columns."""
        index = np.fromiter(active, np.int64)
        vectors = self.factors[index]
        total = vectors.sum(axis=0)
        pairs = 0.5 * float((total * total).sum() - (vectors * vectors).sum())
        odds = self.bias + float(self.weights[index].sum()) + pairs
        return float(1.0 / (1.0 + np.exp(-np.clip(odds, -60, 60))))


def select_slots(hashed: DataFrame, keep: int, min_rows: int) -> dict[int, int]:
    """The `keep` slots whose frequency differs most between the classes (two-proportion z score).

    `hashed` has a row (label, slots) per text. Slots are counted and ranked on
    the cluster; only the chosen ones are collected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(value.as_buffer(), np.uint32) for value in batch.column(1)]
            slots, inverse = np.unique(np.concatenate(rows), return_inverse=True)
            marks = np.repeat(batch.column(0).to_numpy(), [len(row) for row in rows])
            hits = np.bincount(inverse, marks, len(slots)).astype(np.int64)
            columns = [slots.astype(np.int64), np.bincount(inverse, minlength=len(slots)), hits]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["slot", "rows", "hits"])

    total, positive = hashed.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    negative = total - positive
    if not positive or not negative:
        return {}
    counts = hashed.mapInArrow(count, "slot long, rows long, hits long").groupBy("slot")
    counts = counts.agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits")).where(F.col("rows") >= min_rows)
    share = (F.col("rows") + 1) / (total + 2)
    spread = F.sqrt(share * (1 - share) * (1 / positive + 1 / negative))
    score = F.abs(F.col("hits") / positive - (F.col("rows") - F.col("hits")) / negative) / spread
    best = counts.withColumn("score", score).where("score > 2").orderBy(F.desc("score"), "slot").limit(keep)
    return {row["slot"]: column for column, row in enumerate(best.select("slot").collect())}


def fit(
    rows: list[np.ndarray],
    labels: np.ndarray,
    columns: dict[int, int],
    rank: int = 4,
    epochs: int = 15,
    rate: float = 0.1,
    decay: float = 1e-4,
    batch: int = 256,
) -> FactorisationMachine:
    """Fit by logistic loss with adaptive gradient steps over mini-batches.

    `columns` numbers the slots that the model may use; `rows` hold the
    numbers active in each text. Without any the model answers with the share
    of positives.
    """
    labels = np.asarray(labels, np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    size = len(columns)
    random = np.random.default_rng(7)
    weights, factors = np.zeros(size + 1), random.normal(0, 0.01, (size + 1, rank))
    factors[size] = 0
    if columns:
        # The last column stands in every row: it carries the bias and keeps rows from being empty.
        active = [np.append(row, size).astype(np.int64) for row in rows]
        seen_w, seen_f = np.full(size + 1, 1e-6), np.full((size + 1, rank), 1e-6)
        weights[size] = bias
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                lengths = np.array([len(active[i]) for i in chosen])
                index = np.concatenate([active[i] for i in chosen])
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                vectors = factors[index]
                total = np.add.reduceat(vectors, starts)
                squares = np.add.reduceat(vectors * vectors, starts)
                odds = np.add.reduceat(weights[index], starts) + 0.5 * (total**2 - squares).sum(axis=1)
                error = (1 / (1 + np.exp(-np.clip(odds, -60, 60))) - labels[chosen]) / len(chosen)
                spread = np.repeat(error, lengths)
                step = np.bincount(index, spread, size + 1) + decay * weights * (np.arange(size + 1) < size)
                seen_w += step**2
                weights -= rate * step / np.sqrt(seen_w)
                pull = spread[:, None] * (np.repeat(total, lengths, axis=0) - vectors)
                step = np.stack([np.bincount(index, pull[:, k], size + 1) for k in range(rank)], axis=1) + decay * factors
                step[size] = 0
                seen_f += step**2
                factors -= 0.3 * rate * step / np.sqrt(seen_f)
        bias = float(weights[size])
    return FactorisationMachine(columns, bias, weights[:size], factors[:size])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About `rows` labelled training documents, chosen by a hash of their id.

    Documents whose crc32 remainder is 0 are held out. The chosen ids are
    bounded by `rows`, so the join with the texts broadcasts them. An id with
    several labels keeps its largest one.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & (fold_remainder("doc_id") != 0))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    share = rows / max(known.count(), 1)
    position = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = known.where(position < int(share * 1_000_000) + 1)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    features: Callable[[str | None], set[int]],
    sample_rows: int,
    keep: int = 4096,
    min_rows: int = 4,
    **settings,
) -> FactorisationMachine:
    """Fit a machine on a bounded sample; `features` gives a text's hashed slots.

    The driver receives the `keep` slots that tell the classes apart and which
    of them each sampled text has, never all features.
    """
    spark = documents.sparkSession
    sample = labelled_sample(documents, labels, label, sample_rows).withColumn(
        "text", F.concat(F.col("label").cast("string"), F.coalesce("text", F.lit("")))
    )

    def hashed(text: str) -> tuple[int, bytes]:
        return int(text[0]), np.array(sorted(features(text[1:])), np.uint32).tobytes()

    path = work_dir(spark, "features")
    map_texts(sample, hashed, "label int, slots binary").select("label", "slots").write.parquet(path)
    found = spark.read.parquet(path)
    columns = select_slots(found, keep, min_rows)
    slots = np.array(sorted(columns), np.uint32)
    numbers = np.array([columns[slot] for slot in slots.tolist()], np.uint32)

    def active(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (np.frombuffer(value.as_buffer(), np.uint32) for value in batch.column(1))
            kept = [numbers[np.isin(slots, row, assume_unique=True)].tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary())], names=["label", "columns"])

    table = found.mapInArrow(active, "label int, columns binary").toArrow()
    rows = [np.frombuffer(value.as_buffer(), np.uint32) for value in table.column("columns")]
    return fit(rows, table.column("label").to_numpy(), columns, **settings)
