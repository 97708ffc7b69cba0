"""Length buckets with least padding, and batches of bounded token count.

Every sequence is padded to the upper edge of its bucket. Dynamic programming
over the corpus-wide length histogram finds the edges with the least padding in
total; then each bucket is cut into batches that hold a fixed token budget.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.text import map_texts, words
from closingbell.session import work_dir


def count_words(text: str | None) -> int:
    return len(words(text))


def best_edges(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper edges of at most `buckets` buckets with the least total padding.

    `lengths` ascend and the last is always an edge. cost[j] is the least
    padded size of the first j lengths with the buckets used so far. Ending a
    bucket that starts after length i costs rows[j] * x + (cost[i] - rows[i] * x)
    at edge x, a line for each i; as edges ascend, the lowest line only moves on,
    so each bucket takes one pass over the lengths.
    """
    edges, rows = [int(x) for x in lengths], [0, *(int(x) for x in np.cumsum(counts))]
    cost: list[int | None] = [0] + [None] * len(edges)
    choices = []
    for _ in range(min(buckets, len(edges))):
        step: list[int | None] = [None] * len(cost)
        choice = [0] * len(cost)
        lines: list[int] = []
        head = 0
        for j, edge in enumerate(edges, 1):
            if cost[j - 1] is not None:
                while len(lines) - head > 1 and above(cost, rows, *lines[-2:], j - 1):
                    lines.pop()
                lines.append(j - 1)
            while len(lines) - head > 1 and cost[lines[head + 1]] - cost[lines[head]] <= edge * (
                rows[lines[head + 1]] - rows[lines[head]]
            ):
                head += 1
            if len(lines) > head:
                i = choice[j] = lines[head]
                step[j] = cost[i] + (rows[j] - rows[i]) * edge
        cost = step
        choices.append(choice)
    found, j = [], len(edges)
    for choice in reversed(choices):
        found.append(edges[j - 1])
        j = choice[j]
    return found[::-1]


def above(cost: list[int], rows: list[int], a: int, b: int, c: int) -> bool:
    """Whether line b is nowhere lower than both its neighbours a and c."""
    return (cost[c] - cost[a]) * (rows[b] - rows[a]) <= (cost[b] - cost[a]) * (rows[c] - rows[a])


def pack(
    documents: DataFrame,
    work: str,
    token_budget: int = 65_536,
    buckets: int = 16,
    shard_rows: int = 50_000,
    count_tokens: Callable[[str | None], int] = count_words,
) -> DataFrame:
    """Per document row: doc_id, n_tokens, bucket, padded_length, batch and slot.

    A batch holds as many rows of one bucket as fit in `token_budget` at the
    padded length, and at least one, so longer texts stand alone and whole.
    Null and empty texts have length 0 and are packed too. Rows of a bucket are
    spread over shards of about `shard_rows` before they are numbered; each
    shard leaves at most one batch part-filled. The lengths are written under
    `work` once.
    """
    spark = documents.sparkSession
    map_texts(documents, lambda text: (count_tokens(text),), "n_tokens long").write.parquet(f"{work}/lengths")
    lengths = spark.read.parquet(f"{work}/lengths")
    histogram = lengths.groupBy("n_tokens").count().orderBy("n_tokens").toArrow()
    longest, rows = (column.to_numpy() for column in histogram.columns)
    edges = best_edges(longest, rows, buckets) or [0]
    held = np.bincount(np.searchsorted(edges, longest), rows, len(edges))
    plan = F.array(
        *(
            F.struct(
                F.lit(edge).cast("long").alias("padded_length"),
                F.lit(max(1, token_budget // max(edge, 1))).alias("size"),
                F.lit(int(count // shard_rows) + 1).alias("shards"),
            )
            for edge, count in zip(edges, held)
        )
    )
    bucket = sum(((F.col("n_tokens") > edge).cast("int") for edge in edges[:-1]), F.lit(0))
    placed = (
        lengths.withColumn("bucket", bucket)
        .withColumn("plan", F.element_at(plan, F.col("bucket") + 1))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.col("plan.shards")))
    )
    number = F.expr("row_number() over (partition by bucket, shard order by n_tokens, doc_id) - 1")
    return placed.withColumn("number", number).select(
        "doc_id",
        "n_tokens",
        "bucket",
        "plan.padded_length",
        F.concat_ws("-", "bucket", "shard", F.floor(F.col("number") / F.col("plan.size"))).alias("batch"),
        (F.col("number") % F.col("plan.size")).cast("int").alias("slot"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket and batch of every document of the corpus."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "packing"))
