"""Importance resampling towards a target distribution of word n-grams.

Texts are compared with a target corpus by the buckets that their n-grams hash
to. A text weighs the mean log ratio of its buckets' shares in the target and in
the corpus; seeded Gumbel noise on the weights turns the highest scores into a
draw without replacement.

N-grams come from one regular-expression scan: separators are collapsed to
single spaces, and overlapping matches with boundary lookarounds begin at every
word and give the span of each n-gram that starts there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.ordering import numbered
from closingbell.llm.text import map_texts, utf8
from closingbell.session import work_dir

#: What stands between words once A-Z are lower case: all ASCII except digits and a-z.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngram_pattern(longest: int) -> regex.Pattern:
    """Matches from each word's start; group k ends where the run of k words ends."""
    return regex.compile(rb"(?<![^ ])([^ ]+)" + rb"( [^ ]+)?" * (longest - 1) + rb"(?![^ ])")


def collapse(text: str | None) -> bytes:
    """The words of a text in lower case, with one space between them."""
    return SEPARATORS.sub(b" ", utf8(text).lower()).strip(b" ")


def ngrams(line: bytes, pattern: regex.Pattern) -> Iterator[bytes]:
    """All runs of words of a collapsed text, repeats included."""
    for match in pattern.finditer(line, overlapped=True):
        start = match.start()
        for _, end in match.regs[1:]:
            if end > 0:
                yield line[start:end]


def bucket_reader(longest: int, buckets: int) -> Callable[[str | None], tuple[int, bytes]]:
    """Gives the number of words of a text and the bucket of each of its n-grams."""
    pattern = ngram_pattern(longest)
    kind = bucket_type(buckets)

    def read(text: str | None) -> tuple[int, bytes]:
        line = collapse(text)
        found = np.fromiter(map(crc32, ngrams(line, pattern)), np.uint32) % np.uint32(buckets)
        return len(line.split()), found.astype(kind).tobytes()

    return read


def bucket_type(buckets: int) -> str:
    """The smallest unsigned integer that numbers all buckets."""
    return "<u2" if buckets <= 1 << 16 else "<u4"


def count_buckets(features: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of a table fall in each bucket; tasks send one row per bucket at most."""
    kind = bucket_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "count"])

    found = features.select("buckets").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count"))
    bucket, count_ = (column.to_numpy() for column in found.toArrow().columns)
    total = np.zeros(buckets, np.int64)
    total[bucket] = count_
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    size = len(corpus)
    s_all, t_all = float(corpus.sum() + size), float(target.sum() + size)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    work: str,
    percent: int = 25,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Per document row: doc_id, n_features, weight, score and rank (null if not drawn).

    `percent` of the texts with at least `least_words` words are drawn. Null
    and empty texts have no features and weight 0. Equal scores rank by
    doc_id; repeated rows are each ranked. Without target texts all buckets
    compare with an even share. Buckets of all texts are written under `work`.
    """
    spark = documents.sparkSession
    read = bucket_reader(longest, buckets)
    map_texts(documents, read, "n_words long, buckets binary").write.parquet(f"{work}/features")
    features = spark.read.parquet(f"{work}/features")
    wanted = target.select(F.lit(0).alias("doc_id"), "text")
    gains = bucket_gains(
        count_buckets(features, buckets), count_buckets(map_texts(wanted, read, "n_words long, buckets binary"), buckets)
    )
    kind = bucket_type(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), kind) for value in batch.column(2)]
            sizes = [len(one) for one in found]
            weights = [int(gains[one].sum()) // max(len(one), 1) for one in found]
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    key_type = features.schema["doc_id"].dataType.simpleString()
    weighed = features.select("doc_id", "n_words", "buckets").mapInArrow(
        weigh, f"doc_id {key_type}, n_words long, n_features long, weight long"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored.write.parquet(f"{work}/scores")
    scored = spark.read.parquet(f"{work}/scores")

    long_enough = scored.where(F.col("n_words") >= least_words)
    drawn = percent * long_enough.count() // 100
    ranked = numbered(long_enough, [F.desc("score"), F.asc("doc_id")], f"{work}/ranked", "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights and ranks of all documents of the corpus, drawn towards the benchmark texts."""
    return resample(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
        work_dir(spark, "resampling"),
    )
