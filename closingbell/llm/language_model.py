"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word given the words before it is split in two:

    P(word | history) = P(class | history) * P(word | class)

Classes are frequent word endings. The first factor is a softmax whose trained
weights are looked up by hashed features of the history: the last word, the last
two words, the word before the last alone (a skip feature), and the last three
classes. The second is a softmax over the words of the class by their corpus
counts, with room for one unseen word. Both sum to one over all words, so texts
get true probabilities, and equal texts get equal ones.

Texts are read once and stored in chunks, one row each: the training updates and
the scores work on whole chunks, and only word counts and the model move.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from closingbell.llm.text import fold_remainder, lower_words
from closingbell.session import work_dir

CLASSES = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Tokens scored or trained on at a time; a token's place in its batch fits BATCH_BITS.
BATCH_BITS = 14
BATCH = 1 << BATCH_BITS
#: Tokens that share one list of words.
CHUNK = 2_500_000
#: Weight rows sent as one piece.
BLOCK = 4096


def read_tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and last two bytes of each word, with the end of the text as a last word."""
    found = lower_words(text)
    found.append(b"")
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    letters = np.frombuffer(b"\0\0" + b"".join(found), np.uint8).astype(np.int64)
    ends = np.cumsum(sizes) + 1
    endings = np.where(sizes > 1, letters[ends - 1] * 256, 0) + np.where(sizes > 0, letters[ends], 0)
    return hashes, endings


def weight_rows(tokens: int) -> int:
    """Rows of hashed feature weights for so many training tokens.

    The cube root lets the model grow with the corpus and still fit a worker:
    8 MB for half a gigabyte of text, 0.5 GB for a hundred terabytes.
    """
    return int(150 * np.cbrt(tokens)) + 1


def history(hashes: np.ndarray, classes: np.ndarray, starts: np.ndarray, rows: int) -> np.ndarray:
    """Weight rows of each token's history features; texts start with an empty history."""

    def before(values: np.ndarray, steps: int) -> np.ndarray:
        moved = np.zeros(len(values), np.uint64)
        moved[steps:] = values[:-steps] if steps < len(values) else 0
        for step in range(steps):
            moved[np.minimum(starts + step, len(values) - 1)] = 0
        return moved

    last, second = before(hashes, 1), before(hashes, 2)
    kinds = (classes + 1).astype(np.uint64)
    shape = before(kinds, 1) + np.uint64(64) * before(kinds, 2) + np.uint64(4096) * before(kinds, 3)
    mixed = np.stack([last, second ^ np.uint64(1), last * np.uint64(3) ^ second, shape ^ np.uint64(2)])
    half = np.uint64(32)
    return (((mixed * MIX) >> half) * np.uint64(rows) >> half).astype(np.int64)


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over classes for each token; the last weight row is the bias."""
    scores = weights[rows[0]] + weights[-1]
    for row in rows[1:]:
        scores += weights[row]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def pack_ids(ids: np.ndarray) -> bytes:
    """Word numbers as compressed planes of their low, middle and high bytes, after their count."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return len(ids).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_ids(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * count, "zstd", asbytes=True), np.uint8)
    return planes.reshape(4, -1).T.copy().view("<u4").ravel()


@dataclass
class Vocabulary:
    """Corpus totals of the training texts: tokens, distinct words, and the same per class."""

    tokens: int
    words: int
    class_of: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    def word_chances(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Chance of words within their class, by their counts in training texts."""
        return (counts + 0.5) / (self.class_tokens + 0.5 * (self.class_words + 1))[classes]


def encode(documents: DataFrame) -> DataFrame:
    """Texts as word numbers, in chunks that each are one row with its own list of words.

    Per text: doc_ids, held and sizes (tokens). Per word: its hash, ending and
    count in the chunk's training texts.
    """
    rows = documents.select(
        "doc_id", "text", F.coalesce(fold_remainder("doc_id") == 1, F.lit(False)).alias("held_out")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()

    def chunk(name: str, keys: list, held: list[bool], tokens: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        hashes, endings = (np.concatenate(column) for column in zip(*tokens))
        sizes = np.array([len(found) for found, _ in tokens])
        words, first, ids, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which compress best.
        order = np.argsort(-uses, kind="stable")
        number = np.empty(len(words), np.uint32)
        number[order] = np.arange(len(words), dtype=np.uint32)
        words, first, ids = words[order], first[order], number[ids]
        columns = {
            "chunk": pa.array([name]),
            "doc_ids": pa.array([keys], pa.list_(key_type)),
            "held": pa.array([held], pa.list_(pa.bool_())),
            "sizes": pa.array([sizes], pa.list_(pa.int64())),
            "ids": pa.array([pack_ids(ids)], pa.binary()),
            "words": pa.array([words.view(np.int64)], pa.list_(pa.int64())),
            "endings": pa.array([endings[first].astype(np.int32)], pa.list_(pa.int32())),
            "counts": pa.array([np.bincount(ids[np.repeat(~np.array(held), sizes)], minlength=len(words))], pa.list_(pa.int64())),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, size = TaskContext.get().partitionId(), 0, 0
        keys, held, tokens = [], [], []
        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text, flag in zip(*(batch.column(i) for i in range(3))):
                keys.append(key.as_py())
                held.append(flag.as_py())
                tokens.append(read_tokens(text.as_py()))
                size += len(tokens[-1][0])
                if size >= CHUNK:
                    yield chunk(f"{task}-{number}", keys, held, tokens, key_type)
                    number, size = number + 1, 0
                    keys, held, tokens = [], [], []
        if tokens:
            yield chunk(f"{task}-{number}", keys, held, tokens, key_type)

    return rows.mapInArrow(
        run,
        f"chunk string, doc_ids array<{kind}>, held array<boolean>, sizes array<long>, ids binary, "
        "words array<long>, endings array<int>, counts array<long>",
    )


def read_vocabulary(totals: DataFrame) -> Vocabulary:
    """Corpus totals, and the classes: the endings with the most tokens, the last class for all others."""
    endings = totals.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toArrow()
    code, tokens, words = (endings.column(i).to_numpy().astype(np.int64) for i in range(3))
    class_of = np.full(1 << 16, CLASSES - 1)
    top = np.lexsort((code, -tokens))[: CLASSES - 1]
    class_of[code[top]] = np.arange(len(top))
    return Vocabulary(
        int(tokens.sum()), int(words.sum()), class_of,
        np.bincount(class_of[code], tokens, CLASSES), np.bincount(class_of[code], words, CLASSES),
    )


def values(column: pa.Array | pa.ChunkedArray, row: int = 0) -> np.ndarray:
    """The list in one row of a column, as numbers."""
    return column[row].values.to_numpy(zero_copy_only=False)


def slices(ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts of at least BATCH tokens at a time: their word numbers and sizes; the last may have fewer."""
    ends = np.cumsum(sizes)
    text, token = 0, 0
    while text < len(sizes):
        stop = min(int(np.searchsorted(ends, token + BATCH)) + 1, len(sizes))
        yield ids[token : ends[stop - 1]], sizes[text:stop]
        text, token = stop, int(ends[stop - 1])


def descend(weights: np.ndarray, seen: np.ndarray, used: np.ndarray, rows: np.ndarray, truth: np.ndarray, rate: float) -> None:
    """One adaptive gradient step on a batch of tokens, in place."""
    error = class_chances(weights, rows)
    error[np.arange(len(truth)), truth] -= 1
    # Sorting rows together with the places of their tokens brings equal rows together.
    keys = np.sort((rows << BATCH_BITS | np.arange(len(truth))).ravel())
    ordered = keys >> BATCH_BITS
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    touched = np.append(ordered[first], len(weights) - 1)
    count = np.append(np.diff(np.append(first, len(keys))), len(truth)).astype(np.float32)
    sums = np.add.reduceat(error[keys & (BATCH - 1)], first)
    step = np.concatenate([sums, error.sum(axis=0, keepdims=True)]) / np.sqrt(count)[:, None]
    seen[touched] += (step**2).mean(axis=1)
    used[touched] += count
    weights[touched] -= rate * step / np.sqrt(seen[touched])[:, None]


def train_weights(chunks: DataFrame, vocabulary: Vocabulary, rounds: int = 3, rate: float = 0.3) -> np.ndarray:
    """Weights after one pass over all training texts, in `rounds` distributed updates.

    In each round every worker takes gradient steps on its share of every
    `rounds`-th text, starting from the common weights. The changes are averaged
    by how many tokens of a worker touched each weight row. What workers send
    back has the size of the model, not of the corpus.
    """
    rows = weight_rows(vocabulary.tokens)
    weights = np.zeros((rows + 1, CLASSES), np.float32)
    workers = chunks.sparkSession.sparkContext.defaultParallelism
    texts = chunks.select("held", "sizes", "ids", "words", "endings")

    def update(start: np.ndarray, turn: int) -> DataFrame:
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, used = start.copy(), np.ones(len(start), np.float32), np.zeros(len(start), np.float32)
            for batch in batches:
                for row in range(len(batch)):
                    held, sizes, _, words, endings = (values(batch.column(i), row) if i != 2 else None for i in range(5))
                    chosen = ~held.astype(bool) & (np.arange(len(sizes)) % rounds == turn)
                    ids = unpack_ids(batch.column(2)[row].as_py())[np.repeat(chosen, sizes)]
                    hashes, classes = words.view(np.uint64), vocabulary.class_of[endings]
                    for part, lengths in slices(ids, sizes[chosen]):
                        truth = classes[part]
                        found = history(hashes[part], truth, np.cumsum(lengths) - lengths, rows)
                        for at in range(0, len(part), BATCH):
                            descend(own, seen, used, found[:, at : at + BATCH], truth[at : at + BATCH], rate)
            if used.any():
                change = np.concatenate([(own - start) * used[:, None], used[:, None]], axis=1)
                for number, at in enumerate(range(0, len(start), BLOCK)):
                    piece = change[at : at + BLOCK].tobytes()
                    yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()), "change": [piece]})

        return texts.coalesce(workers).mapInArrow(learn, "block int, change binary")

    def add(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in pieces:
            for piece in batch.column("change"):
                total = total + np.frombuffer(piece.as_py(), np.float32).astype(np.float64)
            block = batch.column("block")[:1]
        yield pa.RecordBatch.from_pydict({"block": block, "change": [total.astype(np.float32).tobytes()]})

    for turn in range(rounds):
        summed = update(weights, turn).groupBy("block").applyInArrow(add, "block int, change binary").toArrow()
        weights = weights.copy()
        for block, change in zip(summed.column("block"), summed.column("change")):
            sums = np.frombuffer(change.as_py(), np.float32).reshape(-1, CLASSES + 1)
            at = block.as_py() * BLOCK
            weights[at : at + len(sums)] += sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    return weights


def score_chunks(chunks: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Scores of encoded texts, chunk by chunk, with the corpus counts of the chunk's words."""
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    floor = vocabulary.tokens + 0.5 * (vocabulary.words + 1)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        hashes, classes = values(left.column("words")).view(np.uint64), vocabulary.class_of[values(left.column("endings"))]
        count = np.zeros(len(hashes), np.int64)
        count[right.column("id").to_numpy()] = right.column("count").to_numpy()
        measures = [
            (count > 0).astype(np.int64), np.log10((count + 0.5) / floor), np.log10(vocabulary.word_chances(count, classes)),
        ]
        sizes, sums = values(left.column("sizes")), []
        for ids, lengths in slices(unpack_ids(left.column("ids")[0].as_py()), sizes):
            starts, truths = np.cumsum(lengths) - lengths, classes[ids]
            rows = history(hashes[ids], truths, starts, len(weights) - 1)
            outer = np.empty(len(ids))
            for at in range(0, len(ids), BATCH):
                truth = truths[at : at + BATCH]
                outer[at : at + BATCH] = class_chances(weights, rows[:, at : at + BATCH])[np.arange(len(truth)), truth]
            known, base, inner = (measure[ids] for measure in measures)
            total = np.log10(np.maximum(outer, 1e-30)) + inner
            sums.append([np.add.reduceat(column, starts) for column in (known, base, total)])
        known, base, total = (np.concatenate(column) for column in zip(*sums))
        return pa.table({
            "doc_id": left.column("doc_ids")[0].values, "held_out": left.column("held")[0].values,
            "n_tokens": sizes, "n_known": known, "base_score": base, "score": total,
        })

    return chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )


def score_texts(documents: DataFrame, work: str) -> DataFrame:
    """Per document row: its log10 probability under the model (score) and under word frequencies (base_score).

    The model learns from the texts whose crc32 remainder is not 1; the others
    are held out. n_tokens counts the words and one end, so null and empty texts
    have one token. n_known counts tokens seen in training, train_tokens is the
    size of the training texts. Repeated rows are scored each, an empty table
    gives no rows. Encoded texts are written under `work`.
    """
    spark = documents.sparkSession
    encode(documents).write.option("compression", "zstd").parquet(f"{work}/encoded")
    chunks, lists = (spark.read.parquet(f"{work}/encoded") for _ in range(2))
    words = lists.select("chunk", F.posexplode(F.arrays_zip("words", "endings", "counts"))).select(
        "chunk", F.col("pos").alias("id"), F.col("col.words").alias("word"),
        F.col("col.endings").alias("ending"), F.col("col.counts").alias("count"),
    )
    totals = words.where("count > 0").groupBy("word").agg(F.sum("count").alias("count"), F.first("ending").alias("ending"))
    totals.write.parquet(f"{work}/totals")
    totals = spark.read.parquet(f"{work}/totals")
    vocabulary = read_vocabulary(totals)
    weights = train_weights(chunks, vocabulary)
    counts = words.select("chunk", "id", "word").join(totals.select("word", "count"), "word").select("chunk", "id", "count")
    return score_chunks(chunks.drop("counts"), counts, vocabulary, weights).select(
        "doc_id", "held_out", "n_tokens", "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document of the corpus."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "language-model"))
