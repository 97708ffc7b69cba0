"""How quality filters interact: what each removes, alone and after the others.

Every text gets a mask with one bit per filter that it fails. Counts per mask
answer all questions about any order of the filters, so texts are looked at once.

Copies are found in compressed radix tries of whole texts. Each task first puts
the texts of a batch in a trie, so that of many copies only the one with the
smallest id goes on. Those are range-partitioned by text prefix, with ranges
that adapt to the texts, and inserted in the tries of their range. The terminal
of a text holds the smallest id; a walk over the terminals marks larger ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.text import utf8
from closingbell.session import work_dir

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(5))
UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Characters of a text that decide its range. Texts that agree in all of them are told apart by a hash.
PREFIX = 200
#: A trie is walked and dropped once its texts have this many bytes and no copy can follow.
TRIE_BYTES = 16_000_000


def failed_filters(text: str | None) -> int:
    """Mask of the failed filters that need the text alone.

    A: under 100 words. B: under 80% of the words are distinct. C: over 10% of
    the characters are A-Z. D: a symbol of #$%&*| occurs.
    """
    data = utf8(text)
    words = data.split()
    return (
        SHORT * (len(words) < 100)
        | REPETITIVE * (100 * len(set(words)) < 80 * len(words))
        | CAPITALS * (100 * (len(data) - len(data.translate(None, UPPER))) > 10 * len(text or ""))
        | SYMBOLS * (len(data) != len(data.translate(None, b"#$%&*|")))
    )


class Node:
    """A trie node: the bytes that lead to it, and the rows (id, ...) whose text ends there."""

    __slots__ = ("label", "children", "rows")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, Node] = {}
        self.rows: list[tuple] = []


class TextTrie:
    """A compressed radix trie of whole texts."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = 0

    def insert(self, text: bytes, row: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(child.label) + 200
            elif not text.startswith(child.label, at):
                same = common_length(child.label, text, at)
                above = node.children[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                above.children[child.label[0]] = child
                child = above
            node, at = child, at + len(child.label)
        node.rows.append(row)
        self.size += 100

    def terminals(self) -> Iterator[list[tuple]]:
        """The rows of each distinct text."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            waiting.extend(node.children.values())
            if node.rows:
                yield node.rows


def common_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of `label` stand in `text` at `at`, by halving."""
    same, end = 0, len(label)
    while same < end:
        middle = (same + end + 1) // 2
        if text.startswith(label[same:middle], at + same):
            same = middle
        else:
            end = middle - 1
    return same


def local_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of (doc_id, part, text) rows; the text goes on only where a smaller id may hold it elsewhere.

    Equal rows of a batch become one with their count. Null ids are neither
    copies nor originals.
    """
    for batch in (whole.slice(at, 2048) for whole in batches for at in range(0, whole.num_rows, 2048)):
        trie, found = TextTrie(), Counter()
        for key, part, text in zip(*(column.to_pylist() for column in batch.columns)):
            mask = failed_filters(text)
            if key is None:
                found[key, part, mask, None] += 1
            else:
                trie.insert(data := utf8(text), (key, part, mask, data))
        for rows in trie.terminals():
            least = min(row[0] for row in rows)
            found.update((key, part, mask | COPY, None) if key > least else (key, part, mask, data) for key, part, mask, data in rows)
        types = [batch.column(0).type, pa.string(), pa.int32(), pa.binary()]
        columns = [pa.array(column, one) for column, one in zip(zip(*found), types)]
        columns.append(pa.array(found.values(), pa.int64()))
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "mask", "text", "docs"])


def mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of (doc_id, part, mask, text, docs, hash) rows of one range, sorted so that copies are adjacent."""
    trie, last, kind = TextTrie(), None, None

    def walk() -> pa.RecordBatch:
        rows = []
        for same in trie.terminals():
            least = min(row[0] for row in same)
            rows += [(key, part, mask | COPY * (key > least), docs) for key, part, mask, docs in same]
        types = [kind, pa.string(), pa.int32(), pa.int64()]
        columns = [pa.array(column, one) for column, one in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "mask", "docs"])

    for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
        kind = batch.column(0).type
        for key, part, mask, text, docs, digest in zip(*(column.to_pylist() for column in batch.columns)):
            if trie.size > TRIE_BYTES and digest != last:
                yield walk()
                trie = TextTrie()
            trie.insert(text, (key, part, mask, docs))
            last = digest
    if trie.size:
        yield walk()


def filter_masks(documents: DataFrame, work: str) -> DataFrame:
    """Rows (doc_id, part, mask, docs): the failed filters of all documents; `part` is their language."""
    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    rows = documents.select("doc_id", part, F.col("text").cast("string").alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {key_type}, part string, mask int, %sdocs long"
    rows.mapInArrow(local_copies, shape % "text binary, ").write.parquet(f"{work}/texts")
    found = documents.sparkSession.read.parquet(f"{work}/texts")
    order = [F.substring("text", 1, PREFIX), F.col("hash")]
    ranges = found.where("text is not null").withColumn("hash", F.xxhash64("text"))
    ranges = ranges.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranges.mapInArrow(mark_copies, shape % "").union(found.where("text is null").drop("text"))


def order_effects(filters: str = FILTERS) -> list[tuple]:
    """What happens to a text with a given mask at each step of each order of the filters.

    Rows (mask, filter_order, step, kept, removed, redundant, unique_fails,
    shapley), all 0 or 1 but the last: the number of orders in which the
    step's filter is the one that removes the text.
    """
    rows = []
    for order in permutations(range(len(filters))):
        name = "".join(filters[i] for i in order)
        for mask in range(1 << len(filters)):
            earlier = 0
            for step, i in enumerate(order, 1):
                fails, gone = mask >> i & 1, int(mask & earlier != 0)
                earlier |= 1 << i
                first = factorial(len(filters)) // mask.bit_count() if fails else 0
                alone = int(mask == 1 << i)
                rows.append((mask, name, step, int(not mask & earlier), fails & ~gone, fails & gone, alone, first))
    return rows


def audit_filters(documents: DataFrame, labels: DataFrame, work: str) -> DataFrame:
    """One row per language, order of the five filters and step, with counts of documents.

    kept: left after the step; removed: taken out by it; redundant: failing
    its filter but gone before; unique_fails: failing no other filter;
    good_lost and toxic_lost: removed documents with these labels; shapley:
    what the filter removes, summed over all orders. A null language counts as
    empty, and so does a null text. Repeated rows are all counted and are no
    copies of each other; of several labels of an id the largest counts. An
    empty table gives no rows.
    """
    spark = documents.sparkSession
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    cells = (
        filter_masks(documents, work)
        .join(marks, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum(F.when(F.col("quality") == 1, F.col("docs")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("toxic"),
        )
    )
    steps = spark.createDataFrame(
        order_effects(),
        "mask int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int",
    )
    return (
        cells.join(F.broadcast(steps), "mask")
        .groupBy("part", "filter_order", "step")
        .agg(
            *(F.sum(F.col("docs") * F.col(name)).alias(name) for name in ("kept", "removed", "redundant", "unique_fails")),
            F.sum(F.col("good") * F.col("removed")).alias("good_lost"),
            F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
            F.sum(F.col("docs") * F.col("shapley")).alias("shapley"),
        )
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interaction of the filters over the whole corpus."""
    return audit_filters(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/labels.parquet"),
        work_dir(spark, "filter-audit"),
    )
