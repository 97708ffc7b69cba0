"""Word splitting and row-wise text mapping shared by the corpus operators.

A word is a run of characters other than space and the controls U+0009 to
U+000D. Splitting UTF-8 bytes gives exactly these words, and lower-casing
bytes changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utf8(text: str | None) -> bytes:
    """The text's bytes; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def words(text: str | None) -> list[bytes]:
    return utf8(text).split()


def lower_words(text: str | None) -> list[bytes]:
    """The words with A-Z in lower case; other letters stay as they are."""
    return utf8(text).lower().split()


def fold_remainder(key: str, folds: int = 5) -> F.Column:
    """crc32 of the key's text modulo `folds`; a null key gives null."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def map_texts(
    documents: DataFrame,
    measure: Callable[[str | None], tuple],
    schema: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One output row per document: its key, then what `measure` returns for its text.

    `schema` declares the columns after the key. Documents are handled one at a
    time within Arrow batches, so memory is bounded by a batch. Only the two
    named columns are read; any others may have any name.
    """
    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    key_type = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = zip(*(measure(value.as_py()) for value in batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, kinds))],
                names=[key, *names],
            )

    fields = [part.split() for part in schema.split(",")]
    names = [name for name, _ in fields]
    kinds = [ARROW_TYPES[kind] for _, kind in fields]
    return rows.mapInArrow(run, f"{key} {key_type}, {schema}")


def expand_texts(
    documents: DataFrame,
    find: Callable[[str | None], list[tuple]],
    schema: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One output row per tuple that `find` returns for a text: the document's key, then the tuple."""
    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    key_type = rows.schema[key].dataType.simpleString()
    fields = [part.split() for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
            found = [(row, *item) for row, value in enumerate(batch.column(1)) for item in find(value.as_py())]
            if found:
                origin, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(origin, pa.int64())),
                        *(pa.array(column, ARROW_TYPES[kind]) for column, (_, kind) in zip(columns, fields)),
                    ],
                    names=[key, *(name for name, _ in fields)],
                )

    return rows.mapInArrow(run, f"{key} {key_type}, {schema}")


ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
}


def filter_texts(documents: DataFrame, keep: Callable[[str | None], bool], text: str = "text") -> DataFrame:
    """The rows whose text passes `keep`, with all their columns."""
    column = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(value.as_py()) for value in batch.column(column)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def rewrite_texts(documents: DataFrame, change: Callable[[str], str], text: str = "text") -> DataFrame:
    """All rows with `change` applied to their text; null texts and other columns stay."""
    column = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (value.as_py() for value in batch.column(column))
            changed = pa.array([None if value is None else change(value) for value in values], pa.string())
            columns = [changed if i == column else batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return documents.mapInArrow(run, documents.schema)
