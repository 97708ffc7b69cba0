"""Report files as the exchange delivers them: daily ZIP archives and loose CSV files.

Headers differ between files of one report in column order, case, padding and
spaces, so each file is read by its own header.  A file keeps its name and the
landing time of the archive it came in, which tells a corrected resend from the
original.  Files that cannot be used are set aside with the reason, and files
of no feed are skipped.
"""

from __future__ import annotations

import csv
import io
import tempfile
import zipfile
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.sources.archives import MEMBER_KINDS
from closingbell.sources.feeds import PRICE_CSV_COLUMNS, normalize_header

# Columns of each report; those after the bar may be absent from a file and are then null.
REPORTS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "prices": (
        tuple(c for c in PRICE_CSV_COLUMNS if c not in ("mkt", "corp_ind", "trades", "net_trdqty")),
        ("mkt", "corp_ind", "trades", "net_trdqty"),
    ),
    "mcap": (
        ("symbol", "series", "market_cap_rs"),
        ("trade_date", "security_name", "category", "last_trade_date", "face_value", "issue_size", "close_price"),
    ),
    "pe": (("symbol", "adjusted_pe"), ("series", "security", "symbol_pe")),
    "movers": (("gain_loss", "security"), ("series", "close_price", "prev_cl_pr")),
    "breakouts": (("security", "new_status"), ("new", "previous")),
}
FILE_KINDS = MEMBER_KINDS | {"pe": "pe"}
BATCH_ROWS = 10_000
#: A batch of rows from Spark holds up to 10,000 of these.
PIECE_BYTES = 4096

Row = tuple[str, str, str | None, list[str | None] | None]


def report_rows(kind: str, name: str, text: io.TextIOBase) -> Iterator[Row]:
    """Rows (kind, file name, problem, values) of one CSV file, values in the report's column order."""
    needed, optional = REPORTS[kind]
    rows = csv.reader(text)
    header = [normalize_header(cell) for cell in next(rows, [])]
    missing = [c for c in needed if c not in header]
    if missing:
        yield kind, name, "no column " + ", ".join(missing), None
        return
    places = [header.index(c) if c in header else len(header) for c in (*needed, *optional)]
    for row in rows:
        if row:
            yield kind, name, None, [(row[at] or None) if at < len(row) else None for at in places]


def file_rows(path: str, file: BinaryIO) -> Iterator[Row]:
    """Rows of all report files in one landed file, read as they are asked for."""
    name = path.rsplit("/", 1)[-1]
    kind = FILE_KINDS.get(name[:2].lower())
    read = partial(io.TextIOWrapper, encoding="utf-8-sig", errors="replace", newline="")
    try:
        if name.lower().endswith(".csv"):
            if kind:
                yield from report_rows(kind, name, read(file))
            return
        with zipfile.ZipFile(file) as archive:
            for info in archive.infolist():
                name = info.filename.rsplit("/", 1)[-1]
                kind = MEMBER_KINDS.get(name[:2].lower())
                if kind:
                    yield from report_rows(kind, name, read(archive.open(info)))
    except (zipfile.BadZipFile, csv.Error) as error:
        yield kind or "archive", name, f"unreadable: {error}", None


def file_pieces(files: DataFrame) -> DataFrame:
    """The content of each file as rows of at most PIECE_BYTES, in order, so that no Python batch holds whole files."""
    last = f"cast(greatest(length(c) - 1, 0) div {PIECE_BYTES} as int)"
    cut = f"transform(sequence(0, {last}), i -> substring(c, i * {PIECE_BYTES} + 1, {PIECE_BYTES}))"
    # The outer transform fetches the content once a file; named inside, it would be copied for each piece.
    cut = f"transform(array(content), c -> {cut})[0]"
    return files.select("path", "modificationTime", F.explode(F.expr(cut)).alias("piece"))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the reports in ``folder``: kind, file_name, landed_at, problem and values.

    Archives and CSV files are unpacked in tasks, one file at a time from a temporary
    copy on disk, and emitted in batches: Python's memory does not grow with the
    files.  A file with a problem gives one row without values.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{[zZ][iI][pP],[cC][sS][vV]}")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", "modificationTime", "content")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (row for batch in batches for row in zip(*batch.columns))
        for (path, landed), own in groupby(pieces, itemgetter(0, 1)):
            with tempfile.TemporaryFile() as file:
                file.writelines(piece.as_buffer() for _, _, piece in own)
                file.seek(0)
                rows = file_rows(path.as_py(), file)
                while some := list(islice(rows, BATCH_ROWS)):
                    kinds, names, problems, values = zip(*some)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(kinds, pa.string()),
                            pa.array(names, pa.string()),
                            pa.array([landed.as_py()] * len(some), landed.type),
                            pa.array(problems, pa.string()),
                            pa.array(values, pa.list_(pa.string())),
                        ],
                        names=["kind", "file_name", "landed_at", "problem", "values"],
                    )

    return file_pieces(files).mapInArrow(
        unpack, "kind string, file_name string, landed_at timestamp, problem string, values array<string>"
    )


class DeliveredFeeds:
    """The raw feeds of a folder of delivered files, under the same names as ``FeedTables``.

    The files are unpacked once, into ``landed``, one folder per kind of report.
    """

    def __init__(self, spark: SparkSession, folder: str, landed: str):
        read_deliveries(spark, folder).write.partitionBy("kind").parquet(landed)
        shape = "file_name string, landed_at timestamp, problem string, values array<string>, kind string"
        self.lines = spark.read.schema(shape).parquet(landed)

    def _report(self, kind: str) -> DataFrame:
        needed, optional = REPORTS[kind]
        columns = [F.get("values", F.lit(i)).alias(c) for i, c in enumerate((*needed, *optional))]
        return self.lines.where((F.col("kind") == kind) & F.col("problem").isNull()).select(
            "file_name", "landed_at", *columns
        )

    @cached_property
    def day_prices(self) -> DataFrame:
        return self._report("prices").select("file_name", "landed_at", *PRICE_CSV_COLUMNS)

    @cached_property
    def mcap_report(self) -> DataFrame:
        return self._report("mcap").drop("landed_at")

    @cached_property
    def pe_report(self) -> DataFrame:
        return self._report("pe").drop("landed_at")

    @cached_property
    def movers_report(self) -> DataFrame:
        return self._report("movers").drop("landed_at")

    @cached_property
    def breakout_report(self) -> DataFrame:
        return self._report("breakouts").drop("landed_at")

    @property
    def set_aside(self) -> DataFrame:
        """Files that were not used, with the reason."""
        return self.lines.where("problem is not null").select("kind", "file_name", "landed_at", "problem")
