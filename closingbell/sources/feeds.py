"""Raw feed tables: one Parquet table per feed in a folder, the landed feed history.

Feeds are read lazily: a table is only opened when an operator asks for it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_NAMES = (
    "day_prices",
    "mcap_report",
    "pe_report",
    "movers_report",
    "breakout_report",
    "sector_map",
    "archive_members",
)


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Column layout of the daily price report, in file order.
PRICE_CSV_COLUMNS = (
    "mkt",
    "series",
    "symbol",
    "security",
    "prev_cl_pr",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "net_trdval",
    "net_trdqty",
    "ind_sec",
    "corp_ind",
    "trades",
    "hi_52_wk",
    "lo_52_wk",
)
PRICE_CSV_SCHEMA = _strings(*PRICE_CSV_COLUMNS)
RAW_PRICE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + list(PRICE_CSV_SCHEMA.fields)
)
PE_SCHEMA = _strings("file_name", "symbol", "series", "security", "symbol_pe", "adjusted_pe")


#: Shuffle partitions that adaptive execution starts from, for each split of a scan.
PARTITIONS_PER_SPLIT = 8
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer input splits than the cluster has cores.

    A large landing is read in many splits and is returned as is; a small
    file written as one block would otherwise be parsed by a single task.

    Shuffles start from a number of partitions that grows with the splits, so that
    a task sorts no more when the landing grows. Adaptive execution merges small
    ones. The session's number is only ever raised.
    """
    spark = df.sparkSession
    cores, splits = spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    wanted = PARTITIONS_PER_SPLIT * splits
    if wanted > int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(INITIAL_PARTITIONS, wanted)
    return df.repartition(cores) if splits < cores else df


class FeedTables:
    """The raw feeds of one landing area, stored as ``<root>/<feed>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return spread(self.spark.read.parquet(self.path(name)))

    @cached_property
    def day_prices(self) -> DataFrame:
        return self._read("day_prices")

    @cached_property
    def mcap_report(self) -> DataFrame:
        return self._read("mcap_report")

    @cached_property
    def pe_report(self) -> DataFrame:
        """P/E lines; an absent feed reads as empty, so every joined P/E is null."""
        try:
            return self._read("pe_report")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], PE_SCHEMA)

    @cached_property
    def movers_report(self) -> DataFrame:
        return self._read("movers_report")

    @cached_property
    def breakout_report(self) -> DataFrame:
        return self._read("breakout_report")

    @cached_property
    def sector_map(self) -> DataFrame:
        return self._read("sector_map")

    @cached_property
    def archive_members(self) -> DataFrame:
        return self._read("archive_members")


def normalize_header(name: str) -> str:
    """A column name as the feed tables spell it, whatever the case, padding and spaces of the header."""
    n = name.strip().lower().replace(" ", "_")
    return {"market_cap(rs.)": "market_cap_rs", "adjusted_p/e": "adjusted_pe", "symbol_p/e": "symbol_pe"}.get(n, n)
