"""Jobs keep the work of a task and the shuffled data small when price landings grow."""

from __future__ import annotations

import datetime as dt
import re

from closingbell.operators import prices
from closingbell.operators.quality import price_file_quality
from closingbell.plans.withdraw import bars_without
from closingbell.sources.feeds import INITIAL_PARTITIONS, PARTITIONS_PER_SPLIT, RAW_PRICE_SCHEMA, FeedTables


def lines(spark, *deliveries):
    """Made-up price lines of one symbol: file name, landing day in March 2026 and close of each delivery."""
    return spark.createDataFrame(
        [(name, dt.datetime(2026, 3, day, 14), "N", "EQ", "ALFA", "Alfa Ltd", *["1.00"] * 4, close, *[None] * 7)
         for name, day, close in deliveries], RAW_PRICE_SCHEMA)


def test_quality_counts_do_not_shuffle_whole_lines(spark, capsys):
    same = ("Pd020326.csv", 2, "5.00")
    found = price_file_quality(lines(spark, same, same, ("Pd020326.csv", 2, "6.00")))
    found.explain()
    assert not re.search(r"hashpartitioning\([^)]*close_price", capsys.readouterr().out)
    assert [(row.lines, row.repeated) for row in found.collect()] == [(3, 1)]


def test_shuffles_start_from_more_partitions_on_larger_scans(spark, tmp_path):
    spark.range(1000).repartition(16).write.parquet(str(tmp_path / "day_prices.parquet"))
    splits = spark.read.parquet(str(tmp_path / "day_prices.parquet")).rdd.getNumPartitions()
    assert FeedTables(spark, str(tmp_path)).day_prices.count() == 1000
    assert int(spark.conf.get(INITIAL_PARTITIONS)) >= PARTITIONS_PER_SPLIT * splits > 8


def test_withdrawing_files_resolves_only_their_sessions(spark):
    first, second = ("Pd020326.csv", 2, "5.00"), ("Pd030326.csv", 3, "6.00")
    resent = ("pd02032026.csv", 4, "7.00")
    stored = prices.delivered_bars(prices.parse_lines(lines(spark, first, ("Pd030326.csv", 3, "8.00"), resent)))
    bars = bars_without(stored, lines(spark, resent), lines(spark, first, second)).collect()
    # The other session keeps its stored bar, so its lines were not read again.
    assert sorted((row.date.day, row.close_price) for row in bars) == [(2, 5.0), (3, 8.0)]
