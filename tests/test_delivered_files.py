"""Delivered archives larger than what one batch of rows may hold."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from closingbell.sources import deliveries


def test_large_archives_are_read_in_small_pieces(spark, tmp_path):
    # Made-up movers lines; stored without compression, so that the archive has many pieces.
    lines = "".join(f"G,Made Up {n} Ltd\n" for n in range(12_000))
    for day in ("one", "two"):
        with zipfile.ZipFile(tmp_path / f"PR{day}.zip", "w", zipfile.ZIP_STORED) as archive:
            archive.writestr(f"gl{day}.csv", "GAIN_LOSS,SECURITY\n" + lines)

    pieces = deliveries.file_pieces(spark.read.format("binaryFile").load(str(tmp_path)))
    sizes = pieces.groupBy("path").agg(F.count("piece").alias("count"), F.max(F.length("piece")).alias("longest"))
    whole = (tmp_path / "PRone.zip").stat().st_size
    one = sizes.where("path like '%PRone.zip'").first()
    assert (one["count"], one["longest"]) == (-(-whole // deliveries.PIECE_BYTES), deliveries.PIECE_BYTES)

    rows = deliveries.read_deliveries(spark, str(tmp_path))
    found = {(row["file_name"], row["problem"]): row["count"] for row in rows.groupBy("file_name", "problem").count().collect()}
    assert found == {("glone.csv", None): 12_000, ("gltwo.csv", None): 12_000}
    assert rows.where("problem is null").select("file_name", "values").distinct().count() == 24_000
