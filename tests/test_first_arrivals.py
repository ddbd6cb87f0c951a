"""First arrivals of crop lines, remembered by what is stored."""

from __future__ import annotations

import datetime as dt
import os

from granary.sources.schemas import CROP_FILE_COLUMNS, CROP_LINES_SCHEMA
from granary.streaming.crop_stream import crop_line_stream, first_arrivals_stream, read_first_arrivals


def test_lines_delivered_again_after_a_restart(spark, tmp_path):
    def line(district, area, day, file):  # made-up crop lines
        values = {
            "state": "Assam", "district": district, "crop": "Rice", "year": "2001-02", "season": None, "area": area,
            "area_units": "Hectare", "production": float("nan"), "production_units": "Tonnes", "yield": 1.0,
            "source_file": file, "received_at": dt.datetime(2001, 1, day),
        }
        return tuple(values[c] for c in CROP_LINES_SCHEMA.names)

    deliveries = [
        [line("A", 0.0, 5, "b"), line("A", -0.0, 5, "c"), line("B", 1.0, 5, "b"), line("C", 1.0, 5, "b")],
        [line("A", 0.0, 9, "d"), line("B", 1.0, 3, "e"), line("C", 1.0, 5, "a"), line(None, -0.0, 9, "d")],
        [line("A", -0.0, 5, "b"), line("B", 1.0, 4, "f")],
    ]
    added = []
    for n, lines in enumerate(deliveries):
        spark.createDataFrame(lines, CROP_LINES_SCHEMA).write.parquet(f"{tmp_path}/in/{n}")
        first_arrivals_stream(crop_line_stream(spark, f"{tmp_path}/in/*"), f"{tmp_path}/firsts", f"{tmp_path}/checkpoint")
        added.append(spark.read.parquet(f"{tmp_path}/firsts").where(f"batch_id = {n}").count())
    firsts = read_first_arrivals(spark, f"{tmp_path}/firsts")
    assert firsts.columns == [*CROP_FILE_COLUMNS, "source_file", "received_at"]
    found = {(r.district, r.source_file, r.received_at.day) for r in firsts.collect()}
    assert found == {("A", "b", 5), ("B", "e", 3), ("C", "a", 5), (None, "d", 9)}
    assert firsts.count() == 4
    assert {str(r.area) for r in firsts.collect()} == {"0.0", "1.0"}
    assert added == [3, 3, 0]
    # No copy of all lines in memory.
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")
