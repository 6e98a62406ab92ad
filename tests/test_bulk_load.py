"""Files of bulk loads, and line numbers of files that several tasks read. All content is made up for the test."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.operators import cells as C
from kestrel.sources import price_files as PF


def test_files_hold_sorted_ranges(spark, tmp_path):
    hot = [("m", f"v{k % 7}") for k in range(900)]
    rows = hot + [(f"{chr(97 + k % 26)}{k % 40}", str(k)) for k in range(1800)]
    frame = spark.createDataFrame(rows, "row_key STRING, value STRING")
    splits = spark.createDataFrame([("h3",), ("m",), ("zz",), ("h3",), (None,)], "split STRING")
    placed = C.place_in_order(frame, "row_key", ["value"], splits, num_slices=9)
    C.write_range_files(placed, str(tmp_path / "table"), ["row_key", "value"], in_order=True)
    got, spans = [], []
    for file in (tmp_path / "table").rglob("*.parquet"):
        range_id = int(file.parent.name.removeprefix("range_id="))
        own = pq.ParquetFile(file).read().to_pylist()
        keys = [(row["row_key"], row["value"]) for row in own]
        assert keys == sorted(keys) and {sum(split < key for split in ("h3", "m", "zz")) for key, _ in keys} == {range_id}
        spans.append((keys[0], keys[-1]))
        got += [(row["row_key"], row["ordinal"], row["value"]) for row in own]
    spans.sort()
    assert all(one[1] <= other[0] for one, other in zip(spans, spans[1:])) and len(spans) > 5
    wanted, seen = [], {}
    for key, value in sorted(rows):
        wanted.append((key, seen.setdefault(key, 0), value))
        seen[key] += 1
    assert sorted(got) == sorted(wanted)


def test_rows_move_twice(spark):
    frame = spark.range(100).select("id", F.col("id").cast("string").alias("row_key"), F.lit("x").alias("value"))
    plan = C.place_in_order(frame, "row_key", ["value"], frame.where("id < 3").select(F.col("row_key").alias("split")), num_slices=5)
    shuffled = plan._jdf.queryExecution().executedPlan().toString()
    # Stored after the first move; the second hands each slice to a task. Other moves are of sums per slice.
    assert shuffled.count("rangepartitioning") == 1


@pytest.mark.parametrize("any_end", [True, False])
def test_line_numbers_of_divided_files(spark, tmp_path, any_end):
    draw, wanted = random.Random(4), []
    for name in ("a b.csv", "X.A.csv", "empty.csv", "mark.csv"):
        text = b"" if name == "empty.csv" else b"".join(
            draw.choice(["é", "line", "", "x" * 50, "a,b"]).encode() + draw.choice([b"\n", b"\r\n", b"\n", b"\r"]) for _ in range(400)) + b"last"
        (tmp_path / name).write_bytes(b"\xef\xbb\xbf" * (name == "mark.csv") + text)
        at = 3 * (name == "mark.csv")
        lines = text.replace(b"\r\n", b"\r\0").replace(b"\r", b"\n").split(b"\n") if any_end else text.split(b"\n")
        for number, line in enumerate(lines if text else [], 1):
            wanted.append((name, number, (at + line.startswith(b"\0")) * (number > 1), line.lstrip(b"\0").decode()))
            at += len(line) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700b", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            lines = PF.read_numbered_lines(spark, str(tmp_path), any_end)
            assert sorted(map(tuple, lines.collect())) == sorted(wanted)
            assert size == before or spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
