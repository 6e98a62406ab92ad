"""Jobs that add to stored tables, choose splits or pick a model, on small made-up input."""

from __future__ import annotations

import bisect
import datetime as dt

from kestrel.operators import cells as C
from kestrel.operators import volatility as V
from kestrel.plans import cells, forecast, price_files
from kestrel.tables import SCHEMAS


def test_unbeaten_symbols(spark):
    rows = [("calm", 1.0, 0.1), ("twin", 1.0, 0.1), ("worse", 1.0, 0.05), ("riskier", 2.0, 0.1), ("bold", 3.0, 0.4), ("bad", 4.0, -0.2)]
    figures = spark.createDataFrame(rows, "symbol STRING, volatility DOUBLE, mean_xi DOUBLE")
    assert {r.symbol for r in V.unbeaten(figures).collect()} == {"calm", "twin", "bold"}
    assert V.unbeaten(figures.limit(0)).count() == 0


def test_later_load_replaces_values_and_keeps_versions(spark, tmp_path):
    lines = [("a", 1, "k\ty"), ("a", 2, "k\tx"), ("b", 1, "k\tz\r"), ("b", 2, "no tab")]
    spark.createDataFrame(lines, SCHEMAS["ingest_lines"]).write.parquet(str(tmp_path / "ingest_lines.parquet"))
    got = cells.successive_ingest_loads(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [("k", "0", "z", "b", 2), ("k", "1", "y", "a", 1)]
    assert sorted(p.name for p in (tmp_path / "out" / "table").glob("load=*")) == ["load=a", "load=b"]


def test_splits_match_counting(spark):
    keys = ["hot"] * 50 + [f"k{i % 37}" for i in range(100)] + ["é", "Z"]
    ordered = sorted(keys)
    wanted = {min(k for k in keys if bisect.bisect_right(ordered, k) * 11 >= i * len(keys)) for i in range(1, 11)}
    frame = spark.createDataFrame([(k,) for k in keys], "key STRING")
    assert sorted(r.split for r in C.even_splits(frame, "key", 11).collect()) == sorted(wanted)


def test_counter_table_counts_a_batch_once(spark, tmp_path):
    stamp = "Thu Mar 12 20:30:21 +0000 2015"
    posts = [(1, "T.csv", 1, f"{stamp},win Win win!", None), (2, "T.csv", 1, f"{stamp},we win", None)]
    spark.createDataFrame(posts, SCHEMAS["post_lines"]).write.parquet(str(tmp_path / "post_lines.parquet"))
    spark.createDataFrame([("T", "east")], SCHEMAS["tag_groups"]).write.parquet(str(tmp_path / "tag_groups.parquet"))
    for _ in range(2):
        got = cells.counter_table_by_run(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
        assert sorted(map(tuple, got)) == [(1, "T_win", "east", 2, 2), (2, "T_win", "east", 1, 3)]


def test_forecast_takes_the_model_that_fits(spark, tmp_path):
    def season(t: int) -> float:
        return float((t % 365) * 7919 % 101)

    day = dt.date(2012, 1, 1)
    rows = [(name, day + dt.timedelta(t), *[None] * 5, value(t)) for t in range(754)
            for name, value in (("seasonal", lambda t: 500 + t / 10 + season(t)), ("flat", lambda t: 50.0))]
    spark.createDataFrame(rows, SCHEMAS["quotes"]).write.parquet(str(tmp_path / "quotes.parquet"))
    got = {(r.symbol, r.step): (r.model, r.forecast) for r in forecast.next_days_forecast(
        spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()}
    assert len(got) == 20 and got["flat", 10] == ("drift", 50.0)
    for step in range(1, 11):
        model, value = got["seasonal", step]
        assert model == "trend_season" and abs(value - (500 + (753 + step) / 10 + season(753 + step))) < 1e-6


def test_price_folder_report(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    header = "Date,Open,High,Low,Close,Volume,Adj Close"
    line = "2012-01-{:02d},1,1,1,1,1,1"
    (folder / "A+b [1].csv").write_bytes("\r\n".join([header, line.format(3), line.format(6), ""]).encode())
    (folder / "C.csv").write_bytes("\r".join([line.format(4), line.format(5), line.format(5), "", "junk"]).encode())
    got = price_files.load_price_folder(spark, str(folder), "small_folder_prices", str(tmp_path / "out")).collect()
    jan = [None, *(dt.date(2012, 1, k) for k in range(1, 8))]
    assert sorted(map(tuple, got)) == [("A+b [1].csv", 3, 2, 1, 2, jan[3], jan[6], 2), ("C.csv", 5, 3, 2, 2, jan[4], jan[5], 0)]
    assert {r.symbol for r in spark.table("small_folder_prices").collect()} == {"A+b [1]", "C"}
    assert {r.file_name for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()} == {"A+b [1].csv", "C.csv"}
