"""Exact CSV exports and the trip archive, with rows made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from farelens.operators.comparing import TablesDiffer, require_same_rows
from farelens.plans import archive
from farelens.sources.csv import read_csv, write_csv

TEXTS = [None, "", "NA", "null", "\\N", "\\", "\\\\n", "a\nb", "a\r\nb", "\r", '"', " x ", 'a,"b",\\"c', "é🏴\t", "\0a", "#x", "﻿x", "nan"]
NUMBERS = [None, math.nan, -0.0, 0.0, 0.1 + 0.2, 5e-324, math.inf, -math.inf, 1.7976931348623157e308]


@pytest.fixture()
def hard_values(spark):
    rows = [(t, i % 3 or None, NUMBERS[i % len(NUMBERS)]) for i, t in enumerate(TEXTS * 2)]
    table = spark.createDataFrame(rows + rows[:3], "a string, i int, d double")
    moment = F.when(F.col("i") == 1, F.timestamp_micros(F.lit(1583650800000001))).when(F.col("i") == 2, F.timestamp_micros(F.lit(-62135596799999999)))
    return table.withColumn("t", moment).withColumn("b", F.col("a"))


@pytest.mark.parametrize("escaped", [True, False])
def test_hard_values_survive_csv(spark, hard_values, tmp_path, escaped):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_csv(hard_values, str(tmp_path / "x"), escaped=escaped)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        back = read_csv(spark, str(tmp_path / "x"), hard_values.schema, partitions=5, escaped=escaped)
        assert back.rdd.getNumPartitions() == 5
        assert require_same_rows(back, hard_values, "hard values") == len(TEXTS) * 2 + 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_escaped_rows_take_one_line_each(hard_values, tmp_path):
    write_csv(hard_values, str(tmp_path / "x"), single_file=True, escaped=True)
    (part,) = (tmp_path / "x").glob("part-*.csv")
    assert part.read_bytes().count(b"\n") == len(TEXTS) * 2 + 4


def test_plain_csv_of_other_tools(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b,c\n"two\nlines, ""quoted""",,1\n"",NA,2\n')
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "x.csv")).collect()] == [('two\nlines, "quoted"', None, 1), ("", "NA", 2)]


@pytest.mark.parametrize("other, told", [
    ("SELECT a, i, d, t, b FROM x UNION ALL SELECT a, i, d, t, b FROM x WHERE a = 'NA'", "rows"),
    ("SELECT nullif(a, '') a, i, d, t, b FROM x", " a"),
    ("SELECT a, i, nanvl(d, NULL) d, t, b FROM x", " d"),
    ("SELECT a, i, d + 0.0D d, t, b FROM x", " d"),
    ("SELECT a, i, d, t + INTERVAL 1 MICROSECOND t, b FROM x", " t"),
    ("SELECT a, CAST(i AS BIGINT) i, d, t, b FROM x", "columns"),
])
def test_every_difference_is_found(spark, hard_values, other, told):
    with pytest.raises(TablesDiffer, match=told):
        require_same_rows(spark.sql(other.replace("FROM x", "FROM {x}"), x=hard_values), hard_values, "made-up table")


def test_a_second_delivery_changes_only_copies(spark, odd, tmp_path):
    root = tmp_path / "twice"
    for name in ("yellow_2009", "yellow_2011", "yellow_trips", "green_2015", "green_trips"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        for mode in ("overwrite", "append"):
            table.write.mode(mode).parquet(f"{root}/{name}.parquet")
    columns = ["fleet", "vintage", *archive.ARCHIVE_COLUMNS]
    once = archive.load_trip_archive(spark, odd, output=str(tmp_path / "out"))
    once = once.withColumn("copies", F.col("copies") * 2).checkpoint()
    aside = archive.quarantined_trips(spark, str(tmp_path / "out")).withColumn("copies", F.col("copies") * 2).checkpoint()
    twice = archive.load_trip_archive(spark, str(root), output=str(tmp_path / "out"))
    assert require_same_rows(twice.select(*columns, "copies"), once, "archive") > 0
    assert require_same_rows(archive.quarantined_trips(spark, str(tmp_path / "out")), aside, "quarantine") > 0
    assert {r.reason for r in aside.collect()} == {archive.ENDS_TOO_EARLY, archive.STARTS_TOO_LATE}
