"""Scoring streams go on with their stored models, with training rows changed for the test."""

import pytest
from pyspark.sql import functions as F

from farelens.plans import payments, tips
from farelens.streaming import scoring
from farelens.streaming.models import stored_versions

FLEETS = {
    "yellow": (["yellow_2009", "yellow_2011", "yellow_trips"], "yellow_scoring", scoring.yellow_tip_predictions_stream, tips.yellow_tip_predictions),
    "green": (["green_2015", "green_trips"], "green_scoring", scoring.green_payment_predictions_stream, payments.green_payment_predictions),
}


@pytest.mark.parametrize("fleet", sorted(FLEETS))
def test_a_restarted_stream_keeps_its_models(spark, odd, tmp_path, fleet):
    training, table, stream, batch = FLEETS[fleet]
    root, out = tmp_path / "root", str(tmp_path / "out")
    for name in training:
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    rows = spark.read.parquet(f"{odd}/{table}.parquet")
    rows.where("ID % 2 = 0").write.parquet(f"{root}/{table}.parquet")
    stream(spark, str(root), output=out)

    for name in training:  # trips of other lengths would give other models
        trips = spark.read.parquet(f"{odd}/{name}.parquet")
        distance = next(c for c in trips.columns if c.lower() == "trip_distance")
        trips.withColumn(distance, F.col(distance) * F.col(distance) / 7 + 1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    rows.where("ID % 4 = 1").write.mode("append").parquet(f"{root}/{table}.parquet")
    found = stream(spark, str(root), output=out)
    expected = batch(spark, odd, output=str(tmp_path / "batch")).where("ID % 4 != 3")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert stored_versions(spark, f"{out}/models").select("version").distinct().count() == 1

    rows.where("ID % 4 = 3").write.mode("append").parquet(f"{root}/{table}.parquet")
    after = stream(spark, str(root), output=out, refit=True)
    assert after.count() == rows.count()
    versions = {v: sorted(map(str, part)) for v, part in ((v, stored_versions(spark, f"{out}/models").where(F.col("version") == v).drop("version").collect()) for v in (1, 2))}
    assert versions[1] != versions[2]
