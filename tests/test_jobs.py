"""Invariants of the jobs on the sample tables: splits, exports, streams and models.

Hand-built rows here are made up for the test.
"""

import math
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelens.operators.sampling import random_split
from farelens.plans import for_hire, payments, study, tips, trip_study, vintages
from farelens.sources.csv import read_csv, write_csv
from farelens.sources.layouts import STUDY_COLUMNS
from farelens.streaming import counts, scoring
from tests.compare import assert_same_rows


def test_study_random_split_keeps_every_row_once(spark, sf001):
    out = study.study_random_split(spark, sf001)
    base = study.fleet_trips(spark, sf001)
    assert_same_rows([tuple(r) for r in out.drop("side").collect()], [tuple(r) for r in base.collect()])
    for fleet, n_train, n in out.groupBy("fleet").agg(F.count_if(F.col("side") == "training"),
                                                      F.count(F.lit(1))).collect():
        assert abs(n_train - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 2


def test_random_split_sides_are_disjoint_and_stable(spark, sf001):
    df = study.fleet_trips(spark, sf001)
    sides = random_split(df, {"training": 0.1, "test": 0.9}, seed=1111)
    first = sides["training"].count()
    assert sides["training"].count() == first
    assert first + sides["test"].count() == df.count()


def test_trip_studies_report_holdout_metrics(spark, sf001):
    green = {(r.model, r.metric): r.value for r in trip_study.green_trip_study(spark, sf001).collect()}
    yellow = {(r.model, r.metric): r.value for r in trip_study.yellow_trip_study(spark, sf001).collect()}
    assert ("distance", "rmse") in green and ("distance", "rmse") not in yellow
    for report in (green, yellow):
        assert 0 < report[("payment", "auc")] < 1
        assert math.isclose(report[("payment", "accuracy")], report[("payment", "weighted_recall")])
        assert report[("split", "training_rows")] + report[("split", "test_rows")] > 0


def test_export_rerun_replaces_output(spark, sf001, tmp_path):
    out = str(tmp_path / "tips")
    n = spark.read.parquet(f"{sf001}/yellow_scoring.parquet").count()
    assert tips.yellow_tip_predictions(spark, sf001, output=out).count() == n
    again = tips.yellow_tip_predictions(spark, sf001, output=out)
    assert again.count() == n and again.select("ID").distinct().count() == n
    parts = list((tmp_path / "tips" / "predictions").glob("part-*.csv"))
    assert len(parts) == 1
    assert open(parts[0]).readline().strip() == "ID,vintage,tip_amount"
    spread = tips.yellow_tip_predictions(spark, sf001, output=str(tmp_path / "spread"), single_file=False)
    assert spread.count() == n


def test_payment_export_and_scores_agree(spark, sf001, tmp_path):
    exported = payments.green_payment_predictions(spark, sf001, output=str(tmp_path / "pay"))
    scores = payments.green_payment_scores(spark, sf001)
    joined = exported.alias("e").join(scores.alias("s"), "ID")
    assert joined.filter(~F.col("e.payment_type").eqNullSafe(F.col("s.payment_type"))).count() == 0
    bad = scores.filter((F.col("p_type2") > 0.5) != (F.col("payment_type") == 2))
    assert bad.count() == 0


def test_logistic_matches_mllib(spark, sf001):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    ours = {(r.vintage, r.term): r.estimate for r in payments.green_payment_models(spark, sf001).collect()}
    rows = vintages.green_payment_class_rows(spark, sf001).dropna()
    for vintage in (2015, 2019):
        data = VectorAssembler(inputCols=["trip_distance", "passenger_count"], outputCol="features") \
            .transform(rows.filter(F.col("vintage") == vintage))
        model = LogisticRegression(regParam=0.0, tol=1e-12, maxIter=1000, standardization=False).fit(data)
        assert math.isclose(ours[(vintage, "intercept")], model.intercept, abs_tol=1e-6)
        assert math.isclose(ours[(vintage, "trip_distance")], model.coefficients[0], abs_tol=1e-6)


def test_classifier_metrics_are_consistent(spark, sf001):
    metrics = study.payment_logit_class_metrics(spark, sf001).collect()
    confusion = study.payment_logit_confusion(spark, sf001)
    complete = study.complete_study_rows(spark, sf001)
    for row in metrics:
        assert math.isclose(row.accuracy, row.weighted_recall)
        total = confusion.filter(F.col("fleet") == row.fleet).agg(F.sum("n")).collect()[0][0]
        assert total == row.n == complete.filter(F.col("fleet") == row.fleet).count()


def test_sampled_mix_stays_within_tolerance(spark, sf001, tmp_path):
    mix = for_hire.for_hire_mix_sampled(spark, sf001, output=str(tmp_path / "mix"))
    n_all = spark.read.parquet(f"{sf001}/fhv_trips.parquet").count()
    sizes = {r.dimension: r.n for r in mix.groupBy("dimension").agg(F.sum("n").alias("n")).collect()}
    assert sizes["provider"] == sizes["shared_ride"]
    assert abs(sizes["provider"] - 0.001 * n_all) <= 4 * math.sqrt(0.001 * n_all) + 2
    assert spark.read.parquet(str(tmp_path / "mix" / "describe")).count() > 0


def test_approx_quartiles_rank_error(spark, sf001):
    approx = study.trip_quartiles_approx(spark, sf001).collect()
    trips = study.fleet_trips(spark, sf001, columns=["trip_distance", "total_amount"], extra=["vintage"])
    for r in approx:
        vals = sorted(x[0] for x in trips.filter((F.col("fleet") == r.fleet) & (F.col("vintage") == r.vintage))
                      .select(r.column_name).dropna().collect() if not math.isnan(x[0]))
        assert len(vals) == r.n
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            lo = sum(v < q for v in vals) + 1
            hi = sum(v <= q for v in vals)
            assert hi >= lo and lo <= (p + 0.01) * r.n and hi >= (p - 0.01) * r.n


def test_preview_rows_come_from_the_input(spark, sf001):
    rows = study.preview_trips(spark, sf001).collect()
    assert len(rows) == 12
    base = {tuple(r) for r in study.fleet_trips(spark, sf001).collect()}
    assert all(tuple(r) in base for r in rows)


def _split_table(src: str, dest_dir, parts: int):
    table = pq.read_table(src)
    dest_dir.mkdir(parents=True)
    step = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = dest_dir / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_for_hire_stream_resumes_without_double_counting(spark, sf001, tmp_path):
    root = tmp_path / "root"
    staged = _split_table(f"{sf001}/fhv_trips.parquet", tmp_path / "staged", 2)
    table_dir = root / "fhv_trips.parquet"
    table_dir.mkdir(parents=True)
    shutil.copy(staged[0], table_dir / staged[0].name)
    out = str(tmp_path / "out")
    first = {(r.dimension, r.level): r.n for r in counts.for_hire_mix_stream(spark, str(root), output=out).collect()}
    shutil.copy(staged[1], table_dir / staged[1].name)
    resumed = counts.for_hire_mix_stream(spark, str(root), output=out).collect()
    again = counts.for_hire_mix_stream(spark, str(root), output=out).collect()
    batch = for_hire.for_hire_mix(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in resumed], [tuple(r) for r in batch])
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in batch])
    first_rides = sum(n for (dim, _), n in first.items() if dim == "provider")
    assert 0 < first_rides < sum(r.n for r in batch if r.dimension == "provider")


def test_scoring_stream_writes_each_id_once(spark, sf001, tmp_path):
    root = tmp_path / "root"
    root.mkdir()
    for t in ("yellow_2009", "yellow_2011", "yellow_trips"):
        shutil.copy(f"{sf001}/{t}.parquet", root / f"{t}.parquet")
    staged = _split_table(f"{sf001}/yellow_scoring.parquet", tmp_path / "staged", 3)
    table_dir = root / "yellow_scoring.parquet"
    table_dir.mkdir()
    shutil.copy(staged[0], table_dir / staged[0].name)
    out = str(tmp_path / "out")
    scoring.yellow_tip_predictions_stream(spark, str(root), output=out)
    for path in staged[1:]:
        shutil.copy(path, table_dir / path.name)
    result = scoring.yellow_tip_predictions_stream(spark, str(root), output=out)
    result = scoring.yellow_tip_predictions_stream(spark, str(root), output=out)
    batch = tips.yellow_tip_predictions(spark, sf001, output=str(tmp_path / "batch"))
    assert result.count() == result.select("ID").distinct().count()
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.collect()])


def test_csv_scan_binds_by_header(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.5, "CRD")], "ID long, trip_distance double, payment_type string")
    a = write_csv(df, str(tmp_path / "a"))
    back = read_csv(spark, a, schema="ID long, trip_distance double, payment_type string")
    assert [tuple(r) for r in back.collect()] == [(1, 2.5, "CRD")]
    inferred = read_csv(spark, a)
    assert dict(inferred.dtypes)["trip_distance"] == "double"
    with pytest.raises(Exception):
        read_csv(spark, a, schema="trip_distance double, ID long, payment_type string").collect()


def test_harmonized_tables_keep_every_row(spark, sf001, tmp_path):
    yellow = vintages.harmonize_yellow_vintages(spark, sf001, output=str(tmp_path / "y"))
    n = sum(spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in ("yellow_2009", "yellow_2011", "yellow_trips"))
    assert yellow.count() == n
    assert yellow.columns == ["vintage", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
                              "total_amount", "payment_code", "is_card"]
    assert set(STUDY_COLUMNS) - {"payment_type"} <= set(yellow.columns)


def test_stored_row_split_ignores_file_splitting(spark, sf001):
    before = [tuple(r) for r in study.study_random_split(spark, sf001).collect()]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = study.study_random_split(spark, sf001)
        assert df.rdd.getNumPartitions() > 2
        after = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert_same_rows(after, before)


def test_csv_inference_keeps_text_markers_as_strings(spark, tmp_path):
    # made-up file: a numeric column with a literal NA marker and an all-empty column
    path = tmp_path / "drift.csv"
    path.write_text("ID,trip_distance,note\n1,2.5,\n2,NA,\n")
    inferred = dict(read_csv(spark, str(path)).dtypes)
    assert inferred["ID"] == "int" and inferred["trip_distance"] == "string" and inferred["note"] == "string"


def test_every_layout_round_trips_through_csv(spark, data_dir, tmp_path):
    from farelens.sources.layouts import FOR_HIRE, TRIP_LAYOUTS
    from farelens.sources.tables import read_table
    root = f"{data_dir}/sf0.001"
    for layout in [*TRIP_LAYOUTS, FOR_HIRE]:
        df = read_table(spark, root, layout.table)
        keep = [c for c, t in df.dtypes if t != "timestamp"]
        df = df.select(*keep)
        path = write_csv(df, str(tmp_path / layout.table))
        back = read_csv(spark, path, schema=df.schema)
        assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])
