"""Physical-plan properties the jobs rely on at scale."""

from farelens.plans import for_hire, study, tips
from farelens.sources.tables import read_table


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scoring_is_one_narrow_projection(spark, sf001, capsys):
    models = tips.fit_tip_models(spark, sf001)
    text = plan_text(tips.score_tips(read_table(spark, sf001, "yellow_scoring"), models), capsys)
    assert "Exchange" not in text and "Join" not in text
    assert "ReadSchema: struct<ID:bigint,vintage:int,trip_distance:double,passenger_count:int>" in text


def test_cleaning_filters_reach_the_scan(spark, sf001, capsys):
    text = plan_text(study.complete_study_rows(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(passenger_count), IsNotNull(trip_distance)" in text
    for line in text.splitlines():
        if line.startswith("ReadSchema:"):
            assert line.count(":") == 7  # the six study columns and nothing else


def test_grouped_counts_combine_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(for_hire.for_hire_mix(spark, sf001), capsys)
    assert "partial_count" in text
    assert "ReadSchema: struct<hvfhs_license_num:string,SR_Flag:int>" in text
