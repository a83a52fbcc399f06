"""The corpus jobs on tables with odd rows and on empty ones, and the pipeline's stages."""

import pytest

import corpus_pipeline
from farelens.llm import queries


@pytest.fixture(scope="module")
def empty(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("*", "1 as score", "'x' as row")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        if name != "mixing":
            assert 0.5 * docs.count() < kept.count() <= docs.count()


def test_pipeline_keeps_documents_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(["a text", "été", None, "", "12 !"])], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [0, 1]


def test_pipeline_drops_texts_of_uncertain_language(spark, monkeypatch):
    tongues = {"aa": "ka lo mi ru", "bb": "sch ung eit ver", "cc": "eau oir que tion"}
    docs = [(i, " ".join([words] * (5 + i % 9)), lang) for i, (lang, words) in enumerate(list(tongues.items()) * 100)]
    docs = spark.createDataFrame(docs + [(1000, " ".join(tongues.values()), None)], "doc_id long, text string, lang string")
    for least, left in ((0.5, set(range(300))), (1.1, set())):
        monkeypatch.setattr(corpus_pipeline, "LANGUAGE_FROM", least)
        assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} - {1000} == left


def test_pipeline_on_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_pipeline_drops_copies_from_four_fifths(spark):
    words = [f"w{i}" for i in range(100)]
    near, far = (words[:-n] + [f"{n}x{i}" for i in range(n)] for n in (10, 12))  # 86 of 106 and 84 of 108 shingles shared
    for other, left in ((near, 1), (far, 2)):
        docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
        assert corpus_pipeline.drop_copies(spark, docs, "").count() == left


@pytest.mark.parametrize("most, joins", [(1 << 21, 0), (3, 1)], ids=["sent", "joined"])
def test_good_documents_are_marked_without_moving_texts(spark, monkeypatch, most, joins):
    monkeypatch.setattr(queries, "MAX_SENT_KEYS", most)
    docs = spark.createDataFrame([(i % 9 or None, f"text {i}") for i in range(20)], "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in (1, 1, 2, 5, 7, None, 90)], "doc_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = queries.marked_texts(docs, good)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == sorted((f"text {i}", i % 9 in (1, 2, 5, 7)) for i in range(20))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == joins
