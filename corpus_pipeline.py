"""A training corpus from raw documents, in stages that each filter or reshape what the one before kept.

Every stage takes (spark, docs, root) and returns a DataFrame, which is written as
Parquet and read again for the next. All but the last return the columns of the
documents they are given.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.language import UNDETERMINED, fit_language, predict_language
from farelens.llm.mixing import mix_sources
from farelens.llm.near_text import near_duplicates
from farelens.llm.packing import pack_documents
from farelens.llm.queries import TOXIC_FROM, labelled_texts, may_learn, tokenizer_path
from farelens.llm.toxicity import MAX_TRAINING_TEXTS, fit_toxicity, score_toxicity
from farelens.session import shared_dir
from farelens.sources.tables import read_table

#: Least percentage of all shingles that two documents share if only one of them is to stay.
COPIES_FROM = 80
#: Least probability of a document's language if it is to stay.
LANGUAGE_FROM = 0.5


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside a struct of all other columns, so that none of them can clash with an operator's."""
    return docs.select("text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"))


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns in their order."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop null texts, those without a letter, and those that no language fits better than all others together.

    Where no document tells its language, every text with a letter stays.
    """
    model = fit_language(docs.where(may_learn()))
    pa.default_memory_pool().release_unused()  # the driver goes on to the next stages
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(_apart(docs), model)
    return _restored(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LANGUAGE_FROM)), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic. Null and empty texts are scored like others without a known expression."""
    labelled = labelled_texts(docs, read_table(spark, root, "labels"), "toxic", MAX_TRAINING_TEXTS)
    model = fit_toxicity(labelled.select("text", (F.col("label") == 1).alias("toxic")))
    pa.default_memory_pool().release_unused()
    return _restored(score_toxicity(_apart(docs), model).where(F.col("score") < TOXIC_FROM), docs.columns)


def _marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``row`` for every document whose key and text are in ``marks``, beside hashes of both and the marks' other columns."""
    rows = docs.select(F.xxhash64("doc_id").alias("key_hash"), F.xxhash64("text").alias("text_hash"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    return rows.join(marks.withColumn("key_hash", F.xxhash64("doc_id")).drop("doc_id"), ["key_hash", "text_hash"])


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and of repeated rows one.

    Repeated rows are dropped by the columns of the join, so that texts are shuffled once.
    """
    chosen = near_duplicates(docs, min_percent=COPIES_FROM).where("chosen").select("doc_id", "text_hash").distinct()
    return _marked(docs, chosen).dropDuplicates(["key_hash", "text_hash"]).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares; each is taken whole. Texts without a word are left out."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    return _marked(docs, copies).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is a new table in the shared folder."""
    docs, folder = read_table(spark, root, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
