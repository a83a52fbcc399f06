"""Jobs that apply each operator to its whole table under a data root."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from farelens.llm.html_wrappers import extract_text
from farelens.llm.infilling import fill_in_middle, original_text
from farelens.llm.language import fit_language, predict_language
from farelens.llm.mixing import mix_sources
from farelens.llm.near_text import near_duplicates
from farelens.llm.near_vectors import near_vectors
from farelens.llm.packing import pack_documents
from farelens.llm.phrases import stock_phrases
from farelens.llm.repetition import repetition_rules
from farelens.llm.sentence_pieces import encode_pieces
from farelens.llm.toxicity import MAX_TRAINING_TEXTS, fit_toxicity, score_toxicity
from farelens.llm.warc import new_archive_path, read_archives, write_archives
from farelens.session import shared_dir
from farelens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"
TOXIC_FROM = 0.7
#: Least percentage of all shingles of two documents that both hold if they are copies.
COPIES_FROM = 85
#: Date of the archives' records: pages carry none, and reruns are to agree.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"
#: Keys that are sent to every task; more of them are joined, which shuffles the texts once.
MAX_SENT_KEYS = 1 << 21


def _third(key: Column) -> Column:
    """0, 1 or 2 by a checksum of the key as text; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % 3


def held_out(key: str = "doc_id") -> Column:
    """A third of all rows, which no model learns from."""
    return F.coalesce(_third(F.col(key)) == 1, F.lit(False))


def may_learn(key: str = "doc_id") -> Column:
    """The rows that models learn from; never one with a null key."""
    return F.coalesce(_third(F.col(key)) != 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """``text`` with a label, for about ``most`` of the labelled rows that models may learn from, chosen by a hash of the key.

    The chosen keys, few by that bound, go to every task, so that no text is shuffled.
    """
    known = labels.where(may_learn()).where(F.col(column).isNotNull()).groupBy("doc_id").agg(F.max(column).alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * float(1 << 40))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def marked_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``text`` of every document and whether its ``doc_id`` is among the ``keys`` (``marked``)."""
    keys = keys.select("doc_id").distinct().withColumn("marked", F.lit(True))
    if keys.count() <= MAX_SENT_KEYS:
        keys = F.broadcast(keys)
    return docs.select("doc_id", "text").join(keys, "doc_id", "left").select("text", F.coalesce("marked", F.lit(False)).alias("marked"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labelled = labelled_texts(docs, read_table(spark, root, "labels"), "toxic", MAX_TRAINING_TEXTS)
    model = fit_toxicity(labelled.select("text", (F.col("label") == 1).alias("toxic")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to new archives and list what they hold when read back."""
    pages, path = read_table(spark, root, "pages"), new_archive_path(shared_dir(spark))
    write_archives(pages.select("page_id", "url", "html"), path, ARCHIVE_DATE)
    kind = pages.schema["page_id"].dataType
    records = read_archives(spark, path)
    return records.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_language(docs.where(may_learn()))
    return predict_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Component of near duplicates that every document belongs to."""
    found = near_duplicates(read_table(spark, root, "documents"), min_percent=COPIES_FROM)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mix_sources(read_table(spark, root, "documents")).drop("text_hash")


def vector_copies(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicate links and component of every embedding."""
    return near_vectors(read_table(spark, root, "embeddings"))


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition_rules(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of every document in training sequences, with a checksum of their ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The stock phrases of each language over all documents."""
    return stock_phrases(read_table(spark, root, "documents"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling gaps, as checksums of the new text and of the one restored from it."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sentence pieces of every document, as checksums of their ids and of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        definition = file.read()
    encoded = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), definition, with_decoded=True)
    listed = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), listed.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
