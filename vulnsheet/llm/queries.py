"""The corpus operators applied to the tables of a data folder, each with one row per document or page."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsheet.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    mixing,
    packing,
    quality,
    substring_dedup,
    token_alignment,
    warc,
)
from vulnsheet.llm.licence_scan import licence_scan
from vulnsheet.session import shared_dir
from vulnsheet.sources.tables import read_table

GOOD = 0.7


def fold(doc_id: Column, folds: int, number: int) -> Column:
    """Whether a document belongs to one of ``folds`` held-out folds, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == number, F.lit(False))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording found in each document: number and places of base phrases, labels and a score."""
    found = read_table(spark, data_dir, "documents").select("doc_id", licence_scan(F.col("text")).alias("x"))
    return found.select(
        "doc_id", "x.n_words", F.col("x.n_phrases").alias("n_base"), "x.first_word", "x.last_word",
        F.array_join("x.phrase_labels", ",").alias("base_labels"), F.array_join("x.labels", ",").alias("labels"), "x.score", "x.spans",
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the 13-word windows that an earlier document has: word counts and a digest of what is kept."""
    kept = substring_dedup.remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", exact_dedup.sha256(F.col("text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels of the three folds that are not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4, 2))
    model = quality.learn_rules(docs.where("not held_out"), read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", "held_out", quality.statistics(F.col("text")).alias("x")).withColumn("score", quality.quality_score(F.col("x"), model))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document and the document that stays."""
    groups = exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a model of the four folds that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_texts(docs.withColumn("held_out", fold(F.col("doc_id"), 5, 1)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by a similarity of at least 0.8 on five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mixture of all sources takes."""
    plan = mixing.plan_mixture(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "shards")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of a benchmark item, and the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.mark_passages(docs, read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("passages.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (F.col("passages.n_hit") > 0).alias("contaminated"), "passages.spans",
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as the record that a web archive, written and read back, has of it."""
    folder = f"{shared_dir(spark)}/page-archive-{uuid.uuid4().hex}"
    records = warc.read_archives(spark, warc.write_archives(read_table(spark, data_dir, "pages"), folder))
    page = lambda uri: F.nullif(F.regexp_extract(uri, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    return records.select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"), "target_uri")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the three folds that are not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4, 2))
    model = language_id.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.language_of(F.col("text"), model).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score")


def token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of two vocabularies aligned in each document, and how usual their links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, exact_dedup.sha256(F.col("groups"))).otherwise("")
    return token_alignment.count_links(found.withColumn("groups_sha256", digest).drop("groups"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into few sequences of 2048 tokens, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
