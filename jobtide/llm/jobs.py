"""One function for each corpus job: ``(spark, tables_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text). Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (benchmark_overlap, collocations, language, main_text, mixing,
                         near_duplicates, passages, quality, repeated_lines, token_alignment,
                         token_counts, token_files)
from jobtide.session import stored

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
TOKEN_LIMIT = 4096
GOOD_SCORE = 0.7
TOP_PHRASES = 2000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that lose passages which earlier documents hold, with what is left."""
    return passages.shortened_documents(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, without navigation, adverts, notices and comments."""
    texts = main_text.extract_main_text(table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one in five is held out of the training."""
    docs = table(spark, tables_dir, "documents")
    held_out = language.held_out("doc_id")
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files; each document's place and checksum read back."""
    return token_digests(token_files.token_file_round_trip(
        table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID))


def token_digests(tokens: DataFrame) -> DataFrame:
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"),
                                       tokenizer_file(PIECE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mix = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that lose runs of lines which the corpus holds already, with what is left."""
    return repeated_lines.shortened_documents(table(spark, tables_dir, "documents"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items of the benchmark, and how much of each item."""
    return benchmark_overlap.benchmark_overlap(table(spark, tables_dir, "documents"),
                                               table(spark, tables_dir, "benchmark"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how well the corpus
    supports the matches."""
    aligned = token_alignment.align_tokens(table(spark, tables_dir, "documents"),
                                           tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.with_link_support(
        aligned.withColumn("groups_sha256", groups).drop("groups"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``; one in four is held out."""
    stats = stored(quality.document_statistics(table(spark, tables_dir, "documents")),
                   "document-statistics")
    held_out = quality.held_out("doc_id")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(stats.where(~held_out).join(labels, "doc_id"))
    return quality.score(stats, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(table(spark, tables_dir, "documents"), TOP_PHRASES)
