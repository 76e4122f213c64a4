"""From raw documents to token files, in five stages.

Texts in no language go, near duplicates are reduced to one document, documents that hold
test items of the benchmark go, the sources are mixed to their target weights, and the mix
is written as token files. Each stage reads the Parquet table that the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm import benchmark_overlap, jobs, language, mixing, near_duplicates, token_files
from jobtide.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose text is in a language, with the language found as ``lang``."""
    model = language.fit(docs.where(~language.held_out("doc_id")))
    return language.keep_identified(docs, model, lang_col="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a test item of the benchmark."""
    return benchmark_overlap.drop_overlapping(docs, jobs.table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the weights of the sources ask for."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files; each document's place in them, length and checksum."""
    return jobs.token_digests(token_files.token_file_round_trip(
        docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER), jobs.END_ID))


STAGES = [
    ("language ID", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
