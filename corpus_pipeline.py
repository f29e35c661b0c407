"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the labels and the
benchmark. Every stage except the last preserves the columns of ``docs``, including any extra columns. Null text is
treated as empty, duplicate rows are kept or dropped together, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quillrank.llm.corpus import Corpus, load_tokenizer
from quillrank.llm.decontamination import drop_contaminated
from quillrank.llm.line_dedup import drop_repeated_lines
from quillrank.llm.near_dedup import drop_near_duplicates
from quillrank.llm.quality import drop_low_quality
from quillrank.llm.tokenization import encode_and_verify
from quillrank.workspace import run_with_cleanup, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus's labelled documents."""
    return drop_low_quality(docs, Corpus(spark, sf_dir).quality_model())


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, drop documents that lose all their lines, and update ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trip`` flags whether decoding restores the text."""
    return encode_and_verify(docs, load_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and tokenize the documents in ``sf_dir``, materializing to Parquet between stages."""

    def run_stages() -> DataFrame:
        docs = Corpus(spark, sf_dir).table("documents")
        *cleaning_stages, (_, final_stage) = STAGES
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return run_with_cleanup(spark, run_stages)
