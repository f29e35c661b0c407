"""Queries that run each operator with its production parameters on a full table of a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, regexp_replace, sha2, struct, trim

from quillrank.llm.corpus import Corpus, load_tokenizer
from quillrank.llm.decontamination import flag_contaminated
from quillrank.llm.exact_dedup import exact_duplicates
from quillrank.llm.features import is_held_out
from quillrank.llm.frames import text_or_empty
from quillrank.llm.html_extraction import extract_main_text
from quillrank.llm.line_dedup import remove_repeated_lines
from quillrank.llm.near_dedup import near_duplicates
from quillrank.llm.quality import score_quality
from quillrank.llm.substring_dedup import remove_repeated_passages
from quillrank.llm.tokenization import encode_and_verify
from quillrank.llm.toxicity import score_toxicity
from quillrank.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    build_site_rules,
    build_wildcard_rules,
)

# The crawl's site policy: host, path prefix and verdict.
SITE_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
# Keywords of gambling, adult, pharmacy and link-farm URLs, blocked when no site rule matches.
BLOCKED_WORDS = [
    "casino",
    "free-bets",
    "adult-x",
    "porn",
    "xxx",
    "cheap-pills",
    "spam-farm",
    "ads-track",
]


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even slightly reworded, and list the matching items."""
    corpus = Corpus(spark, sf_dir)
    flagged = flag_contaminated(corpus.table("documents"), corpus.table("benchmark"))
    return flagged.select("doc_id", "contaminated", "overlap_words", "item_ids")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is retained."""
    return near_duplicates(Corpus(spark, sf_dir).table("documents"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text of each web page."""
    return extract_main_text(Corpus(spark, sf_dir).table("pages"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = encode_and_verify(
        Corpus(spark, sf_dir).table("documents"), load_tokenizer()
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(Corpus(spark, sf_dir).table("documents"))
    return cleaned.select("doc_id", "text", "n_chunks_removed", "n_lines_removed")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages repeated from earlier documents, and hash the rest."""
    cleaned = remove_repeated_passages(Corpus(spark, sf_dir).table("documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the newest document (largest id) is retained."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return exact_duplicates(
        Corpus(spark, sf_dir).table("documents"), keep="largest", carry=[digest]
    )


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected toxicity grade (0 to 3) with a model trained without held-out labels."""
    corpus = Corpus(spark, sf_dir)
    scored = score_toxicity(corpus.table("documents"), corpus.severity_model())
    return scored.select(
        "doc_id",
        "severity",
        "grade",
        "toxic_probability",
        "toxic",
        is_held_out().alias("held_out"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality with a model trained without held-out labels."""
    corpus = Corpus(spark, sf_dir)
    scored = score_quality(corpus.table("documents"), corpus.quality_model())
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow or block verdict, with the deciding site ``rule`` or fallback wildcard ``pattern``."""
    site_rules = build_site_rules(
        _create_literal_df(spark, SITE_RULES).toDF("host", "path", "verdict")
    )
    patterns = _create_literal_df(
        spark, [(f"^{word}^", BLOCK) for word in BLOCKED_WORDS]
    ).toDF("pattern", "verdict")
    classified = classify_urls(
        Corpus(spark, sf_dir).table("pages"),
        site_rules.union(build_wildcard_rules(patterns)),
    )
    return classified.selectExpr(
        "page_id",
        "host",
        "path",
        "if(is_site_rule, rule, NULL) AS rule",
        "verdict",
        "if(is_site_rule, NULL, rule) AS pattern",
    )


def _create_literal_df(spark: SparkSession, rows: list[tuple[str, ...]]) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame`` on a list, it needs no Python on the executors."""
    return spark.tvf.inline(array(*(struct(*map(lit, row)) for row in rows)))
