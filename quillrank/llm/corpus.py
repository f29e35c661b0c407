"""Read the tables in a corpus folder, fit models on its labels, and load the default tokenizer."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quillrank.llm.features import is_held_out
from quillrank.llm.piece_model import read_piece_model
from quillrank.llm.quality import QualityModel, fit_quality
from quillrank.llm.tokenization import UnigramTokenizer
from quillrank.llm.toxicity import (
    SeverityModel,
    fit_severity,
    build_training_set,
    grade_by_intensity,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
PIECE_MODEL_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def training_labels(self, label_col: str) -> DataFrame:
        """Return ``doc_id, label`` from ``label_col``, excluding held-out documents."""
        return (
            self.table("labels")
            .filter(~is_held_out())
            .select("doc_id", col(label_col).alias("label"))
        )

    def quality_model(self) -> QualityModel:
        return fit_quality(self.table("documents"), self.training_labels("quality"))

    def severity_model(self) -> SeverityModel:
        """Fit a four-grade model, clean to severe. Labels are binary, so intensity sets the three toxic grades."""
        examples = build_training_set(
            self.table("documents"), self.training_labels("toxic")
        )
        return fit_severity(grade_by_intensity(examples))


def load_tokenizer(path: str | None = None) -> UnigramTokenizer:
    """Load a tokenizer from a SentencePiece model file, by default ``PIECE_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    return UnigramTokenizer.of(
        read_piece_model(
            path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
        )
    )
