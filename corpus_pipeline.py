"""Corpus pipeline: quality filtering, near-deduplication, decontamination, redaction, tokenization.

Each stage takes the Spark session, the previous stage's output and the source directory. Every
stage except the last preserves its input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from shelfmill.llm.bpe import BytePairTokenizer
from shelfmill.llm.decontamination import drop_contaminated
from shelfmill.llm.minhash import BitMinHash
from shelfmill.llm.near_duplicates import drop_near_duplicates
from shelfmill.llm.queries import (
    MIN_QUALITY_SCORE,
    TOKENIZER_FILE,
    read_table,
    train_quality_classifier,
)
from shelfmill.llm.secret_scan import SecretScanner
from shelfmill.session import start_session
from shelfmill.sources.scratch import (
    clear_scratch,
    materialised,
    materialise_and_clean_up,
)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null and blank texts are dropped. Scores depend only on the text, so duplicate rows are either
    all kept or all dropped.
    """
    return docs.filter(
        train_quality_classifier(spark, sf_dir).score("text") >= MIN_QUALITY_SCORE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Identical rows are reduced to one. Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, BitMinHash(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or an entire shorter item.

    Null and empty texts are kept, as are uncontaminated rows with null or duplicate ids.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. All rows are kept, including those with null text."""
    redacted_df = docs.withColumn("text", SecretScanner.fit(docs).redact(col("text")))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens``. Null and empty texts yield no tokens."""
    token_ids = BytePairTokenizer.load(TOKENIZER_FILE).encode("text").alias("token_ids")
    return docs.select("doc_id", token_ids).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in shared storage.

    Intermediate results are deleted before returning.
    """

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *cleaning_stages, final_stage = (stage for _, stage in STAGES)
        for stage in cleaning_stages:
            docs = materialised(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialise_and_clean_up(spark, run_stages)


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and encode a corpus.")
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a folder for the token ids that does not exist yet"
    )
    options = parser.parse_args()
    spark = start_session("corpus-pipeline")
    try:
        run(spark, options.source).write.parquet(options.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
