"""Queries that run each operator on full tables and summarise the results as counts and digests.

Every query takes a SparkSession and a directory containing ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages`` as ``<name>.parquet``. Digests are lowercase hex SHA-256.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfmill.llm.bpe import BytePairTokenizer
from shelfmill.llm.decontamination import find_contamination
from shelfmill.llm.language import LanguageIdentifier
from shelfmill.llm.licenses import scan_licenses
from shelfmill.llm.minhash import BitMinHash
from shelfmill.llm.near_duplicates import find_near_duplicates
from shelfmill.llm.quality import QualityClassifier
from shelfmill.llm.repeats import remove_repeats
from shelfmill.llm.secret_scan import SecretScanner
from shelfmill.llm.top_k import quantise, top_inner_products
from shelfmill.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules

TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def train_quality_classifier(spark: SparkSession, source_dir: str) -> QualityClassifier:
    """Train a quality classifier on ``documents`` and the 80% training split of ``labels``."""
    labels = read_table(spark, source_dir, "labels").filter(_assign_fold(5) != 0)
    return QualityClassifier.fit(read_table(spark, source_dir, "documents"), labels)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    documents = read_table(spark, source_dir, "documents")
    return find_near_duplicates(documents, BitMinHash(shingle_words=4, threshold=0.8))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer.load(TOKENIZER_FILE, tokenizer_dir)
    documents = read_table(spark, source_dir, "documents")
    return documents.select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    ).selectExpr(
        "doc_id",
        "length(trip.ids) DIV 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the pattern matches."""
    documents = read_table(spark, source_dir, "documents")
    spans = SecretScanner.fit(documents).spans(col("text"))

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = ("assign", "access", "hex")
    pattern_spans_sql = format_spans("filter(found, s -> s.kind != 'random')")
    return documents.select("doc_id", spans.alias("found")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({pattern_spans_sql}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = train_quality_classifier(spark, source_dir).score("text")
    return (
        read_table(spark, source_dir, "documents")
        .select(
            "doc_id", (_assign_fold(5) == 0).alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int"))
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 75% training split."""
    documents = read_table(spark, source_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    prediction = LanguageIdentifier.fit(documents.filter("NOT held_out")).predict(
        col("text")
    )
    return documents.select("doc_id", "held_out", prediction.alias("guess")).selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.score",
        "guess.ambiguous",
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and summarise each document's removed and kept bytes."""
    return remove_repeats(
        read_table(spark, source_dir, "documents"), window_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document's license phrases, labels and highest template containment score."""
    return scan_licenses(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, notices.label)), ',') AS labels",
        "coalesce(array_max(notices.containment), 0D) AS score",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
