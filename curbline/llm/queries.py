"""Queries that run each operator on a full table in a data directory and return auditable results.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``,
each as ``<table>.parquet``. Texts, spans and token ids are reported as digests; call the operators
directly for the full values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from curbline.llm.decontamination import find_contamination
from curbline.llm.line_dedup import build_keep_bitmaps, filter_lines
from curbline.llm.lm_scoring import fit_and_score
from curbline.llm.packing import pack_documents
from curbline.llm.pii import detect_pii
from curbline.llm.quality import evaluate_quality
from curbline.llm.simhash import near_duplicate_groups
from curbline.llm.tokenizing import TokenEncoder
from curbline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from curbline.llm.url_filter import Rule, classify_urls
from curbline.sources.tables import Tables

BASE_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts of the four base kinds."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return detect_pii(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in BASE_KINDS
        ),
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN {BASE_KINDS})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences, with sources weighted by size."""
    return add_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), load_word_encoder())
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by rule or by similarity to rule-matched pages."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = filter_lines(docs, build_keep_bitmaps(docs))
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the documents."""
    return fit_and_score(read_table(spark, data_dir, "documents"), _in_fold(0, of=10))[
        1
    ]


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, inferring the schema from its Parquet files."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def load_word_encoder(tokenizer_dir: str | None = None) -> TokenEncoder:
    """Load the encoder used for packing from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenEncoder(os.path.join(directory, TOKENIZER_FILE), END_ID, by_word=True)


def add_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with a CRC-32 of their token ids, plus any ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    metadata_cols = ("doc_tokens", "sequence_id", "offset", "source")
    return pieces.select(
        "doc_id", "start", "length", checksum, *metadata_cols, *extra_cols
    )


def _in_fold(fold: int, of: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
