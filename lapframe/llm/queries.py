"""Named ``(spark, sf_dir)`` queries that run each text operator on a full table with production settings.

The directory contains ``documents`` (``doc_id``, ``text``), ``pages`` (``page_id``, ``url``) and ``benchmark``
(``item_id``, ``text``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
)

from lapframe.llm.bpe import encode_documents
from lapframe.llm.corpus import document_text
from lapframe.llm.decontamination import flag_contaminated
from lapframe.llm.exact_dedup import flag_exact_duplicates
from lapframe.llm.line_dedup import dedup_lines
from lapframe.llm.near_dedup import flag_near_duplicates
from lapframe.llm.quality import classify_quality
from lapframe.llm.secret_scan import find_secrets
from lapframe.llm.sharding import write_shards
from lapframe.llm.substring_dedup import dedup_substrings
from lapframe.llm.url_filter import classify_urls
from lapframe.schemas import TEXT, build_schema
from lapframe.sources.tables import table_path
from lapframe.workspace import (
    new_scratch_path,
    create_small_dataframe,
    repartition_across_cores,
)

VOCABULARY_FILE = "word_bpe_49k.json"

# Crawl filtering rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Secret kinds detected by pattern alone, without checksum validation.
BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def vocabulary_path() -> str:
    """Return the production vocabulary path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{VOCABULARY_FILE}"


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return flag_near_duplicates(
        repartition_across_cores(read_texts(spark, sf_dir))
    ).drop("key")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as shards and return each document's shard and size in bytes."""
    sharded_docs = write_shards(
        read_texts(spark, sf_dir), new_scratch_path(spark, "shards")
    )
    num_bytes = octet_length(document_text()).cast("bigint")
    return sharded_docs.select("doc_id", "shard", num_bytes.alias("n_bytes"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page. Pages that match no rule are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, build_schema(host=TEXT, path=TEXT, verdict=TEXT)
    )
    return classify_urls(read_texts(spark, sf_dir, "pages"), rules).drop("url")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a classifier trained on the same corpus."""
    return classify_quality(repartition_across_cores(read_texts(spark, sf_dir)))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and ids, and minimum edit distance."""
    flagged = flag_contaminated(
        repartition_across_cores(read_texts(spark, sf_dir)),
        read_texts(spark, sf_dir, "benchmark"),
    )
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "size(item_ids) AS n_items",
        "concat_ws(',', item_ids) AS items",
        "min_edits",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = encode_documents(
        repartition_across_cores(read_texts(spark, sf_dir)),
        vocabulary_path(),
        decode=True,
    )
    return encoded.select("doc_id", "n_tokens", *token_digests())


def token_digests() -> list[Column]:
    """Return SHA-256 digest columns for the packed ``token_ids`` and the ``decoded`` text."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all documents into a new digest index and return each document's exact-duplicate group."""
    return flag_exact_duplicates(read_texts(spark, sf_dir)).drop("key")


def substring_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the remainder."""
    return dedup_substrings(
        repartition_across_cores(read_texts(spark, sf_dir))
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def line_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines in the corpus, returning cleaned texts and line counts."""
    cleaned = dedup_lines(repartition_across_cores(read_texts(spark, sf_dir)))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "size(removed_lines) AS n_removed", "text"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds."""
    findings = find_secrets(repartition_across_cores(read_texts(spark, sf_dir)))
    counts = (
        size(_filter_secrets_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in BASE_SECRET_KINDS
    )
    base_digest = sha2(_format_spans(_filter_secrets_by_kind(*BASE_SECRET_KINDS)), 256)
    return findings.select(
        "doc_id",
        *counts,
        base_digest.alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
