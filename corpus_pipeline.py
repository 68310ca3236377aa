"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Its result is written as Parquet to the shared directory and read back by the next one.

All stages except the last preserve the schema of ``docs``. Each accepts an empty table, nulls in any column and
texts of any length; null text is treated as empty, and null ids sort last.
"""

from pyspark.sql import DataFrame, SparkSession

from lapframe.llm.bpe import encode_documents
from lapframe.llm.corpus import stage
from lapframe.llm.decontamination import drop_contaminated
from lapframe.llm.exact_dedup import drop_exact_duplicates
from lapframe.llm.near_dedup import drop_near_duplicates
from lapframe.llm.quality import drop_low_quality
from lapframe.llm.queries import read_texts, token_digests, vocabulary_path
from lapframe.workspace import repartition_across_cores


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``docs``, including all those with no words."""
    return drop_low_quality(repartition_across_cores(docs))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping exactly one row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping exactly one row with the smallest id per group."""
    return drop_near_duplicates(repartition_across_cores(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        repartition_across_cores(docs), read_texts(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with digests of the ids and of the decoded text."""
    encoded_df = encode_documents(
        repartition_across_cores(docs), vocabulary_path(), decode=True
    )
    return encoded_df.select("doc_id", "n_tokens", *token_digests(), "token_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the tokens of the remaining documents."""
    docs = read_texts(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
