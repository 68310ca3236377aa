"""Label encoding with sorted vocabularies, stored as DataFrames because cardinality grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lapframe.functions.racing import MISSING_LABEL
from lapframe.operators.joins import lookup_join
from lapframe.operators.running import with_running_totals
from lapframe.workspace import materialize


def unpivot_labels(
    df: DataFrame, categories: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the category columns into (category, label) rows, replacing nulls with ``MISSING_LABEL``."""
    return df.unpivot(list(id_columns), list(categories), "category", "label").fillna(
        MISSING_LABEL, ["label"]
    )


def fit_vocabulary(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Encode each category's distinct labels from 0 in code-point order, with vocabulary size and label counts."""
    counts = (
        unpivot_labels(df, categories)
        .groupBy("category", "label")
        .agg(count("*").alias("row_count"))
    )
    one = lit(1)
    encoded = with_running_totals(
        materialize(counts),
        ["category"],
        ["label"],
        {"code": one},
        {"vocabulary_size": one},
    )
    return encoded.select("category", "label", "code", "vocabulary_size", "row_count")


def vocabulary_sizes(vocabulary: DataFrame) -> dict[str, int]:
    """Return the number of labels in each category."""
    return dict(vocabulary.groupBy("category").count().collect())


def join_by_label(
    df: DataFrame, lookup_df: DataFrame, categories: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``<category>_<value_col>`` from a lookup table keyed by category and label; unknown labels get null."""
    for category in categories:
        category_df = lookup_df.filter(col("category") == category)
        df = lookup_join(
            df,
            category_df.selectExpr(
                f"label AS {category}", f"{value_col} AS {category}_{value_col}"
            ),
            [category],
        )
    return df
