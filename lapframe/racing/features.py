"""Feature engineering for the finishing-position models.

The default features include post-race data: classification, sector times, weather and tyre choice all come
from the race being predicted. ``build_pre_race_inputs`` uses only data available at the start of the race.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json

from lapframe.functions.racing import (
    LAST_TRAINING_SEASON,
    MISSING_LABEL,
    is_classified,
    split_name,
)
from lapframe.operators.encoding import join_by_label, fit_vocabulary, vocabulary_sizes
from lapframe.operators.statistics import fill_with_means
from lapframe.racing.form import (
    DRIVER_FORM,
    FORM_COLUMNS,
    TEAM_FORM,
    with_form,
    with_strict_form,
)
from lapframe.schemas import ENTRY_KEY, LONG, SECTOR_MEAN_COLUMNS, TEXT, build_schema
from lapframe.workspace import materialize_table, create_small_dataframe

# Features for each model family, in model input order.
PRE_RACE_NUMERIC_FEATURES = ("grid_position", *FORM_COLUMNS)
CLASSIC_NUMERIC_FEATURES = (
    *PRE_RACE_NUMERIC_FEATURES,
    "rain_probability",
    "avg_air_temp",
    *SECTOR_MEAN_COLUMNS,
    "is_classified",
)
NETWORK_NUMERIC_FEATURES = (
    *PRE_RACE_NUMERIC_FEATURES,
    *SECTOR_MEAN_COLUMNS,
    "avg_air_temp",
    "avg_track_temp",
    "avg_humidity",
    "rain_probability",
    "is_classified",
)
NETWORK_CATEGORICAL_FEATURES = ("driver", "team", "race_name", "main_compound")
ONE_HOT_INDEX_COLUMNS = {"team": "team_slot", "main_compound": "compound_slot"}


@dataclass(frozen=True)
class FeatureOptions:
    """Options for building model inputs from race entries.

    ``strict_team_form`` excludes a teammate's result from the same date. ``impute_sectors`` fills missing
    sector times with their mean and ``drop_missing_targets`` drops entries without a finishing position; by
    default both are filled with 0 like any other numeric null. ``classic_numerics`` selects the numeric
    features of the linear and tree models, and ``classic_indicators`` the categorical columns to one-hot encode.
    """

    last_training_season: int = LAST_TRAINING_SEASON
    strict_team_form: bool = False
    impute_sectors: bool = False
    drop_missing_targets: bool = False
    classic_numerics: Sequence[str] = CLASSIC_NUMERIC_FEATURES
    classic_indicators: Sequence[str] = tuple(ONE_HOT_INDEX_COLUMNS)


DEFAULT_FEATURE_OPTIONS = FeatureOptions()


def build_model_inputs(
    entries: DataFrame, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS
) -> DataFrame:
    """Return each entry's key, ``split``, categorical and numeric features and ``target``, with nulls filled."""
    df = (
        with_strict_form(entries, TEAM_FORM)
        if options.strict_team_form
        else with_form(entries, TEAM_FORM)
    )
    df = with_form(df, DRIVER_FORM)
    if options.impute_sectors:
        df = fill_with_means(df, SECTOR_MEAN_COLUMNS)
    if options.drop_missing_targets:
        df = df.filter("finish_position IS NOT NULL")
    df = df.withColumns(
        {
            "split": split_name(options.last_training_season),
            "is_classified": is_classified(),
        }
    )
    return df.selectExpr(
        *ENTRY_KEY,
        "split",
        *(
            f"coalesce({name}, '{MISSING_LABEL}') AS {name}"
            for name in ONE_HOT_INDEX_COLUMNS
        ),
        *(
            f"coalesce(double({name}), 0) AS {name}"
            for name in NETWORK_NUMERIC_FEATURES
        ),
        "coalesce(double(finish_position), 0) AS target",
    )


def build_pre_race_inputs(
    entries: DataFrame, last_training_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """Return each entry's key, ``split``, ``features`` (grid position and strict form) and nullable ``target``."""
    features_sql = ", ".join(
        f"coalesce(double({name}), 0)" for name in PRE_RACE_NUMERIC_FEATURES
    )
    return (
        with_strict_form(entries, DRIVER_FORM, TEAM_FORM)
        .withColumn("split", split_name(last_training_season))
        .selectExpr(
            *ENTRY_KEY,
            "split",
            f"array({features_sql}) AS features",
            "double(finish_position) AS target",
        )
    )


@dataclass(frozen=True)
class ClassicFrame:
    """Input rows for the linear and tree models, with the vocabulary that names their one-hot features.

    Each of the ``categories`` is stored as a single one-hot index, which is null for the first label (the
    dropped reference level). The vocabulary stays in a DataFrame regardless of its cardinality.
    """

    rows: DataFrame
    numerics: Sequence[str]
    categories: Sequence[str]
    vocabulary: DataFrame

    @property
    def slots(self) -> list[str]:
        """The name of each category's one-hot index column."""
        return [ONE_HOT_INDEX_COLUMNS[category] for category in self.categories]

    @cached_property
    def indicator_counts(self) -> list[int]:
        """The number of one-hot features per category."""
        sizes = vocabulary_sizes(self.vocabulary)
        return [sizes.get(category, 1) - 1 for category in self.categories]

    def feature_names(self) -> DataFrame:
        """Return the ``position`` and name of each ``feature`` in the ``features`` vector."""
        names = create_small_dataframe(
            self.rows.sparkSession,
            enumerate(self.numerics),
            build_schema(position=LONG, feature=TEXT),
        )
        for category, offset in zip(self.categories, self.offsets()):
            labels = self.vocabulary.filter(f"category = '{category}' AND code > 0")
            names = names.union(
                labels.selectExpr(f"code + {offset - 1}", "category || '_' || label")
            )
        return names

    def features(self) -> Column:
        """Assemble the numeric and one-hot features into a sparse MLlib vector."""
        *offsets, size = self.offsets()
        positions = [
            *map(str, range(len(self.numerics))),
            *(
                f"{index_col} + {offset}"
                for index_col, offset in zip(self.slots, offsets)
            ),
        ]
        indices = f"array_compact(array({', '.join(positions)}))"
        values = f"slice(array({', '.join([*self.numerics, *['1D'] * len(self.slots)])}), 1, size({indices}))"
        vector_struct = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values})"
        # No built-in function creates a sparse vector, so deserialize its struct representation with from_json.
        return from_json(
            expr(f"to_json(struct({vector_struct} AS vector))"),
            build_schema(vector=VectorUDT()),
        )["vector"]

    def linear_inputs(self) -> tuple[DataFrame, int]:
        """Return the rows with dense ``features`` and ``label`` columns, and the number of dense features.

        The highest-cardinality category is excluded from ``features``; ``label`` holds its one-hot index.
        """
        *smaller_categories, (_, label_expr) = sorted(
            zip(self.indicator_counts, self.slots)
        ) or [(0, "int(NULL)")]
        dense_exprs = [
            *self.numerics,
            *(
                f"double({index_col} <=> {i})"
                for count, index_col in smaller_categories
                for i in range(count)
            ),
        ]
        return self.rows.selectExpr(
            "*",
            f"array({', '.join(dense_exprs)}) AS features",
            f"{label_expr} AS label",
        ), len(dense_exprs)

    def split(self, name: str) -> DataFrame:
        """Return the ``train`` or ``test`` rows with a ``features`` column."""
        return self.rows.filter(col("split") == name).withColumn(
            "features", self.features()
        )

    def materialized(self) -> "ClassicFrame":
        """Return a copy with materialized rows, for models that read them repeatedly."""
        return replace(self, rows=materialize_table(self.rows))

    def offsets(self) -> list[int]:
        """Return the start offset of each category's one-hot features, followed by the total feature count."""
        return list(accumulate(self.indicator_counts, initial=len(self.numerics)))


def build_classic_frame(
    entries: DataFrame, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS
) -> ClassicFrame:
    """Build the linear and tree model inputs. The vocabulary is fit on both splits so they share an encoding."""
    vocabulary = materialize_table(fit_vocabulary(entries, list(ONE_HOT_INDEX_COLUMNS)))
    encoded = join_by_label(
        build_model_inputs(entries, options),
        vocabulary,
        list(ONE_HOT_INDEX_COLUMNS),
        "code",
    )
    index_exprs = (
        f"int(nullif({category}_code, 0) - 1) AS {index_col}"
        for category, index_col in ONE_HOT_INDEX_COLUMNS.items()
    )
    rows = encoded.selectExpr(
        *ENTRY_KEY, "team", "split", *options.classic_numerics, *index_exprs, "target"
    )
    return ClassicFrame(
        rows, options.classic_numerics, options.classic_indicators, vocabulary
    )
