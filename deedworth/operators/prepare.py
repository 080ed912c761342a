"""Preprocessing of raw tables into numeric features: cleaning and encoding, fitted once and applied to any rows."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, isnotnull

from deedworth.operators.clean import LABEL, nullify_missing, extract_label
from deedworth.operators.encode import Encoder
from deedworth.operators.impute import GroupFill, Value, fill_values, modes_from_counts
from deedworth.operators.tables import drop_columns, require_columns
from deedworth.sources.files import read_json, write_json
from deedworth.sources.scratch import checkpoint


@dataclass(frozen=True)
class PreprocessingConfig:
    """Column settings for preprocessing. All columns except the key, the target and the dropped ones are features.

    Nulls in ``group_filled`` are imputed with the mean per ``fill_group``, after mode imputation. For
    ``skip_after_match`` see :meth:`deedworth.operators.encode.SpreadComparison.choose_sources`.
    """

    key: str
    target: str
    number_text: Sequence[str]
    mode_filled: Sequence[str]
    group_filled: str
    fill_group: str
    dropped: Sequence[str]
    skip_after_match: bool = True


@dataclass(frozen=True)
class Cleaner:
    """Casts and imputes the feature columns. Columns that it was not fitted on pass through unchanged."""

    recipe: PreprocessingConfig
    features: Sequence[str]
    modes: Mapping[str, Value]
    group_fill: GroupFill

    @classmethod
    def fit(cls, raw_df: DataFrame, config: PreprocessingConfig) -> "Cleaner":
        """Compute imputation values from all rows, since unlabelled rows also reflect the feature distributions."""
        return cls.fit_and_count(raw_df, config, {})[0]

    @classmethod
    def fit_and_count(
        cls,
        raw_df: DataFrame,
        config: PreprocessingConfig,
        conditions: Mapping[str, Column],
    ) -> tuple["Cleaner", dict[str, int]]:
        """Like :meth:`fit`, but also count the raw rows matching each of the named ``conditions`` in the same scan."""
        require_columns(
            raw_df,
            [
                config.key,
                *config.mode_filled,
                config.group_filled,
                config.fill_group,
                *config.dropped,
            ],
        )
        features = (
            drop_columns(raw_df, config.dropped).drop(config.key, config.target).columns
        )
        flags = {f"_meets_{name}": condition for name, condition in conditions.items()}
        typed_df = _select_and_cast(raw_df.withColumns(flags), config, features)
        value_col = config.group_filled
        group_col = config.fill_group
        # Compute value counts in one scan: overall for mode-imputed columns, per group for the mean-imputed column.
        grouping_sets = [
            *([name] for name in config.mode_filled),
            [group_col, "_value"],
        ]
        values_df = typed_df.withColumn("_value", col(value_col).cast("double"))
        grouped = values_df.groupingSets(
            grouping_sets, *dict.fromkeys(chain(*grouping_sets))
        )
        agg_exprs = [
            count("*").alias("_rows"),
            *(count_if(flag).alias(flag) for flag in flags),
        ]
        counts_df = checkpoint(
            grouped.agg(*agg_exprs, (grouping("_value") == 0).alias("_per_group"))
        )
        modes = modes_from_counts(
            counts_df.where("NOT _per_group"), config.mode_filled, "_rows"
        )
        group_counts_df = counts_df.where("_per_group").select(
            group_col, "_value", "_rows"
        )
        if group_col in modes:
            group_counts_df = fill_values(
                group_counts_df, {group_col: modes[group_col]}
            )
        cleaner = cls(
            config,
            features,
            modes,
            GroupFill.from_tally(group_counts_df, value_col, group_col),
        )
        match_counts = (
            counts_df.where("_per_group").agg(*map(F.sum, flags)).first()
            if flags
            else ()
        )
        return cleaner, dict(zip(conditions, match_counts, strict=True))

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Convert missing values to null and cast numeric strings to numbers, without imputing."""
        require_columns(raw_df, [self.recipe.key, *self.features])
        return _select_and_cast(raw_df, self.recipe, self.features)

    def fill(self, typed_df: DataFrame) -> DataFrame:
        """Impute missing values in the result of :meth:`typed`."""
        return self.group_fill.transform(
            fill_values(typed_df, self.modes), self.recipe.key
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Cast and impute the feature columns, keeping every row."""
        return self.fill(self.typed(raw_df))

    def labelled(self, raw_df: DataFrame) -> DataFrame:
        """Return the cleaned rows that have a valid target, with the target as ``label``."""
        return self.fill(extract_label(self.typed(raw_df), self.recipe.target))


def _select_and_cast(
    raw_df: DataFrame, config: PreprocessingConfig, features: Sequence[str]
) -> DataFrame:
    selected_df = raw_df.drop(*config.dropped)
    passthrough_cols = [
        name
        for name in selected_df.columns
        if name not in features and name != config.target
    ]
    return nullify_missing(selected_df, passthrough_cols, config.number_text)


@dataclass(frozen=True)
class Preparation:
    """A fitted cleaner and encoder. A row's features depend on the fitted state, never on other input rows."""

    cleaner: Cleaner
    encoder: Encoder

    @classmethod
    def fit(cls, raw_df: DataFrame, config: PreprocessingConfig) -> "Preparation":
        """Fit the cleaner on all rows of a training table, and the encoder on its labelled rows."""
        require_columns(raw_df, [config.target])
        cleaner = Cleaner.fit(raw_df, config)
        return cls(
            cleaner,
            Encoder.fit(
                cleaner.labelled(raw_df), [config.key, LABEL], config.skip_after_match
            ),
        )

    @classmethod
    def fit_unlabelled(
        cls, raw_df: DataFrame, config: PreprocessingConfig
    ) -> "Preparation":
        """Fit the cleaner and the encoder on all rows. No target column is required."""
        cleaner = Cleaner.fit(raw_df, config)
        return cls(
            cleaner,
            Encoder.fit(
                cleaner.transform(raw_df),
                [config.key, config.target],
                config.skip_after_match,
            ),
        )

    @property
    def key(self) -> str:
        """The column that identifies a row."""
        return self.cleaner.recipe.key

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Return the features of every row. No row is dropped."""
        return self.encoder.transform(self.cleaner.transform(raw_df), self.key)

    def labelled(self, raw_df: DataFrame) -> DataFrame:
        """Return the features and ``label`` of the rows that have a valid target."""
        return self.encoder.transform(self.cleaner.labelled(raw_df), self.key)

    def transform_counting_unseen(
        self, raw_df: DataFrame, output_col: str
    ) -> DataFrame:
        """Like :meth:`transform`, but add ``output_col``: each row's count of input categories not seen in fitting."""
        not_null_flags = {
            column: f"_given_{column}"
            for column in (*self.encoder.sources, *self.encoder.one_hot)
        }
        typed_df = self.cleaner.typed(raw_df).withColumns(
            {flag: isnotnull(column) for column, flag in not_null_flags.items()}
        )
        encoded_df = self.encoder.transform_counting_unseen(
            self.cleaner.fill(typed_df), self.key, output_col, not_null_flags
        )
        return encoded_df.drop(*not_null_flags.values())

    def save(self, path: str) -> None:
        """Write the fitted state to an unused directory."""
        cleaner = self.cleaner
        cleaner.group_fill.save(f"{path}/group_fill")
        self.encoder.save(f"{path}/encoder")
        metadata = {
            "recipe": asdict(cleaner.recipe),
            "features": cleaner.features,
            "modes": cleaner.modes,
        }
        write_json(
            self.encoder.codes.table.sparkSession, f"{path}/cleaner.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Read a saved preparation. It no longer needs the table that it was fitted on."""
        metadata = read_json(spark, f"{path}/cleaner.json")
        group_fill = GroupFill.load(spark, f"{path}/group_fill")
        cleaner = Cleaner(
            PreprocessingConfig(**metadata["recipe"]),
            metadata["features"],
            metadata["modes"],
            group_fill,
        )
        return cls(cleaner, Encoder.load(spark, f"{path}/encoder"))
