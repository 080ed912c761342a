"""Categorical encoding: mean encoding where the category means are informative, one-hot encoding otherwise.

A category is encoded by the mean of a numeric *feature*, never of the label, which avoids target leakage.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    stack,
    stddev_samp,
    struct,
    when,
)

from deedworth.functions.aggregates import varies, weighted_mean
from deedworth.operators.features import FeatureSpace, indicator_name
from deedworth.operators.impute import fill_as_doubles
from deedworth.operators.lookup import CategoryLookup
from deedworth.operators.ordering import add_row_number
from deedworth.operators.tables import split_columns_by_type, unpivot_categorical
from deedworth.session import run_concurrently
from deedworth.sources.files import read_json, write_json
from deedworth.sources.local import create_local_df
from deedworth.sources.scratch import checkpoint

# When every category has one row, the between-category and overall standard deviations are equal.
# This tolerance keeps floating-point error from deciding the comparison.
_STDDEV_TOLERANCE = 1e-9


def category_means(
    df: DataFrame, categoricals: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return ``(column_name, category, rows)`` and each feature's mean per non-null category. Supports streaming."""
    long_df = unpivot_categorical(df, categoricals, keep=features).dropna(
        subset="category"
    )
    mean_exprs = (avg(feature).alias(feature) for feature in features)
    return long_df.groupBy("column_name", "category").agg(
        count("*").alias("rows"), *mean_exprs
    )


def fit_mean_encoding(
    df: DataFrame, categoricals: Sequence[str], feature: str
) -> CategoryLookup:
    """Build a lookup from each category to its mean of ``feature``."""
    means_df = category_means(df, categoricals, [feature]).dropna(subset=feature)
    return CategoryLookup.measure(
        checkpoint(
            means_df.select("column_name", "category", col(feature).alias("value"))
        )
    )


def build_vocabulary(df: DataFrame, categoricals: Sequence[str]) -> CategoryLookup:
    """Assign each category a zero-based index, ordered by column and then by code point. No level is dropped."""
    levels_df = unpivot_categorical(df, categoricals).dropna().distinct()
    column_position = array_position(lit(list(categoricals)), col("column_name"))
    return CategoryLookup.measure(
        add_row_number(levels_df, [column_position, "category"], "value")
    )


def sparse_indicators(
    df: DataFrame,
    vocabulary: CategoryLookup,
    categoricals: Sequence[str],
    key: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*keep, key, column_name, slot, feature)`` per non-zero indicator, skipping unseen and null values."""
    indexed_df = vocabulary.attach(
        df, {column: f"_slot_{column}" for column in categoricals}, spread_by=key
    )
    stack_args = [
        arg
        for column in categoricals
        for arg in (lit(column), column, f"_slot_{column}")
    ]
    long_df = indexed_df.select(
        *keep,
        key,
        stack(lit(len(categoricals)), *stack_args).alias(
            "column_name", "category", "slot"
        ),
    )
    return long_df.dropna(subset="slot").select(
        *keep, key, "column_name", "slot", indicator_name().alias("feature")
    )


class FeatureStats(NamedTuple):
    """A feature's non-null count and sample standard deviation over rows or categories, and its row-weighted mean."""

    known: int = 0
    deviation: float | None = None
    mean: float | None = None


def _aggregate_feature_stats(name: str, weight: Column) -> Column:
    stddev = stddev_samp(name) * varies(name).cast("double")
    return struct(count(name), stddev, weighted_mean(col(name), weight))


class PopulationStats(NamedTuple):
    """Summary of a table's rows or a column's categories: count, total name size in bytes, and per-feature stats."""

    size: int
    name_bytes: int
    spreads: Mapping[str, FeatureStats]


@dataclass(frozen=True)
class SpreadComparison:
    """Compares each feature's standard deviation across rows with that across each column's category means.

    ``means`` is the underlying table, with the schema of :func:`category_means`.
    """

    rows: PopulationStats
    categories: Mapping[str, PopulationStats]
    means: DataFrame

    @classmethod
    def measure(
        cls, df: DataFrame, categoricals: Sequence[str], features: Sequence[str]
    ) -> "SpreadComparison":
        """Compute all statistics in a single scan of ``df``.

        Each feature's overall statistics are aggregated as an extra group with a null ``column_name``.
        """
        row_count = col("rows")
        null_string = lit(None).cast("string")
        null_double = lit(None).cast("double")
        stack_rows = [
            (lit(name), col(name).cast("string"), null_double) for name in categoricals
        ]
        stack_rows += [
            (null_string, lit(name), col(name).cast("double")) for name in features
        ]
        stack_expr = stack(lit(len(stack_rows)), *chain(*stack_rows)).alias(
            "column_name", "category", "_value"
        )
        grouped = (
            df.select(*features, stack_expr)
            .dropna(subset="category")
            .groupBy("column_name", "category")
        )
        mean_exprs = (avg(name).alias(name) for name in features)
        agg_df = checkpoint(
            grouped.agg(
                count("*").alias("rows"),
                *mean_exprs,
                _aggregate_feature_stats("_value", lit(1)).alias("_own"),
            )
        )

        is_overall = isnull("column_name")
        means_df = agg_df.where(~is_overall).drop("_own")
        stat_exprs = (_aggregate_feature_stats(name, row_count) for name in features)
        summary_df = means_df.groupBy("column_name").agg(
            count("*"), F.sum(octet_length("category")), *stat_exprs
        )
        by_column, by_feature = run_concurrently(
            summary_df.collect, agg_df.where(is_overall).collect
        )
        empty_stats = dict.fromkeys(features, FeatureStats())
        populations = dict.fromkeys(categoricals, PopulationStats(0, 0, empty_stats))
        for column, size, name_bytes, *stats in by_column:
            populations[column] = PopulationStats(
                size, name_bytes, dict(zip(features, map(FeatureStats._make, stats)))
            )
        overall = empty_stats | {
            row.category: FeatureStats(*row["_own"]) for row in by_feature
        }
        return cls(
            PopulationStats(
                max((row.rows for row in by_feature), default=0), 0, overall
            ),
            populations,
            means_df,
        )

    def passes(self, column: str, feature: str) -> bool:
        """Return whether the feature's unweighted category means in ``column`` vary more than the feature itself."""
        between = self.categories[column].spreads[feature].deviation
        overall = self.rows.spreads[feature].deviation
        return bool(between and overall) and between > overall * (1 + _STDDEV_TOLERANCE)

    def choose_sources(self, skip_after_match: bool = True) -> dict[str, str]:
        """Map each categorical column to the feature used to mean-encode it, omitting columns with no match.

        Each feature is tested in order against the unassigned columns. With ``skip_after_match``, the column after
        a match is skipped for that feature, so that adjacent columns, which tend to be redundant, get different
        features.
        """
        sources = {}
        for feature in self.rows.spreads:
            skip = False
            for column in [
                column for column in self.categories if column not in sources
            ]:
                matched = not skip and self.passes(column, feature)
                if matched:
                    sources[column] = feature
                skip = matched and skip_after_match
        return {
            column: sources[column] for column in self.categories if column in sources
        }


@dataclass(frozen=True)
class Encoder:
    """Encodes a DataFrame as non-null numeric features.

    ``sources`` maps each mean-encoded column to its source feature, and ``one_hot`` maps the other categorical columns
    to their cardinality. ``means`` imputes any remaining nulls. ``codes`` maps every category seen during fitting to
    its mean, or to 1 for an indicator.
    """

    numeric: Sequence[str]
    sources: Mapping[str, str]
    one_hot: Mapping[str, int]
    means: Mapping[str, float]
    rows: int
    codes: CategoryLookup

    @classmethod
    def fit(
        cls, df: DataFrame, exclude: Sequence[str], skip_after_match: bool = True
    ) -> "Encoder":
        """Fit an encoder on all columns except ``exclude``, classifying them as numeric or categorical by data type."""
        numeric, categoricals = split_columns_by_type(df, exclude)
        comparison = SpreadComparison.measure(df, categoricals, numeric)
        populations = comparison.categories
        sources = comparison.choose_sources(skip_after_match)

        means = {
            feature: stats.mean or 0.0
            for feature, stats in comparison.rows.spreads.items()
        }
        code = lit(1.0)
        for column, feature in sources.items():
            means[column] = populations[column].spreads[feature].mean
            code = when(
                col("column_name") == column, coalesce(feature, lit(means[column]))
            ).otherwise(code)
        sizes = {
            name: CategoryLookup.size_of(stats.size, stats.name_bytes)
            for name, stats in populations.items()
        }
        codes = CategoryLookup(
            comparison.means.select("column_name", "category", code.alias("value")),
            sizes,
        )
        one_hot = {
            column: populations[column].size
            for column in categoricals
            if column not in sources
        }
        return cls(numeric, sources, one_hot, means, comparison.rows.size, codes)

    @property
    def dense(self) -> list[str]:
        """The features that have a value in every row: the numeric and the mean-encoded columns."""
        return [*self.numeric, *self.sources]

    @property
    def width(self) -> int:
        """The number of features, including indicators."""
        return len(self.dense) + sum(self.one_hot.values())

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Encode the dense features. One-hot columns remain strings, a compact representation of their indicators."""
        return fill_as_doubles(
            self.codes.attach(df, {column: column for column in self.sources}, key),
            self.means,
        )

    def transform_counting_unseen(
        self, df: DataFrame, key: str, output_col: str, masks: Mapping[str, str]
    ) -> DataFrame:
        """Like :meth:`transform`, but add ``output_col`` with each row's count of categories unseen during fitting.

        ``masks`` maps each categorical column to a boolean column that controls whether the row's value is counted.
        """
        code_cols = {column: f"_code_{column}" for column in masks}
        joined_df = self.codes.attach(df, code_cols, key)
        unseen_count = sum(
            (
                (col(masks[column]) & isnull(code)).cast("int")
                for column, code in code_cols.items()
            ),
            lit(0),
        )
        encoded_df = joined_df.withColumns(
            {output_col: unseen_count, **{c: col(code_cols[c]) for c in self.sources}}
        )
        return fill_as_doubles(encoded_df.drop(*code_cols.values()), self.means)

    def without_unseen_levels(self, encoded_df: DataFrame, key: str) -> DataFrame:
        """Replace one-hot categories unseen during fitting with null, so that they set no indicator."""
        code_cols = {column: f"_code_{column}" for column in self.one_hot}
        seen_values = {
            column: when(isnotnull(code), col(column))
            for column, code in code_cols.items()
        }
        return (
            self.codes.attach(encoded_df, code_cols, key)
            .withColumns(seen_values)
            .drop(*code_cols.values())
        )

    def match_by_name(self, encoded_df: DataFrame, other: "Encoder") -> DataFrame:
        """Align rows encoded by ``other`` with this encoder's features.

        Missing mean-encoded features default to the fitted mean, and missing indicators to 0.
        """
        missing_means = {
            column: lit(self.means[column])
            for column in self.sources
            if column in other.one_hot
        }
        missing_levels = {
            column: lit(None).cast("string")
            for column in self.one_hot
            if column in other.sources
        }
        return encoded_df.withColumns(missing_means | missing_levels)

    def to_long(self, encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot all features to ``(*keep, feature, feature_value)``, omitting indicators that are 0.

        The long format needs no list of levels, so it scales to any cardinality.
        """
        args = [arg for name in self.dense for arg in (lit(name), name)]
        args += [
            arg
            for column in self.one_hot
            for arg in (indicator_name(lit(column), column), lit(1.0))
        ]
        long_df = encoded_df.select(
            *keep, stack(lit(len(args) // 2), *args).alias("feature", "feature_value")
        )
        return long_df.dropna(subset="feature")

    def kinds(self) -> DataFrame:
        """Return ``(feature, kind)`` for every feature: ``numeric``, ``indicator`` or ``mean:<source feature>``."""
        dense = [
            (name, f"mean:{self.sources[name]}" if name in self.sources else "numeric")
            for name in self.dense
        ]
        levels_df = self.codes.table.where(col("column_name").isin(list(self.one_hot)))
        indicators_df = levels_df.select(indicator_name(), lit("indicator"))
        return create_local_df(
            levels_df.sparkSession, dense, "feature string, kind string"
        ).union(indicators_df)

    def space(self, names: Collection[str] | None = None) -> FeatureSpace:
        """Build the feature space for ``names``, or for all features. The caller must ensure it fits on the driver."""
        if names is None:
            return FeatureSpace.collect(self.dense, self.one_hot, self.codes.table)
        names_df = create_local_df(
            self.codes.table.sparkSession, [(name,) for name in names], "wanted string"
        )
        levels_df = self.codes.table.join(
            broadcast(names_df), indicator_name() == col("wanted"), "semi"
        )
        return FeatureSpace.collect(
            [name for name in self.dense if name in names], self.one_hot, levels_df
        )

    def save(self, path: str) -> None:
        """Save the encoder to a new directory."""
        self.codes.save(f"{path}/codes")
        metadata = {
            name: value for name, value in vars(self).items() if name != "codes"
        }
        write_json(self.codes.table.sparkSession, f"{path}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load a saved encoder."""
        return cls(
            codes=CategoryLookup.load(spark, f"{path}/codes"),
            **read_json(spark, f"{path}/encoder.json"),
        )
