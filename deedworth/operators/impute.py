"""Missing value imputation with constants, modes, means and group means."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, struct, when

from deedworth.functions.aggregates import weighted_mean
from deedworth.operators.lookup import Lookup
from deedworth.operators.tables import CELL_TYPES, require_columns, unpivot_cells
from deedworth.session import run_concurrently
from deedworth.sources.files import read_json, write_json
from deedworth.sources.scratch import checkpoint

Value = int | float | str


class Mode(NamedTuple):
    """A column's most frequent value, its row count, and the number of values tied at that count."""

    value: Value | None = None
    rows: int = 0
    tied_values: int = 0


def find_modes(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, Mode]:
    """Compute each column's exact mode, optionally weighting rows by ``weight``. Ties resolve to the smallest value.

    Uses a grouped aggregation because the built-in ``mode`` would merge all distinct values in a single task.
    """
    require_columns(df, columns)
    long_df = unpivot_cells(df, columns, keep=[weight] if weight else []).dropna(
        "all", subset=list(CELL_TYPES)
    )
    counts_df = long_df.groupBy("column_name", *CELL_TYPES).agg(
        F.sum(weight or lit(1)).alias("rows")
    )
    modes_df = (
        counts_df.groupBy("column_name", "rows")
        .agg(
            F.count("*").alias("tied_values"), F.min(struct(*CELL_TYPES)).alias("cell")
        )
        .groupBy("column_name")
        .agg(F.max(struct("rows", "tied_values", "cell")))
    )
    modes = dict.fromkeys(columns, Mode())
    for name, (row_count, tied_values, cell) in modes_df.collect():
        modes[name] = Mode(
            next(value for value in cell if value is not None), row_count, tied_values
        )
    return modes


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Value]:
    """Return each column's mode as its fill value. Raise ``ValueError`` if a column has no non-null values."""
    return _validate_fill_values(
        {name: mode.value for name, mode in find_modes(df, columns).items()}
    )


def modes_from_counts(
    counts_df: DataFrame, columns: Sequence[str], count_col: str
) -> dict[str, Value]:
    """Like :func:`fit_modes`, but from one row per distinct value of each column, with its count in ``count_col``."""
    mode_exprs = (
        F.min(when(isnotnull(name), struct(-col(count_col), name)))[name]
        for name in columns
    )
    return _validate_fill_values(
        dict(zip(columns, counts_df.agg(*mode_exprs).first(), strict=True))
    )


def _validate_fill_values(values: dict[str, Value | None]) -> dict[str, Value]:
    if null_cols := [name for name, value in values.items() if value is None]:
        raise ValueError(
            f"No known value to fill these columns with: {', '.join(null_cols)}"
        )
    return values


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's mean as its fill value, or None if the column has no non-null values."""
    return df.agg(*(avg(name).alias(name) for name in columns)).first().asDict()


def fill_values(df: DataFrame, values: Mapping[str, Value]) -> DataFrame:
    """Replace nulls in each given column with its fill value."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def fill_as_doubles(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Like :func:`fill_values`, but cast the columns to double so that means are not truncated."""
    return df.withColumns(
        {
            name: coalesce(name, lit(value)).cast("double")
            for name, value in values.items()
        }
    )


@dataclass(frozen=True)
class GroupFill:
    """Imputes a column's nulls with the group mean, or with ``fallback`` if the group has no mean."""

    column: str
    means: Lookup
    fallback: float

    @staticmethod
    def tally(df: DataFrame, column: str, group_col: str) -> DataFrame:
        """Count the occurrences of each value per group. This is the only scan of the input that fitting needs."""
        values_df = df.select(group_col, col(column).cast("double").alias("_value"))
        return checkpoint(
            values_df.groupBy(group_col, "_value").agg(F.count("*").alias("_rows"))
        )

    @classmethod
    def fit(cls, df: DataFrame, column: str, group_col: str) -> "GroupFill":
        """Compute the group means and the fallback value.

        The fallback is the column's mode *after* imputing the group means, so it may itself be a group mean.
        """
        return cls.from_tally(cls.tally(df, column, group_col), column, group_col)

    @classmethod
    def from_tally(
        cls, counts_df: DataFrame, column: str, group_col: str
    ) -> "GroupFill":
        """Like :meth:`fit`, but from the output of :meth:`tally`, whose group column may have since been imputed."""
        value, count = col("_value"), col("_rows")
        agg_exprs = weighted_mean(value, count).alias("_mean"), F.sum(
            when(value.isNull(), count)
        ).alias("_gaps")
        stats_df = checkpoint(
            counts_df.dropna(subset=group_col).groupBy(group_col).agg(*agg_exprs)
        )
        imputed_counts_df = (
            counts_df.drop(group_col).union(stats_df.drop(group_col)).dropna()
        )
        ranked_df = (
            imputed_counts_df.groupBy(value)
            .agg(F.sum(count).alias("_rows"))
            .orderBy(count.desc(), value)
        )
        mode, means = run_concurrently(
            ranked_df.first, lambda: Lookup.measure(stats_df.drop("_gaps"), group_col)
        )
        if mode is None:
            raise ValueError(f"No known value to fill these columns with: {column}")
        return cls(column, means, mode["_value"])

    def transform(
        self, df: DataFrame, key: str, origin: str | None = None
    ) -> DataFrame:
        """Impute the column's nulls.

        If set, ``origin`` names a new column recording each value's source: ``given``, ``group_mean`` or ``mode``.
        """
        columns = {self.column: coalesce(self.column, "_mean", lit(self.fallback))}
        if origin:
            origin_expr = when(isnotnull(self.column), "given")
            columns[origin] = origin_expr.when(
                isnotnull("_mean"), "group_mean"
            ).otherwise("mode")
        return self.means.attach(df, spread_by=key).withColumns(columns).drop("_mean")

    def save(self, path: str) -> None:
        """Save the imputer to a new directory."""
        self.means.save(f"{path}/means")
        metadata = {"column": self.column, "fallback": self.fallback}
        write_json(self.means.table.sparkSession, f"{path}/fill.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GroupFill":
        """Load a saved imputer."""
        return cls(
            means=Lookup.load(spark, f"{path}/means"),
            **read_json(spark, f"{path}/fill.json"),
        )
