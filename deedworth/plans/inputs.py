"""Input table readers and transformations shared across jobs."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, unix_date

from deedworth.deeds import (
    LAYOUTS,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_STRING_COLUMNS,
    PRICE,
    ROW_ID,
    UNUSED_COLUMNS,
)
from deedworth.functions.cells import is_finite, to_day
from deedworth.operators.clean import nullify_missing, extract_label
from deedworth.operators.design import Design, design_of
from deedworth.operators.encode import Encoder
from deedworth.operators.partitions import repartition_for_checkpoint
from deedworth.operators.prepare import Preparation, PreprocessingConfig
from deedworth.operators.split import HOLDOUT_SEED, exact_holdout
from deedworth.operators.tables import get_latest_per_key, require_columns
from deedworth.session import run_concurrently
from deedworth.sources.csv_records import (
    accepted_lines,
    validate_lines,
    read_csv_folder,
    rejected_lines,
    parse_records,
)
from deedworth.sources.scratch import checkpoint
from deedworth.sources.tables import has_table, read_table

logger = logging.getLogger(__name__)

DEED_RECIPE = PreprocessingConfig(
    key=ROW_ID,
    target=PRICE,
    number_text=NUMERIC_STRING_COLUMNS,
    mode_filled=MODE_IMPUTED_COLUMNS,
    group_filled="gross_sqft",
    fill_group="residential_units",
    dropped=UNUSED_COLUMNS,
)

# Sort keys for a deed's price notices; the last notice in this order is the current one.
NOTICE_ORDER = ("recorded_at", "notice_id")


def read_deed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV lines from the ``deed_csv_lines`` table, falling back to all text files in ``data_dir``."""
    if has_table(spark, data_dir, "deed_csv_lines"):
        return read_table(spark, data_dir, "deed_csv_lines")
    return read_csv_folder(spark, data_dir, LAYOUTS)


def deeds_from_lines(checked: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's accepted lines into deeds, using line ids as row ids. Checkpoints to avoid reparsing."""
    records = parse_records(
        accepted_lines(checked, dataset), LAYOUTS[dataset], keep=["line_id"]
    )
    return checkpoint(records.withColumnRenamed("line_id", ROW_ID))


def read_raw_deeds(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    """Read the ``train`` or ``test`` deeds table. Raises if the table or a required column is missing."""
    deeds = read_table(spark, data_dir, f"deeds_{dataset}")
    require_columns(deeds, [ROW_ID, *(field.name for field in LAYOUTS[dataset])])
    return deeds


def raw_deeds(spark: SparkSession, data_dir: str, dataset: str = "train") -> DataFrame:
    """Read the ``train`` or ``test`` deeds from their table, falling back to the CSV files.

    Deeds from CSV files are assigned row ids at read time. Jobs that join a feed on ``row_id`` must use
    :func:`read_raw_deeds` instead.
    """
    if has_table(spark, data_dir, f"deeds_{dataset}"):
        return read_raw_deeds(spark, data_dir, dataset)
    validated = validate_lines(read_deed_lines(spark, data_dir), LAYOUTS).where(
        col("dataset") == dataset
    )
    if rejected_count := rejected_lines(validated).count():
        logger.warning(
            "%d %s lines cannot be loaded; the job csv_rejected_lines lists them",
            rejected_count,
            dataset,
        )
    return deeds_from_lines(validated, dataset)


def typed(deeds: DataFrame) -> DataFrame:
    """Replace missing-value markers with nulls and parse the area and price columns as numbers."""
    return nullify_missing(deeds, [ROW_ID], NUMERIC_STRING_COLUMNS)


def read_typed_deeds(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    """Read one dataset of deeds and apply :func:`typed`."""
    return typed(raw_deeds(spark, data_dir, dataset))


def read_deeds_by_dataset(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the typed deeds, keyed by dataset name."""
    return {dataset: read_typed_deeds(spark, data_dir, dataset) for dataset in LAYOUTS}


def read_labelled_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed training deeds that have a nonzero numeric price, with that price as ``label``."""
    return extract_label(read_typed_deeds(spark, data_dir), PRICE)


def with_sale_day(deeds: DataFrame) -> DataFrame:
    """Add ``sale_day``, the sale date in days since 1970-01-01, or null if the date is missing or invalid."""
    return deeds.withColumn("sale_day", unix_date(to_day(col("sale_date"))))


def read_current_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest price notice for each row id, whether or not its price is valid."""
    return get_latest_per_key(
        read_table(spark, data_dir, "closing_prices").dropna(subset=ROW_ID),
        [ROW_ID],
        NOTICE_ORDER,
    )


def filter_valid_valuations(valuations: DataFrame) -> DataFrame:
    """Keep valuations with a non-null row id and a finite estimate."""
    return valuations.where(isnotnull(ROW_ID) & is_finite(col("estimate")))


def fit_separate_preparations(train: DataFrame, test: DataFrame) -> list[Preparation]:
    """Fit separate preprocessing pipelines on the raw training deeds and the raw test deeds."""
    return run_concurrently(
        lambda: Preparation.fit(train, DEED_RECIPE),
        lambda: Preparation.fit_unlabelled(test, DEED_RECIPE),
    )


@dataclass(frozen=True)
class TrainingSet:
    """A fitted preprocessing pipeline and the preprocessed labelled deeds."""

    preparation: Preparation
    rows: DataFrame

    @classmethod
    def of(cls, train: DataFrame) -> "TrainingSet":
        """Build a training set by fitting the preprocessing pipeline on raw training deeds."""
        preparation = Preparation.fit(train, DEED_RECIPE)
        return cls(preparation, preparation.labelled(train))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "TrainingSet":
        """Build a training set from the training deeds in ``data_dir``."""
        return cls.of(raw_deeds(spark, data_dir))

    @property
    def encoder(self) -> Encoder:
        """The fitted encoder, which defines the feature set."""
        return self.preparation.encoder

    def pinned(self) -> "TrainingSet":
        """Return a copy with checkpointed rows, so multi-pass jobs do not recompute the joins."""
        return replace(
            self,
            rows=checkpoint(
                repartition_for_checkpoint(self.rows, ROW_ID, self.encoder.rows)
            ),
        )

    def where(self, condition: Column) -> "TrainingSet":
        """Filter the rows, keeping the same feature set."""
        return replace(self, rows=self.rows.where(condition))

    def design(self) -> Design:
        """Compute the summary statistics used by linear models and PCA."""
        return design_of(self.rows, self.encoder)

    def holdout(self, seed: int = HOLDOUT_SEED) -> Column:
        """Return a boolean column that flags exactly 20% of the rows as the holdout set."""
        return exact_holdout(self.rows, ROW_ID, seed=seed)
