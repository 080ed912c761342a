"""Linear price models: fitting, saving and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, posexplode, struct

from deedworth.deeds import CATEGORICALS, NUMERIC_FEATURES, ROW_ID
from deedworth.functions.cells import unmarked_text
from deedworth.functions.literals import array_literal
from deedworth.operators.associate import fit_grouped_regressions
from deedworth.operators.clean import LABEL
from deedworth.operators.metrics import PREDICTION, regression_metrics
from deedworth.operators.prepare import Cleaner, Preparation
from deedworth.operators.ridge import RidgeModel
from deedworth.operators.scale import Scaler
from deedworth.operators.tables import unpivot_numeric
from deedworth.plans.inputs import (
    DEED_RECIPE,
    TrainingSet,
    read_labelled_deeds,
    fit_separate_preparations,
    raw_deeds,
    read_typed_deeds,
)
from deedworth.session import run_concurrently
from deedworth.sources.outputs import Output
from deedworth.sources.scratch import checkpoint

LASSO_ALPHAS = (1_000, 10_000, 100_000, 1_000_000)


@dataclass(frozen=True)
class PriceModel:
    """A fitted preprocessing pipeline and ridge model that together predict prices from raw deeds."""

    preparation: Preparation
    ridge: RidgeModel

    @classmethod
    def fit(cls, train: DataFrame) -> "PriceModel":
        """Fit the preprocessing pipeline and ridge model on raw training deeds."""
        preparation = Preparation.fit(train, DEED_RECIPE)
        return cls(
            preparation,
            RidgeModel.fit(preparation.labelled(train), preparation.encoder),
        )

    def predict(self, deeds: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Return the features and predicted price for each raw deed."""
        return self.ridge.predict(self.preparation.transform(deeds), ROW_ID, output_col)

    def save(self, output: Output) -> None:
        """Save the model and publish it as the current version."""
        with output.new_version() as version_dir:
            run_concurrently(
                lambda: self.preparation.save(f"{version_dir}/preparation"),
                lambda: self.ridge.save(f"{version_dir}/ridge"),
            )

    @classmethod
    def load(cls, output: Output) -> "PriceModel":
        """Load the current model version."""
        spark = output.spark
        version_dir = output.current()
        return cls(
            Preparation.load(spark, f"{version_dir}/preparation"),
            RidgeModel.load(spark, f"{version_dir}/ridge"),
        )


@dataclass(frozen=True)
class Baseline:
    """A simple linear regression on the feature most strongly correlated with price."""

    feature: str
    slope: float
    intercept: float
    feature_mean: float

    @classmethod
    def fit(cls, labelled: DataFrame) -> "Baseline":
        """Fit a regression per numeric feature on its non-null rows and keep the best; ties go to the first feature."""
        regressions = fit_grouped_regressions(
            unpivot_numeric(labelled, NUMERIC_FEATURES, keep=[LABEL]),
            ["column_name"],
            "value",
            LABEL,
        )
        candidates = regressions.dropna(subset="correlation").collect()
        if not candidates:
            raise ValueError(
                "No numeric feature has a defined correlation with the price"
            )
        best = min(
            candidates,
            key=lambda row: (
                -round(abs(row.correlation), 12),
                NUMERIC_FEATURES.index(row.column_name),
            ),
        )
        return cls(best.column_name, best.slope, best.intercept, best.mean_x)

    def price(self, value: Column) -> Column:
        """Predict the price from the feature value, imputing nulls with the training mean."""
        return self.intercept + self.slope * coalesce(value, lit(self.feature_mean))


def fit_predict_ridge(preparation: Preparation, train: DataFrame) -> DataFrame:
    """Fit ridge regression on the labelled deeds and return in-sample predictions."""
    prepared = checkpoint(preparation.labelled(train))
    return RidgeModel.fit(prepared, preparation.encoder).predict(prepared, ROW_ID)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge price model and return its coefficients, in price per unit of each feature."""
    return PriceModel.fit(raw_deeds(spark, data_dir)).ridge.weights()


def ridge_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge price model and report training metrics and the shapes of the separately preprocessed datasets."""
    deeds = raw_deeds(spark, data_dir)
    train_prep, test_prep = fit_separate_preparations(
        deeds, raw_deeds(spark, data_dir, "test")
    )
    sizes = {
        "train_rows": train_prep.encoder.rows,
        "train_features": train_prep.encoder.width,
        "test_rows": test_prep.encoder.rows,
        "test_features": test_prep.encoder.width,
    }
    return regression_metrics(fit_predict_ridge(train_prep, deeds)).select(
        *(lit(size).cast("bigint").alias(name) for name, size in sizes.items()),
        "mae",
        "mse",
        "rmse",
        "r2",
    )


def ridge_train_save_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the price model, save it to ``model``, and write its test set predictions to ``predictions``."""
    train = raw_deeds(spark, data_dir)
    test = raw_deeds(spark, data_dir, "test")
    output = Output.at(spark, output_dir)
    PriceModel.fit(train).save(output / "model")
    return score_with_saved_model(test, output)


def score_with_saved_model(deeds: DataFrame, output: Output) -> DataFrame:
    """Score raw deeds with the model saved in ``output``, replacing any previously published predictions."""
    predictions = PriceModel.load(output / "model").predict(deeds)
    return (output / "predictions").write(predictions.select(ROW_ID, PREDICTION))


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on all preprocessed features, even if collinear, and return the fitted prices."""
    training = TrainingSet.read(spark, data_dir).pinned()
    fitted = training.design().ridge([0.0]).apply(training.rows, ROW_ID, "fitted")
    return fitted.select(ROW_ID, LABEL, col("fitted")[0].alias(PREDICTION))


def preparation_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction drift by neighborhood when the test deeds are preprocessed with their own statistics.

    Drift is the ridge prediction with test-fitted imputation and encoding minus the one with train-fitted values.
    """
    train = raw_deeds(spark, data_dir)
    test = raw_deeds(spark, data_dir, "test")
    model, test_prep = run_concurrently(
        lambda: PriceModel.fit(train),
        lambda: Preparation.fit_unlabelled(test, DEED_RECIPE),
    )
    # Preprocessing replaces the raw columns, so keep them in a struct to avoid a join for the second prediction.
    base_predictions = model.predict(
        test.withColumn("raw", struct(*test.columns)), "train_price"
    )
    raw = base_predictions.select(
        "raw.*",
        "train_price",
        unmarked_text(col("raw.neighborhood")).alias("place_name"),
    )
    aligned_features = model.preparation.encoder.match_by_name(
        test_prep.transform(raw), test_prep.encoder
    )
    drift = col("own_price") - col("train_price")
    return (
        model.ridge.predict(aligned_features, ROW_ID, "own_price")
        .groupBy(col("place_name").alias("neighborhood"))
        .agg(
            count("*").alias("deeds"),
            avg("train_price").alias("mean_train_price"),
            avg("own_price").alias("mean_own_price"),
            avg(drift).alias("mean_drift"),
            avg(F.abs(drift)).alias("mean_abs_drift"),
            F.max(F.abs(drift)).alias("max_abs_drift"),
        )
    )


def single_feature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline predictions for the test deeds from the feature most strongly correlated with price."""
    baseline = Baseline.fit(read_labelled_deeds(spark, data_dir))
    return read_typed_deeds(spark, data_dir, "test").select(
        ROW_ID,
        lit(baseline.feature).alias("feature"),
        lit(baseline.slope).alias("slope"),
        lit(baseline.intercept).alias("intercept"),
        baseline.price(col(baseline.feature)).alias(PREDICTION),
    )


def lasso_path(
    spark: SparkSession, data_dir: str, alphas: Sequence[int] = LASSO_ALPHAS
) -> DataFrame:
    """Fit the lasso on the standardised features at several penalties to show which coefficients remain nonzero."""
    path = TrainingSet.read(spark, data_dir).design().lasso(alphas)
    return path.weights.select(
        "feature", posexplode("weights").alias("place", "weight")
    ).select(
        array_literal(alphas, "bigint")[col("place")].alias("alpha"),
        "feature",
        "weight",
        array_literal(path.objectives, "double")[col("place")].alias("objective"),
    )


def ridge_wide_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on standardised numeric features and one-hot encoded categoricals, including addresses."""
    deeds = raw_deeds(spark, data_dir)
    cleaned = checkpoint(Cleaner.fit(deeds, DEED_RECIPE).labelled(deeds))
    standardised = (
        Scaler.fit(cleaned, NUMERIC_FEATURES)
        .transform(cleaned)
        .fillna(0.0, list(NUMERIC_FEATURES))
    )
    model, objective = RidgeModel.fit_one_hot(
        standardised, ROW_ID, NUMERIC_FEATURES, CATEGORICALS
    )
    return model.weights().withColumn("objective", lit(objective))
