"""A random forest on all prepared features. Rows are passed to MLlib as sparse vectors to support many indicators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_repeat,
    col,
    concat,
    explode,
    lit,
    size,
)

from deedworth.operators.batches import as_array
from deedworth.operators.encode import Encoder
from deedworth.operators.features import indicator_name
from deedworth.operators.forest import FEATURES, Forest, ForestSettings, sparse_vector
from deedworth.operators.lookup import CategoryLookup
from deedworth.operators.metrics import PREDICTION
from deedworth.operators.ordering import add_row_number
from deedworth.operators.tables import blocked_cross_join
from deedworth.operators.trees import explain_with_trees
from deedworth.sources.local import create_local_df
from deedworth.sources.scratch import checkpoint, scratch_table


@dataclass(frozen=True)
class FeatureForest:
    """A fitted forest and its feature encoding.

    ``places`` maps each indicator to a zero-based index. In a feature vector, indicators follow the dense features.
    """

    encoder: Encoder
    places: CategoryLookup
    forest: Forest

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, encoder: Encoder, settings: ForestSettings
    ) -> "FeatureForest":
        """Train a forest on prepared rows to predict ``label`` from all features that ``encoder`` produces."""
        levels_df = encoder.codes.table.where(
            col("column_name").isin(list(encoder.one_hot))
        ).drop("value")
        sizes = {column: encoder.codes.size_bytes[column] for column in encoder.one_hot}
        vocabulary = CategoryLookup(
            add_row_number(levels_df, levels_df.columns, "value"), sizes
        )
        return cls(
            encoder,
            vocabulary,
            Forest.fit(
                _with_feature_vectors(df, key, encoder, vocabulary), key, settings
            ),
        )

    def predict(
        self, df: DataFrame, key: str, output_col: str = PREDICTION
    ) -> DataFrame:
        """Add the forest's prediction for every prepared row."""
        return self.forest.predict(
            _with_feature_vectors(df, key, self.encoder, self.places), output_col
        ).drop(FEATURES)

    def explain(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``(key, feature, feature_value, attribution, base_value, prediction)`` per prepared row and feature.

        Shapley values are computed for the dense features and for the indicators used in a split, whose number is
        bounded by the forest's size. All other indicators get an attribution of 0.
        """
        dense = self.encoder.dense
        indicators_df = self.places.table.withColumn("feature", indicator_name())
        names_df = create_local_df(
            df.sparkSession, enumerate(dense), "slot bigint, feature string"
        )
        trees_df = checkpoint(
            self.forest.trees(
                names_df.union(
                    indicators_df.select(col("value") + len(dense), "feature")
                )
            )
        )
        used_df = (
            trees_df.select(explode("nodes.feature").alias("feature"))
            .dropna()
            .distinct()
        )
        space = self.encoder.space(
            {*dense, *(row.feature for row in used_df.collect())}
        )
        vectors_df = space.index(df).withColumn(FEATURES, space.vector())
        shap_df = explain_with_trees(vectors_df, key, space.names, trees_df)
        if len(space.names) == self.encoder.width:
            return shap_df

        shap_df = scratch_table(shap_df, "attributions")
        active = array_compact(
            array(
                *(
                    indicator_name(lit(column), column)
                    for column in self.encoder.one_hot
                )
            )
        )
        predictions_df = shap_df.where(col("feature") == space.names[0]).select(
            key, "base_value", PREDICTION
        )
        predictions_df = predictions_df.join(df.select(key, active.alias("ones")), key)
        unused_df = blocked_cross_join(
            predictions_df,
            indicators_df.select("feature").join(used_df, "feature", "anti"),
        )
        exprs = {
            "feature_value": array_contains("ones", col("feature")).cast("double"),
            "attribution": lit(0.0),
        }
        return shap_df.unionByName(unused_df.withColumns(exprs).drop("ones"))


def _with_feature_vectors(
    df: DataFrame, key: str, encoder: Encoder, vocabulary: CategoryLookup
) -> DataFrame:
    index_cols = {column: f"_place_{column}" for column in sorted(encoder.one_hot)}
    active = array_compact(
        array(*(col(c) + len(encoder.dense) for c in index_cols.values())).cast(
            "array<int>"
        )
    )
    indices = concat(lit(list(range(len(encoder.dense)))), active)
    values = concat(as_array(encoder.dense), array_repeat(lit(1.0), size(active)))
    indexed_df = vocabulary.attach(df, index_cols, key)
    return indexed_df.withColumn(
        FEATURES, sparse_vector(encoder.width, indices, values)
    ).drop(*index_cols.values())
