"""Random forest regression using MLlib."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from deedworth.operators.clean import LABEL
from deedworth.operators.metrics import PREDICTION
from deedworth.sources.files import read_json, write_json
from deedworth.sources.scratch import new_scratch_path

FEATURES = "features"

# Each partition shuffles one histogram per node, so limit the partition count for small tables.
_FEW_PARTITIONS, _FEW_ROWS = 8, 1_000
# Partition size limits: MLlib caches the training rows, and each task rescans its partition on every pass.
_PARTITION_ROWS, _PARTITION_BYTES = 250_000, 2**28
# A cached row stores a sample count per tree and a bin index per feature, including zero-valued features.
_ROW_BYTES, _NUMBER_BYTES = 80, 4
# Each histogram bin stores four sums.
_BIN_BYTES = 32
# Target number of passes to compute the deepest level's histograms, and the memory bounds per pass.
_LEVEL_PASSES = 6
_MIN_PASS_MB = 16
_MAX_PASS_MB = 1024
# Matches a single-leaf tree predicting 0 in MLlib's debug string. An empty bootstrap sample always produces one.
_ZERO_LEAF = re.compile(r"\):\s+Predict: 0\.0\n")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each tree is trained on a bootstrap sample, splits on squared error and considers all features.

    Trees are built level by level from histograms with ``max_bins`` bins. Depth is limited because each level doubles
    the number of histograms to shuffle and leaves to explain; MLlib supports a maximum depth of 30.
    """

    trees: int = 110
    max_depth: int = 8
    max_bins: int = 32
    seed: int = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column from ascending indices and their values.

    Uses a JSON round trip, which is the only way to construct this type in Spark SQL.
    """
    fields = (
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]


@dataclass(frozen=True)
class Forest:
    """A random forest fitted on the ``features`` vector column, with ``size`` trees across one or more MLlib models."""

    models: Sequence[RandomForestRegressionModel]
    size: int

    @classmethod
    def fit(cls, df: DataFrame, key: str, settings: ForestSettings) -> "Forest":
        """Train a random forest to predict ``label``, replacing any tree whose bootstrap sample is empty.

        MLlib draws bootstrap samples by row position within a partition. Rows are partitioned and sorted by key, so
        their layout depends only on the data. A given seed therefore produces the same forest on any cluster, even
        after executor loss.
        """
        row_count = df.count()
        if not row_count:
            raise ValueError("There are no rows to fit a model on")
        num_features = df.select(FEATURES).first()[0].size
        row_bytes = _ROW_BYTES + _NUMBER_BYTES * (settings.trees + num_features)
        min_partitions = max(
            row_count / _PARTITION_ROWS, row_count * row_bytes / _PARTITION_BYTES
        )
        num_partitions = math.ceil(
            max(min(row_count / _FEW_ROWS, _FEW_PARTITIONS), min_partitions)
        )
        train_df = (
            df.select(key, LABEL, FEATURES)
            .repartition(num_partitions, key)
            .sortWithinPartitions(key)
        )
        models, remaining_trees = [], settings.trees
        while remaining_trees:
            regressor = RandomForestRegressor(
                featuresCol=FEATURES,
                labelCol=LABEL,
                predictionCol=f"_forest_{len(models)}",
                numTrees=remaining_trees,
                maxDepth=settings.max_depth,
                maxBins=settings.max_bins,
                seed=settings.seed + len(models) * num_partitions,
                featureSubsetStrategy="all",
                maxMemoryInMB=_histogram_memory_mb(settings, num_features),
                # Caching node IDs would store one ID per row and tree for each of two levels, tripling the cache size.
                cacheNodeIds=False,
            )
            models.append(model := regressor.fit(train_df))
            zero_leaf = _ZERO_LEAF.search(model.toDebugString)
            remaining_trees = (
                _load_tree_nodes(df.sparkSession, model).where("cover = 0").count()
                if zero_leaf
                else 0
            )
        return cls(models, settings.trees)

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a column with the mean prediction across trees. Replaced trees contribute 0 to their model's sum."""
        scored = reduce(lambda acc, model: model.transform(acc), self.models, df)
        weights = {
            model.getPredictionCol(): model.getNumTrees / self.size
            for model in self.models
        }
        return scored.withColumn(
            output_col, sum(F.col(col) * weight for col, weight in weights.items())
        ).drop(*weights)

    def trees(self, names: DataFrame) -> DataFrame:
        """Return one row per tree, using the schema described in :mod:`deedworth.operators.trees`.

        ``names`` maps each vector index (``slot``) to its ``feature`` name.
        """
        node_dfs = (
            _load_tree_nodes(names.sparkSession, model).withColumn(
                "tree_id", F.col("tree_id") + index * self.size
            )
            for index, model in enumerate(self.models)
        )
        nodes = (
            reduce(DataFrame.union, node_dfs)
            .where("cover > 0")
            .join(names, "slot", "left")
        )
        is_split = F.col("leftChild") >= 0
        node = struct(
            "feature",
            when(is_split, get("split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            when(is_split, F.col("leftChild")).alias("left_child"),
            when(is_split, F.col("rightChild")).alias("right_child"),
            F.col("prediction").alias("node_value"),
            "cover",
        )
        sorted_nodes = sort_array(collect_list(struct("id", node.alias("node"))))
        return nodes.groupBy("tree_id").agg(sorted_nodes["node"].alias("nodes"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to an unused directory."""
        for index, model in enumerate(self.models):
            model.write().save(f"{path}/{index}")
        write_json(
            spark,
            f"{path}/forest.json",
            {"models": len(self.models), "size": self.size},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved forest."""
        metadata = read_json(spark, f"{path}/forest.json")
        models = [
            RandomForestRegressionModel.load(f"{path}/{index}")
            for index in range(metadata["models"])
        ]
        return cls(models, metadata["size"])


def _histogram_memory_mb(settings: ForestSettings, num_features: int) -> int:
    """Return the histogram memory budget per training pass, in MB. It affects when a node is split, never how.

    Each row updates non-contiguous bins for every tree in the pass. The histograms for an entire deep level exceed
    the CPU cache, so several passes over subsets of the trees are faster than a single pass over all of them.
    """
    level_bytes = (
        settings.trees
        * 2 ** (settings.max_depth - 1)
        * num_features
        * settings.max_bins
        * _BIN_BYTES
    )
    return min(
        max(math.ceil(level_bytes / _LEVEL_PASSES / 2**20), _MIN_PASS_MB), _MAX_PASS_MB
    )


def _load_tree_nodes(
    spark: SparkSession, model: RandomForestRegressionModel
) -> DataFrame:
    """Save the model to a scratch path and read its tree nodes back as a DataFrame.

    MLlib numbers each tree's nodes from 0, uses -1 for a leaf's feature index and child IDs, and stores a node's
    weight as the first element of ``impurityStats``.
    """
    path = new_scratch_path(spark, "forest")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").cast("bigint").alias("tree_id"), "nodeData.*"
    )
    return nodes.withColumns(
        {
            "slot": F.col("split.featureIndex"),
            "cover": get("impurityStats", 0).cast("bigint"),
        }
    )
