"""Prediction and SHAP attribution for a tree ensemble stored as a table.

The table has one row per tree: ``tree_id`` and ``nodes``, a list of ``(feature, threshold, left_child, right_child,
node_value, cover)`` with the root first. Children are indices into that list, and a leaf has a null feature. A row goes
left if its value is at most the threshold. ``cover`` counts the training rows that reached the node.
"""

import math
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    xxhash64,
)

from deedworth.functions.literals import array_literal
from deedworth.operators.batches import coalesce_batches, to_lists, to_matrix
from deedworth.operators.forest import FEATURES
from deedworth.operators.lookup import broadcast_limit
from deedworth.operators.metrics import PREDICTION
from deedworth.sources.scratch import checkpoint

_NODE_BYTES = 48
# Number of feature values a task processes per chunk.
_CHUNK_VALUES = 1_600_000
# Rows are grouped by their split outcomes within subtrees that have at most this many splits.
_MAX_SUBTREE_SPLITS = 15
# For paths with up to this many features, a leaf's Shapley values are precomputed for every mismatch bitmask.
_MAX_TABULATED_FEATURES = 12
# Gauss-Legendre rules by number of points, enough for the 63 path features that a bitmask can hold.
_QUADRATURES = {
    points: np.polynomial.legendre.leggauss(points) for points in range(1, 33)
}


class Tree(NamedTuple):
    """A tree's nodes as parallel arrays. ``feature`` is an index into the feature array, or -1 for a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    node_value: np.ndarray
    cover: np.ndarray


# Takes a tree, the feature values and the running state (both with one column per input row) and mutates the state.
StateUpdateFn = Callable[[Tree, np.ndarray, np.ndarray], None]
# Per-row values indexed by feature, for all features or a subset.
ValuesByFeature = np.ndarray | dict[int, np.ndarray]


def predict_with_trees(
    df: DataFrame, key: str, names: Sequence[str], trees: DataFrame
) -> DataFrame:
    """Return ``(key, prediction, tree_deviation)``: the mean and population standard deviation of the tree predictions.

    ``df`` holds the feature values, without nulls and in the order of ``names``, in the array column ``features``.
    """
    tree_count, mean, sum_squared_deviations = (col("_state")[i] for i in range(3))
    state_df = _fold_trees(df, key, names, trees, _add_prediction, state_size=3)
    return state_df.select(
        key,
        mean.alias(PREDICTION),
        sqrt(sum_squared_deviations / tree_count).alias("tree_deviation"),
    )


def explain_with_trees(
    df: DataFrame, key: str, names: Sequence[str], trees: DataFrame
) -> DataFrame:
    """Return ``(key, feature, feature_value, attribution, base_value, prediction)`` for every row and feature.

    An attribution is the feature's exact Shapley value, where a split on an excluded feature evaluates to the
    cover-weighted mean of its children (Lundberg, Erion and Lee, 2018). A row's attributions sum to its
    prediction minus the base value.
    """
    state = col("_state")
    tree_count, base_value_sum, prediction_sum = (
        state[len(names) + i] for i in range(3)
    )
    state_df = _fold_trees(
        df, key, names, trees, _add_attributions, state_size=len(names) + 3
    )
    exploded_df = state_df.select(
        key, "_state", posexplode(FEATURES).alias("_place", "feature_value")
    )
    return exploded_df.select(
        key,
        array_literal(names, "string")[col("_place")].alias("feature"),
        "feature_value",
        (state[col("_place")] / tree_count).alias("attribution"),
        (base_value_sum / tree_count).alias("base_value"),
        (prediction_sum / tree_count).alias(PREDICTION),
    )


def _fold_trees(
    df: DataFrame,
    key: str,
    names: Sequence[str],
    trees: DataFrame,
    update: StateUpdateFn,
    state_size: int,
) -> DataFrame:
    """Apply every tree to every row, accumulating the results in a per-row ``_state`` array.

    The trees are broadcast. A forest that exceeds the broadcast limit is hashed into buckets, with one pass per bucket.
    """
    tree_count, node_count = trees.agg(count("*"), F.sum(size("nodes"))).first()
    if not tree_count:
        raise ValueError("The forest has no trees")
    spark = df.sparkSession
    bucket_count = min(
        tree_count, math.ceil(node_count * _NODE_BYTES / max(broadcast_limit(spark), 1))
    )
    state_df = df.select(
        key, FEATURES, array_literal([0.0] * state_size, "double").alias("_state")
    )
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {FEATURES} array<double>, _state array<double>"
    for bucket in range(bucket_count):
        bucket_trees = trees.where(
            pmod(xxhash64("tree_id"), lit(bucket_count)) == bucket
        )
        broadcast_trees = spark.sparkContext.broadcast(
            _collect_trees(bucket_trees, names)
        )
        state_df = state_df.mapInArrow(
            partial(
                _apply_trees,
                broadcast_trees,
                update,
                max(_CHUNK_VALUES // len(names), 256),
            ),
            schema,
        )
        if bucket < bucket_count - 1:
            state_df = checkpoint(state_df)
            broadcast_trees.unpersist()
    return state_df


def _collect_trees(trees: DataFrame, names: Sequence[str]) -> list[list[np.ndarray]]:
    """Collect the fields of each :class:`Tree` as plain arrays, which executors can unpickle without this package."""
    tree_arrays = []
    for nodes in trees.select("tree_id", "nodes").toArrow().sort_by("tree_id")["nodes"]:
        feature = nodes.values.field("feature")
        missing_features = set(feature.drop_null().unique().to_pylist()) - set(names)
        if missing_features:
            raise ValueError(
                f"The trees test features that the rows lack: {', '.join(sorted(missing_features))}"
            )
        columns = [
            pc.index_in(feature, pa.array(names)),
            *(nodes.values.field(name) for name in Tree._fields[1:]),
        ]
        tree_arrays.append([column.fill_null(-1).to_numpy() for column in columns])
    return tree_arrays


def _apply_trees(
    trees: Broadcast,
    update: StateUpdateFn,
    chunk_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in coalesce_batches(batches, chunk_rows):
        values = to_matrix(chunk[FEATURES]).T.copy()
        state = to_matrix(chunk["_state"]).T.copy()
        for fields in trees.value:
            update(Tree(*fields), values, state)
        yield pa.record_batch(
            [chunk.column(0), to_lists(values.T), to_lists(state.T)],
            names=chunk.column_names,
        )


def _predict_tree(tree: Tree, values: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    predictions = np.empty(values.shape[1])
    stack = [(0, np.arange(values.shape[1]))]
    while stack:
        node, row_indices = stack.pop()
        if tree.feature[node] < 0:
            predictions[row_indices] = tree.node_value[node]
        elif row_indices.size:
            goes_left = (
                values[tree.feature[node]].take(row_indices) <= tree.threshold[node]
            )
            stack += [
                (tree.left_child[node], row_indices[goes_left]),
                (tree.right_child[node], row_indices[~goes_left]),
            ]
    return predictions


def _add_prediction(tree: Tree, values: np.ndarray, state: np.ndarray) -> None:
    """Update the tree count, mean prediction and sum of squared deviations using Welford's algorithm."""
    tree_count, mean, sum_squared_deviations = state
    predictions = _predict_tree(tree, values)
    delta = predictions - mean
    tree_count += 1
    mean += delta / tree_count
    sum_squared_deviations += delta * (predictions - mean)


class _PathNode(NamedTuple):
    """A node with the distinct features on its path and the fraction of cover that follows the path for each.

    ``misses`` holds a mismatch bitmask per row: bit ``j`` is set if the row leaves the path at a split on path
    feature ``j``.
    """

    place: int
    value: float
    shares: dict[int, float]
    misses: np.ndarray


def _traverse_paths(
    tree: Tree,
    values: ValuesByFeature,
    start: _PathNode,
    stop_nodes: Container[int] = (),
) -> Iterator[_PathNode]:
    """Traverse depth-first from ``start``, yielding the first leaf or member of ``stop_nodes`` on each path."""
    stack = [start]
    while stack:
        node, _, cover_fractions, mismatch_masks = path_node = stack.pop()
        split_feature = tree.feature[node]
        if split_feature < 0 or node in stop_nodes:
            yield path_node
            continue
        bit = np.int64(1 << [*cover_fractions, split_feature].index(split_feature))
        left_masks = (values[split_feature] > tree.threshold[node]) * bit
        for child, child_masks in (
            (tree.left_child[node], left_masks),
            (tree.right_child[node], left_masks ^ bit),
        ):
            fraction = (
                cover_fractions.get(split_feature, 1.0)
                * tree.cover[child]
                / tree.cover[node]
            )
            stack.append(
                _PathNode(
                    child,
                    tree.node_value[child],
                    {**cover_fractions, split_feature: fraction},
                    mismatch_masks | child_masks,
                )
            )


def _find_small_subtrees(tree: Tree) -> dict[int, list[int]]:
    """Map the root of each small subtree to its split nodes.

    A subtree qualifies if it has at most ``_MAX_SUBTREE_SPLITS`` splits and they fit in one bitmask together with
    the ancestor splits.
    """
    node_depths, subtree_splits = [(0, 0)], {}
    for node, depth in node_depths:
        if tree.feature[node] >= 0:
            node_depths += [
                (tree.left_child[node], depth + 1),
                (tree.right_child[node], depth + 1),
            ]
    for node, depth in reversed(node_depths):
        left = subtree_splits.get(tree.left_child[node])
        right = subtree_splits.get(tree.right_child[node])
        if tree.feature[node] < 0:
            subtree_splits[node] = []
        elif (
            left is not None
            and right is not None
            and len(left) + len(right) < min(_MAX_SUBTREE_SPLITS, 63 - depth)
        ):
            subtree_splits[node] = [node, *left, *right]
    return subtree_splits


def _add_attributions(tree: Tree, values: np.ndarray, state: np.ndarray) -> None:
    """Add a tree's Shapley values to ``state`` and update the trailing tree count, base value sum and prediction sum.

    Shapley values are additive over leaves, so they can be accumulated per subtree.
    """
    tree_count, base_value_sum, prediction_sum = state[-3:]
    tree_count += 1
    base_value_sum += np.average(
        tree.node_value, weights=tree.cover * (tree.feature < 0)
    )
    prediction_sum += _predict_tree(tree, values)
    tree = Tree(*(column.tolist() for column in tree))
    subtree_splits = _find_small_subtrees(tree)
    root = _PathNode(0, tree.node_value[0], {}, np.zeros(values.shape[1], np.int64))
    for subtree in _traverse_paths(tree, values, root, subtree_splits):
        _add_subtree_attributions(
            tree, values, subtree, subtree_splits[subtree.place], state
        )


def _add_subtree_attributions(
    tree: Tree,
    values: np.ndarray,
    subtree: _PathNode,
    splits: Sequence[int],
    state: np.ndarray,
) -> None:
    """Add a subtree's Shapley values to ``state``.

    Rows with the same mismatch bitmask and split outcomes get identical attributions, so only one representative
    row per group is evaluated.
    """
    split_masks = np.zeros(
        values.shape[1], np.min_scalar_type(2**_MAX_SUBTREE_SPLITS - 1)
    )
    for feature, threshold in {
        (tree.feature[node], tree.threshold[node]) for node in splits
    }:
        split_masks += split_masks + (values[feature] > threshold)
    encoded = pa.array(subtree.misses << len(splits) | split_masks).dictionary_encode()
    group_ids = encoded.indices.to_numpy().astype(np.int64)
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))

    group_values = {
        feature: values[feature].take(representatives)
        for feature in {tree.feature[node] for node in splits}
    }
    attributions = {
        feature: np.zeros(len(representatives))
        for feature in (*subtree.shares, *group_values)
    }
    for leaves in _group_by_feature_count(
        _traverse_paths(
            tree,
            group_values,
            subtree._replace(misses=subtree.misses.take(representatives)),
        )
    ):
        _credit_leaves(leaves, attributions)
    for feature, attribution in attributions.items():
        state[feature] += attribution.take(group_ids, mode="wrap")


def _group_by_feature_count(leaves: Iterable[_PathNode]) -> Iterable[list[_PathNode]]:
    """Batch leaves by number of path features. Leaves with no path features contribute nothing and are skipped."""
    leaves_by_count: dict[int, list[_PathNode]] = {}
    for leaf in leaves:
        if leaf.shares:
            leaves_by_count.setdefault(len(leaf.shares), []).append(leaf)
    return leaves_by_count.values()


def _credit_leaves(leaves: Sequence[_PathNode], attributions: ValuesByFeature) -> None:
    """Add each leaf's contribution to ``attributions``.

    The contribution depends only on a row's mismatch bitmask, so it is computed once per bitmask and looked up.
    """
    feature_count = len(leaves[0].shares)
    if feature_count <= _MAX_TABULATED_FEATURES:
        lookups = zip(
            _compute_shapley_tables(leaves, np.arange(1 << feature_count)),
            (leaf.misses for leaf in leaves),
        )
    else:
        unique_masks = (np.unique(leaf.misses, return_inverse=True) for leaf in leaves)
        lookups = (
            (_compute_shapley_tables([leaf], masks)[0], indices)
            for leaf, (masks, indices) in zip(leaves, unique_masks)
        )
    for leaf, (table, indices) in zip(leaves, lookups):
        for feature, contribution in zip(leaf.shares, table):
            attributions[feature] += contribution.take(indices, mode="wrap")


def _compute_shapley_tables(
    leaves: Sequence[_PathNode], mismatch_masks: np.ndarray
) -> np.ndarray:
    """Compute Shapley values indexed by leaf, path feature and mismatch bitmask.

    With ``z`` the cover fractions, and ``a`` 1 where a row follows the path and 0 otherwise, feature ``i`` gets
    ``value * (a[i] - z[i])`` times the integral over ``t`` in [0, 1] of the product of ``z[j] + t * (a[j] - z[j])``
    over the other features. The integrand is a polynomial, which Gauss-Legendre quadrature integrates exactly.
    """
    cover_fractions = np.array([list(leaf.shares.values()) for leaf in leaves])[
        :, :, None
    ]
    feature_count = cover_fractions.shape[1]
    points, weights = _QUADRATURES[(feature_count + 1) // 2]
    t, weights = (points + 1) / 2, weights / 2
    on_path = 1 - ((mismatch_masks >> np.arange(feature_count)[:, None]) & 1)
    off_path_factors = cover_fractions * (1 - t)
    on_path_factors = off_path_factors + t
    log_ratios = np.log(on_path_factors / off_path_factors).transpose(
        0, 2, 1
    ) @ on_path.astype(np.float64)
    products = np.exp(log_ratios + np.log(off_path_factors).sum(axis=1)[:, :, None])
    products *= np.array([leaf.value for leaf in leaves])[:, None, None]
    on_path_terms = (weights * (1 - cover_fractions) / on_path_factors) @ products
    off_path_terms = (weights / (1 - t))[None, :] @ products
    return np.where(on_path, on_path_terms, -off_path_terms)
