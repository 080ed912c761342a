"""Brute-force reference implementations that run on in-memory tables in pandas and NumPy."""

import math
import re
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from deedworth.deeds import (
    CATEGORICALS,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_STRING_COLUMNS,
    NUMERIC_FEATURES,
)

_NUMBER_PATTERN = re.compile(
    r"[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*"
)


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_deeds(data_dir: str, dataset: str = "train") -> pd.DataFrame:
    return read(data_dir, f"deeds_{dataset}").set_index("row_id").sort_index()


def read_trees(data_dir: str) -> list[list[dict]]:
    return pq.read_table(f"{data_dir}/stored_trees.parquet")["nodes"].to_pylist()


def number(text: str | None) -> float:
    value = (
        float(text)
        if isinstance(text, str) and _NUMBER_PATTERN.fullmatch(text)
        else math.nan
    )
    return value if math.isfinite(value) else math.nan


def typed(raw: pd.DataFrame) -> pd.DataFrame:
    deeds = raw.mask(raw.isin([" -  ", "0", 0]))
    return deeds.assign(
        **{
            name: deeds[name].map(number)
            for name in NUMERIC_STRING_COLUMNS
            if name in deeds
        }
    )


def closing_prices(data_dir: str) -> pd.Series:
    """Return the price from each test deed's latest notice, excluding missing, invalid and zero prices."""
    notices = pd.read_parquet(
        f"{data_dir}/closing_prices.parquet", dtype_backend="numpy_nullable"
    ).dropna(subset="row_id")
    latest = notices.sort_values(["recorded_at", "notice_id"]).drop_duplicates(
        "row_id", keep="last"
    )
    prices = pd.Series(
        [number(text) for text in latest.sale_price], latest.row_id.astype("int64")
    )
    return prices[
        (prices.fillna(0) != 0) & prices.index.isin(read_deeds(data_dir, "test").index)
    ].sort_index()


class PreparedData:
    """A table's cleaned rows, feature matrix and labels, plus the fitted preprocessing to apply to other tables."""

    def __init__(self, raw: pd.DataFrame):
        deeds = typed(raw)
        self.modes = {name: deeds[name].mode().min() for name in MODE_IMPUTED_COLUMNS}
        units = deeds.residential_units.fillna(self.modes["residential_units"])
        self.areas = deeds.gross_sqft.groupby(units).mean()
        self.fallback = deeds.gross_sqft.fillna(units.map(self.areas)).mode().min()
        self.cleaned = self._fill(deeds)
        if "sale_price" in deeds:
            self.cleaned = self.cleaned[deeds.sale_price.fillna(0) != 0]
            self.label = self.cleaned.sale_price
        self.codes = self._choose_codes()
        self.levels = {
            name: self.cleaned[name].dropna().unique()
            for name in CATEGORICALS
            if name not in self.codes
        }
        self.means = self._encode(self.cleaned).mean().fillna(0)
        self.features = self._encode(self.cleaned).fillna(self.means)

    def apply(self, raw: pd.DataFrame) -> pd.DataFrame:
        return self._encode(self._fill(typed(raw))).fillna(self.means)

    def _fill(self, deeds: pd.DataFrame) -> pd.DataFrame:
        deeds = deeds.fillna(self.modes)
        return deeds.assign(
            gross_sqft=deeds.gross_sqft.fillna(
                deeds.residential_units.map(self.areas)
            ).fillna(self.fallback)
        )

    def _choose_codes(self) -> dict[str, pd.Series]:
        mean_encodings = {}
        for feature in NUMERIC_FEATURES:
            candidates = iter(
                [name for name in CATEGORICALS if name not in mean_encodings]
            )
            for name in candidates:
                means = self.cleaned[feature].groupby(self.cleaned[name]).mean()
                if means.std() > self.cleaned[feature].std() * (1 + 1e-9):
                    mean_encodings[name] = means
                    next(candidates, None)
        return mean_encodings

    def _encode(self, cleaned: pd.DataFrame) -> pd.DataFrame:
        columns = {name: cleaned[name] for name in NUMERIC_FEATURES}
        columns |= {
            name: cleaned[name].map(means) for name, means in self.codes.items()
        }
        columns |= {
            f"{name}_{level}": cleaned[name] == level
            for name, levels in self.levels.items()
            for level in levels
        }
        return pd.DataFrame(columns).astype(float).sort_index(axis=1)


def ridge(features: pd.DataFrame, label: pd.Series, alpha: float = 0.5) -> pd.Series:
    """Fit ridge weights and intercept by least squares on the design matrix augmented with penalty rows."""
    design = np.vstack(
        [features - features.mean(), math.sqrt(alpha) * np.eye(features.shape[1])]
    )
    target = np.r_[label - label.mean(), np.zeros(features.shape[1])]
    norms = np.linalg.norm(design, axis=0).clip(min=1e-6)
    weights = pd.Series(
        np.linalg.lstsq(design / norms, target, rcond=1e-10)[0] / norms,
        features.columns,
    )
    return pd.concat(
        [weights, pd.Series({"(intercept)": label.mean() - features.mean() @ weights})]
    )


def lasso(standardised: pd.DataFrame, label: pd.Series, alpha: float) -> pd.Series:
    """Fit lasso weights and intercept by cyclic coordinate descent."""
    matrix = standardised.to_numpy()
    gram = matrix.T @ matrix / len(label)
    target = matrix.T @ (label - label.mean()).to_numpy() / len(label)
    weights = np.zeros(len(target))
    prev_weights = np.ones(len(target))
    while np.abs(weights - prev_weights).max() > 1e-4:
        prev_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal() > 1e-12):
            unpenalised_weight = target[j] - gram[j] @ weights + weights[j]
            weights[j] = math.copysign(
                max(abs(unpenalised_weight) - alpha, 0), unpenalised_weight
            )
    return pd.Series([*weights, label.mean()], [*standardised.columns, "(intercept)"])


def predict(weights: pd.Series, features: pd.DataFrame) -> pd.Series:
    coefficients = weights.drop("(intercept)")
    return features[coefficients.index] @ coefficients + weights["(intercept)"]


def scores(predicted: pd.Series, label: pd.Series) -> pd.Series:
    predicted = predicted[label.index]
    error = predicted - label
    mse = (error**2).mean()
    fit_metrics = {
        "r2": 1 - mse / label.var(ddof=0),
        "correlation": predicted.corr(label),
    }
    return pd.Series(
        {"mae": error.abs().mean(), "mse": mse, "rmse": math.sqrt(mse), **fit_metrics}
    )


def rank_correlation(first: pd.Series, second: pd.Series) -> float:
    return first[second.index].rank().corr(second.rank())


def standardise(features: pd.DataFrame, by: pd.DataFrame | None = None) -> pd.DataFrame:
    by = features if by is None else by
    return (features - by.mean()) / by.std(ddof=0).where(by.nunique() > 1, 1.0)


def components(
    centred: pd.DataFrame, count: int = 10
) -> tuple[pd.DataFrame, pd.Series]:
    """Compute PCA by SVD, returning the loadings (features by components) and the explained variance ratios."""
    _, singular_values, singular_vectors = np.linalg.svd(centred, full_matrices=False)
    loadings = {
        i: row * np.sign(row[np.abs(row).argmax()])
        for i, row in enumerate(singular_vectors[:count], start=1)
    }
    return pd.DataFrame(loadings, centred.columns), pd.Series(
        singular_values[:count] ** 2 / (singular_values**2).sum(), loadings
    )


def conditional_expectation(
    nodes: Sequence[Mapping], known: Mapping[str, np.ndarray], node_idx: int = 0
) -> np.ndarray | float:
    """Return a tree's expected prediction for each row, conditioned on the known feature columns."""
    node = nodes[node_idx]
    if node.get("feature") is None:
        return node["node_value"]
    children = node["left_child"], node["right_child"]
    left, right = (conditional_expectation(nodes, known, child) for child in children)
    if node["feature"] in known:
        return np.where(known[node["feature"]] <= node["threshold"], left, right)
    return (
        left * nodes[children[0]]["cover"] + right * nodes[children[1]]["cover"]
    ) / node["cover"]


def shapley_values(
    trees: Sequence[Sequence[Mapping]], df: pd.DataFrame
) -> tuple[pd.DataFrame, float]:
    """Compute exact Shapley values and the base value by enumerating all feature subsets."""
    features = list(df.columns)
    subsets = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    payoffs = {}
    for subset in subsets:
        known = {feature: df[feature].to_numpy() for feature in subset}
        payoffs[subset] = sum(
            (conditional_expectation(nodes, known) for nodes in trees),
            np.zeros(len(df)),
        ) / len(trees)
    values = {
        feature: sum(
            (payoffs[subset | {feature}] - payoffs[subset])
            / (len(features) * math.comb(len(features) - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in features
    }
    return pd.DataFrame(values, df.index), payoffs[frozenset()][0]
