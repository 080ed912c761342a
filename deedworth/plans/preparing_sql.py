"""DuckDB SQL reference queries for the preparation jobs."""

from deedworth.plans.inputs_sql import (
    TYPED_DEEDS,
    encoding_choice_ctes,
    filled_deeds_sql,
    spread_ctes,
)


def _dense_features_sql(deeds_cte: str, fit_dataset: str) -> str:
    """Build a query for the numeric and mean-encoded features of cleaned deeds, preserving any remaining nulls."""
    return f"""
    SELECT row_id, feature, value FROM {deeds_cte}_numbers
    UNION ALL
    SELECT row_id, column_name, mean FROM {deeds_cte}_categories JOIN sources_{fit_dataset} USING (column_name)
    LEFT JOIN clean_{fit_dataset}_means USING (column_name, feature, category)"""


def _indicators_sql(deeds_cte: str, fit_dataset: str) -> str:
    """Build a query for the non-zero one-hot indicators of cleaned deeds."""
    return f"""
    SELECT row_id, column_name || '_' || category AS feature, 1::DOUBLE
    FROM {deeds_cte}_categories ANTI JOIN sources_{fit_dataset} USING (column_name)
    SEMI JOIN clean_{fit_dataset}_means USING (column_name, category)"""


def _features_sql(deeds_cte: str, fit_dataset: str) -> str:
    """Build a query for all features of cleaned deeds, using the encodings fitted on ``fit_dataset``."""
    return f"""
    SELECT row_id, feature, coalesce(value, mean, 0) AS feature_value
    FROM ({_dense_features_sql(deeds_cte, fit_dataset)})
    JOIN (SELECT feature, avg(value) AS mean FROM ({_dense_features_sql(f"clean_{fit_dataset}", fit_dataset)}) GROUP BY 1) USING (feature)
    UNION ALL {_indicators_sql(deeds_cte, fit_dataset)}"""


def _feature_kinds_sql(dataset: str) -> str:
    return f"""
    SELECT feature, 'numeric' AS {dataset}_kind FROM clean_{dataset}_numbers
    UNION SELECT column_name, 'mean:' || feature FROM sources_{dataset}
    UNION SELECT feature, 'indicator' FROM ({_indicators_sql(f"clean_{dataset}", dataset)})"""


TRAINING_FEATURES = f"""
WITH RECURSIVE {TYPED_DEEDS}, {encoding_choice_ctes("train")}
SELECT features.*, label FROM ({_features_sql("clean_train", "train")}) features JOIN labelled USING (row_id)
"""

TEST_FEATURES_BY_OWN_STATISTICS = f"""
WITH RECURSIVE {TYPED_DEEDS}, {encoding_choice_ctes("test")}
{_features_sql("clean_test", "test")}
"""

TEST_FEATURES_BY_TRAINING_STATISTICS = f"""
WITH RECURSIVE {TYPED_DEEDS}, {encoding_choice_ctes("train")}, scored AS ({filled_deeds_sql("test", "train")}), {spread_ctes("scored")}
{_features_sql("scored", "train")}
"""

FEATURE_COMPARISON = f"""
WITH RECURSIVE {TYPED_DEEDS}, {encoding_choice_ctes("train")}, {encoding_choice_ctes("test")}
SELECT *, CASE WHEN test_kind IS NULL THEN 'train_only' WHEN train_kind IS NULL THEN 'test_only'
               WHEN train_kind = test_kind THEN 'same' ELSE 'differs' END AS status
FROM ({_feature_kinds_sql("train")}) FULL JOIN ({_feature_kinds_sql("test")}) USING (feature)
"""
