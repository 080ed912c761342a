"""DuckDB SQL reference queries for the encoding jobs."""

from deedworth.deeds import CATEGORICALS, NUMERIC_FEATURES
from deedworth.plans.inputs_sql import (
    TYPED_DEEDS,
    encoding_choice_ctes,
    render_for_each,
    spread_ctes,
)

GROUP_MEAN_AREAS = f"""
WITH {TYPED_DEEDS}
SELECT row_id, gross_sqft,
       if(neighborhood IS NULL, NULL, avg(gross_sqft) OVER (PARTITION BY neighborhood)) AS neighborhood_mean,
       if(address IS NULL, NULL, avg(gross_sqft) OVER (PARTITION BY address)) AS address_mean,
       if(residential_units IS NULL, NULL, avg(gross_sqft) OVER (PARTITION BY residential_units)) AS units_mean
FROM typed_train
"""

CATEGORY_MEAN_SPREADS = f"""
WITH {TYPED_DEEDS}, {spread_ctes("typed_train")}
SELECT * EXCLUDE (column_no, feature_no) FROM typed_train_spreads
"""

ENCODING_CHOICES = f"""
WITH RECURSIVE {TYPED_DEEDS}, {encoding_choice_ctes("train")},
first_passes AS (
    SELECT column_name, arg_min(feature, feature_no) AS feature FROM clean_train_spreads WHERE passes GROUP BY 1
)
SELECT column_name, if(sources_train.feature IS NULL, 'one_hot', 'mean') AS encoding,
       sources_train.feature AS source_feature, first_passes.feature AS source_without_skip, levels
FROM (SELECT column_name, count(DISTINCT category) AS levels FROM clean_train_categories GROUP BY 1)
LEFT JOIN sources_train USING (column_name) LEFT JOIN first_passes USING (column_name)
"""

_AREA_ENCODING_TEMPLATE = "(SELECT avg(gross_sqft) FROM typed_train WHERE typed_train.{name} = typed.{name}) AS {name}"

AREA_ENCODED_DEEDS = f"WITH {TYPED_DEEDS} SELECT dataset, row_id, {render_for_each(CATEGORICALS, _AREA_ENCODING_TEMPLATE, ', ')} FROM typed"

SPARSE_INDICATORS = f"""
WITH {TYPED_DEEDS},
cells (dataset, row_id, column_no, column_name, category) AS (
    {render_for_each(CATEGORICALS, "SELECT dataset, row_id, {place}, '{name}', {name} FROM typed WHERE {name} IS NOT NULL")}
),
vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY column_no, category) - 1 AS slot
    FROM (SELECT DISTINCT column_no, category FROM cells WHERE dataset = 'train')
)
SELECT dataset, row_id, column_name, slot, column_name || '_' || category AS feature
FROM cells JOIN vocabulary USING (column_no, category)
"""

_STANDARDISE_TEMPLATE = """
({name} - (SELECT avg({name}) FROM typed_train))
    / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM typed_train) AS {name}"""

STANDARDISED_FEATURES = f"""
WITH {TYPED_DEEDS} SELECT dataset, row_id, {render_for_each(NUMERIC_FEATURES, _STANDARDISE_TEMPLATE, ", ")} FROM typed
"""
