"""DuckDB SQL reference query for joining test deeds with their recorded closing prices."""

from deedworth.plans.inputs_sql import CURRENT_NOTICES, TYPED_DEEDS

DEEDS_JOINED_WITH_NOTICES = f"""
WITH {TYPED_DEEDS}, {CURRENT_NOTICES}
SELECT row_id,
       CASE WHEN notice_id IS NULL THEN 'deed_only' WHEN typed_test.row_id IS NULL THEN 'notice_only'
            ELSE 'both' END AS side,
       neighborhood, gross_sqft, notice_id, sale_price
FROM typed_test FULL JOIN current_notices USING (row_id)
"""
