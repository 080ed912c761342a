"""DuckDB SQL reference query for the expected contents of the valuers' submission files."""

VALUER_SUBMISSIONS = """
WITH latest AS (
    SELECT * FROM valuations WHERE row_id IS NOT NULL AND isfinite(estimate)
    QUALIFY row_number() OVER (PARTITION BY valuer, row_id ORDER BY issued_at DESC, valuation_id DESC) = 1
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY valuer ORDER BY row_id) - 1 AS file_row FROM latest)
SELECT valuer, unnest(['plain', 'indexed']) AS layout, file_row, estimate FROM numbered
"""
