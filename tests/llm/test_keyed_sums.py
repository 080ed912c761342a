"""Test the join of packed requests against a dictionary-based reference."""

from collections import Counter

import numpy as np
import pyarrow as pa

from deedworth.llm.arrays import mix64
from deedworth.llm.keyed_sums import REQUEST_SCHEMA, pack_requests, sum_matches
from deedworth.session import temporary_settings


def test_sums_all_matches_including_duplicate_keys(spark):
    keys = mix64(np.arange(50, dtype=np.uint64))
    lookup_indices = np.r_[0:30, 0:5]
    values = np.arange(35.0) + 1
    request_indices = np.r_[np.arange(500) % 50, np.full(3_000, 3)]
    row_ids = np.arange(len(request_indices)) // 7 * 1_001 + 2**33
    expected = Counter()
    for row_id, key_idx in zip(row_ids.tolist(), request_indices):
        expected[row_id] += values[lookup_indices == key_idx].sum()

    lookup_df = spark.createDataFrame(
        pa.table({"key": keys[lookup_indices].view(np.int64), "value": values})
    )
    requests_df = spark.createDataFrame(
        pa.table(pack_requests(row_ids, keys[request_indices], 5)), REQUEST_SCHEMA
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        assert (
            dict(
                sum_matches(requests_df, lookup_df, 5)
                .groupBy("row")
                .sum("value")
                .collect()
            )
            == +expected
        )
