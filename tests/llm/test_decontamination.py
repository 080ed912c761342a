"""Test the containment search against brute-force containment of every benchmark item in every document."""

from deedworth.llm import queries, queries_sql
from deedworth.llm.decontamination import Decontaminator
from deedworth.sources.local import create_local_df
from tests.compare import assert_same_table, rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    shingle_set,
    split_words,
    make_words,
)

ITEM_SCHEMA = "item_id bigint, text string"
BENCHMARK = [
    *((size, make_text(size, size)) for size in (5, 6, 14, 21, 54, 300)),
    *(
        (1, None),
        (2, ""),
        (3, "Two words"),
        (None, make_text(1, 30)),
        (14, make_text(14, 14)),
    ),
]


def make_contaminated_rows() -> list[tuple]:
    """Build rows with items embedded in long texts, uppercased, fragmented, and just above and below the threshold."""
    texts = [
        f"{make_text(1000, 9_000)} {text} {make_text(1001, size)}"
        for size, text in BENCHMARK[:6]
    ]
    fragmented = f" {make_text(1002, 500)} ".join(
        " ".join(make_words(300, 300)[i : i + 50]) for i in range(0, 300, 50)
    )
    return [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                make_text(21, 21).upper(),
                fragmented,
                make_text(54, 44),
                make_text(54, 43),
            ],
            start=100,
        ),
    ]


def find_exact_leaks(docs: list[tuple]) -> list[tuple]:
    leaks = []
    for doc_id, text in docs:
        doc_shingles = shingle_set(text, 5) | shingle_set(text, 2)
        for item_id, item_text in set(BENCHMARK):
            item_shingles = shingle_set(item_text)
            if split_words(item_text) and 100 * len(
                item_shingles & doc_shingles
            ) >= 80 * len(item_shingles):
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        len(item_shingles & doc_shingles),
                        len(item_shingles & doc_shingles) / len(item_shingles),
                    )
                )
    return leaks


def test_finds_all_leaks_regardless_of_block_size(spark):
    expected = find_exact_leaks(make_contaminated_rows())
    assert {doc_id for doc_id, *_ in expected} == {5, 20, *range(100, 109)}
    for decontaminator in (Decontaminator(), Decontaminator(block_bytes=1_000)):
        actual = decontaminator.find_leaks(
            documents(spark, make_contaminated_rows()),
            create_local_df(spark, BENCHMARK, ITEM_SCHEMA),
        )
        assert rows(actual) == rows(create_local_df(spark, expected, actual.schema))


def test_drops_only_contaminated_rows(spark, no_broadcasts):
    clean_df = Decontaminator().drop_leaks(
        documents(spark, EDGE_CASE_ROWS), create_local_df(spark, BENCHMARK, ITEM_SCHEMA)
    )
    assert rows(clean_df) == rows(
        documents(spark, [row for row in EDGE_CASE_ROWS if not find_exact_leaks([row])])
    )


def test_empty_tables(spark):
    assert (
        rows(
            Decontaminator().find_leaks(
                documents(spark, []), create_local_df(spark, BENCHMARK, ITEM_SCHEMA)
            )
        )
        == []
    )
    assert (
        rows(
            Decontaminator().find_leaks(
                documents(spark, EDGE_CASE_ROWS),
                create_local_df(spark, [], ITEM_SCHEMA),
            )
        )
        == []
    )


def test_job_matches_reference_sql(spark, medium_dir):
    actual = queries.benchmark_leaks(spark, medium_dir).toArrow()
    assert actual.num_rows
    assert_same_table(actual, run_sql(medium_dir, queries_sql.BENCHMARK_LEAKS))
