"""Tests for exact deduplication."""

from hashlib import sha256

from pyspark.sql import functions as F

from kerbside.llm import jobs
from kerbside.llm.copies import find_exact_duplicates
from kerbside.sqltext import load_sql
from tests.llm.corpus import documents
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows

TEXTS = {
    7: "a b",
    3: "ab",
    9: "a\tb",
    5000: "a b",
    1: None,
    2: "",
    4: " \n",
    6: "AB",
    8: "ba",
}
EXPECTED_DEDUP_ROWS = [
    (1, 4, 3, False),
    (2, 4, 3, False),
    (3, 7, 3, False),
    (4, 4, 3, True),
    (6, 6, 1, True),
    (7, 7, 3, True),
    (8, 8, 1, True),
    (9, 7, 3, False),
    (5000, 5000, 1, True),
]


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    rows = collect_sorted_rows(find_exact_duplicates(documents(spark, TEXTS)))
    assert [row[:4] for row in rows] == EXPECTED_DEDUP_ROWS
    assert (rows[0][4], rows[2][4]) == (
        sha256(b"").hexdigest(),
        sha256(b"ab").hexdigest(),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    assert (
        collect_sorted_rows(
            find_exact_duplicates(documents(spark, TEXTS), digest=F.length).drop(
                "digest"
            )
        )
        == EXPECTED_DEDUP_ROWS
    )


def test_deduplicates_hot_key_across_salts(spark, many_tasks):
    text_expr = "if(id % 3 > 0, string(id), if(id = 21000, 'h ot', 'hot')) AS text"
    docs = spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    hot_key_counts = (
        find_exact_duplicates(docs)
        .filter("doc_id % 3 = 0")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert collect_sorted_rows(hot_key_counts) == [
        (21_000, 10_000, False, 9_999),
        (21_000, 10_000, True, 1),
    ]


def test_job_matches_sql_with_single_scan_and_no_python_udfs(spark, medium_dir):
    result = jobs.exact_duplicates(spark, medium_dir)
    assert_matches_sql(result, load_sql("kerbside.llm", "exact_duplicates"), medium_dir)
    plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Arrow" not in plan
