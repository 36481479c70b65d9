import hashlib
import re
from collections import Counter, defaultdict

import pytest

from starloom.llm import queries, queries_sql
from starloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import make_edge_case_rows, make_documents_df, nulls_last
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    get_physical_plan,
    collect_rows,
)

SKEWED_ROWS = [
    *make_edge_case_rows(),
    *[(100 + i, "the same\ttext" if i % 2 else "the  same text") for i in range(90)],
    (100, "the  same text"),
    (None, "the same text"),
    *[(300 + i, f"text {i // 2}") for i in range(100)],
    (500, " the same text"),
    (501, "The same text"),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=nulls_last)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("counters", [1, 4, None])
def test_duplicate_groups_are_exact_for_any_heavy_hitter_limit(spark, counters):
    result_df = find_exact_duplicates(
        make_documents_df(spark, SKEWED_ROWS), counters=counters
    )
    assert_rows(result_df, brute_force_dedup(SKEWED_ROWS))


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(spark, SKEWED_ROWS)
    deduped_df = drop_exact_duplicates(docs_df, counters=4)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force_dedup(SKEWED_ROWS) if row[3]],
    )
    assert set(collect_rows(deduped_df.select("doc_id", "text"))) <= set(SKEWED_ROWS)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduped_df))


def test_misra_gries_finds_heavy_hitters_within_error_bound(spark):
    values = [i % 3 if i % 2 else i for i in range(3000)]
    df = make_df(spark, "value long", zip(values)).repartition(5)
    summary = dict(collect_rows(misra_gries(df, "value", 7)))
    counts = Counter(values)
    assert {0, 1, 2} <= set(summary) and len(summary) <= 7
    assert all(
        0 <= counts[value] - estimate <= 3000 / 8 for value, estimate in summary.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_exact_duplicates_query_matches_sql(spark, data_folder):
    data_dir = str(data_folder / "sf0.001")
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.EXACT_DUPLICATES)
