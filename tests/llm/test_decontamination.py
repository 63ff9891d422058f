"""Tests for benchmark decontamination against a brute-force shingle containment reference."""

import random
import re

from creditmart.llm import decontamination, queries, queries_sql
from creditmart.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*[words[offset:] for offset in range(width)]))


def brute_force_contamination(rows, items) -> list[tuple]:
    matches = []
    for doc_id, text in set(rows):
        doc_shingles = {width: shingles(text, width) for width in range(1, 6)}
        for item_id, item_text in set(items):
            if width := min(len(re.findall(r"[^\W_]+", item_text or "")), 5):
                item_shingles = shingles(item_text, width)
                overlap = len(item_shingles & doc_shingles[width])
                if 5 * overlap >= 4 * len(item_shingles):
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            len(item_shingles),
                            overlap,
                            overlap / len(item_shingles),
                        )
                    )
    return matches


def test_finds_exactly_the_pairs_at_or_above_threshold(spark):
    rng = random.Random(4)
    items = [
        (i, generate_text(300 + i, n))
        for i, n in enumerate([5, 6, 9, 14, 20, 24, 37, 70, 300])
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (30, f"{VERY_LONG_TEXT} {items[3][1].upper().replace(' ', ',\n')}"),
    ]
    for doc_id in range(100, 400):
        words = rng.choice(items)[1].split()
        excerpt = words[: round(len(words) * rng.uniform(0.7, 1.0))]
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_text(doc_id + 900, rng.choice([0, 3, 200])), *excerpt]
                ),
            )
        )
    items += [
        items[3],
        (20, None),
        (21, "?!"),
        (22, "34, 46"),
        (None, generate_text(23, 12)),
    ]
    items += [(23, generate_text(20, 30)), (23, generate_text(22, 20))]

    result_df = decontamination.find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
    expected = brute_force_contamination(rows, items)
    assert to_multiset(result_df) == to_multiset(expected)
    assert (30, 3, 10, 10, 1.0) in expected and 0.8 in {row[-1] for row in expected}


def test_benchmark_leaks_query_matches_sql(spark, corpus_dir, duck):
    leaks_df = queries.benchmark_leaks(spark, corpus_dir)
    assert_matches_sql(leaks_df, queries_sql.BENCHMARK_LEAKS, duck)


def test_empty_benchmark_drops_no_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert to_multiset(
        decontamination.drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == to_multiset(docs_df)
