"""Tests for the corpus pipeline: each stage on synthetic and edge-case rows, plus an end-to-end run."""

import pytest

import corpus_pipeline
from creditmart.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import to_multiset

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def apply(spark, small_dir):
    """Return a helper that runs a stage on (doc_id, text) rows and asserts columns are preserved."""

    def run_stage(name: str, rows: list[tuple]):
        docs_df = documents(spark, [(*row, None) for row in rows], "source string")
        result_df = STAGES[name](spark, docs_df, small_dir)
        assert result_df.columns == docs_df.columns
        return to_multiset(result_df.select("doc_id", "text"))

    return run_stage


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(apply, name):
    assert not apply(name, [])


def test_quality_stage_keeps_only_high_quality_documents(spark, small_dir, apply):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    labelled_rows = (
        docs_df.join(labels_df, "doc_id")
        .selectExpr("doc_id + 100", "text", "quality")
        .collect()
    )
    actual = apply(
        "quality_classifier", [*EDGE_CASE_ROWS, *[row[:2] for row in labelled_rows]]
    )
    assert actual - to_multiset(EDGE_CASE_ROWS) == to_multiset(
        row[:2] for row in labelled_rows if row.quality
    )


def test_near_duplicates_stage_keeps_one_row_per_cluster(apply):
    original = (50, generate_text(50, 100))
    near = (51, generate_text(50, 95))
    exact = (52, generate_text(50, 100).upper())
    rows = [*EDGE_CASE_ROWS, original, near, exact]
    duplicates = [near, exact, (4, "ONE"), (5, " one "), (20, generate_text(20, 30))]
    assert apply("near_duplicates", rows) == to_multiset(rows) - to_multiset(duplicates)


def test_decontamination_stage_drops_only_contaminated_rows(spark, small_dir, apply):
    contaminated_text = f"{generate_text(60, 500)} {read_table(spark, small_dir, 'benchmark').first().text} end"
    rows = [
        *EDGE_CASE_ROWS,
        (60, contaminated_text),
        (21, contaminated_text),
        (None, contaminated_text),
    ]
    assert apply("decontamination", rows) == to_multiset(EDGE_CASE_ROWS)


def test_mixing_stage_samples_each_row_with_words_once_or_twice(apply):
    rows = [*EDGE_CASE_ROWS, *[(i, generate_text(i, 3_000)) for i in range(100, 140)]]
    mixed = apply("source_mixing", rows)
    rows_with_words = to_multiset(row for row in rows if words_of(row[1]))
    assert rows_with_words <= mixed <= rows_with_words + rows_with_words
    input_word_count = sum(len(words_of(text)) for _, text in rows)
    output_word_count = sum(len(words_of(text)) for _, text in mixed.elements())
    assert output_word_count == pytest.approx(1.5 * input_word_count, abs=1_500)


def test_sharding_stage_preserves_all_rows(apply):
    assert apply("sharding", EDGE_CASE_ROWS) == to_multiset(EDGE_CASE_ROWS)


def test_pipeline_removes_low_quality_duplicate_and_contaminated_documents(
    spark, corpus_dir, corpus_rows, duck
):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert len(texts) > len(corpus_rows) / 2
    assert all(row.asDict().items() >= corpus_rows[row.doc_id].items() for row in rows)
    assert len({tuple(words_of(text)) for text in texts.values()}) == len(texts)
    for (doc_id,) in duck.sql("SELECT doc_id FROM labels WHERE quality = 0").fetchall():
        assert doc_id not in texts
    for (benchmark_text,) in duck.sql("SELECT text FROM benchmark").fetchall():
        assert not any(benchmark_text in text for text in texts.values())
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
