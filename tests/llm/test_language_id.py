"""Tests for language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from creditmart.llm import language_id, queries
from creditmart.llm.batches import lengths_to_offsets
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset

# Synthetic test sentences.
SENTENCES = {
    "en": "the weather was nice and they walked through the whole town with their children ",
    "de": "das wetter war schön und sie gingen mit ihren kindern durch die ganze stadt ",
    "ru": "погода была хорошая и они гуляли с детьми по всему городу ",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, text * (30 if lang == "en" else 20), lang)
        for lang, text in SENTENCES.items()
    ]
    rows += [(None, None, "fr"), (2, "123", "es"), (3, "sans langue", None)]
    return language_id.fit_language_profiles(documents(spark, rows, "lang string"))


def collect_language_labels(spark, profiles, texts):
    docs_df = documents(spark, enumerate(texts))
    return sorted(language_id.detect_languages(docs_df, profiles).collect())


def test_viterbi_path_score_matches_brute_force_optimum():
    rng = np.random.default_rng(7)
    scores = rng.normal(0, 2, (20, 3))
    offsets = lengths_to_offsets([6, 0, 1, 7, 3, 7])
    scores[::4, 0] = -np.inf
    codes = rng.integers(20, size=offsets[-1])
    labels = language_id.viterbi_decode(scores, codes, offsets, 1.5)
    for start, stop in pairwise(offsets):
        path_scores = {
            path: scores[codes[start:stop], path].sum()
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert path_scores[tuple(labels[start:stop])] == pytest.approx(
            max(path_scores.values())
        )


def test_fits_only_languages_with_alphabetic_training_text(profiles):
    assert profiles.languages == ("en", "de", "ru")


def test_creates_spans_for_sentences_but_not_same_script_loan_words(spark, profiles):
    en, de, ru = SENTENCES.values()
    texts = [f" {de}{ru}{en * 3}", f"{en}und {en}", f"{en}и {en}"]
    mixed, loan_word, other_script = collect_language_labels(spark, profiles, texts)
    de_end = 1 + len(de)
    ru_end = 1 + len(de) + len(ru)
    assert list(map(tuple, mixed.spans)) == [
        ("de", 0, de_end),
        ("ru", de_end, ru_end),
        ("en", ru_end, len(texts[0])),
    ]
    letter_counts = [sum(map(str.isalpha, text)) for text in (en * 3, texts[0])]
    assert (mixed.lang_pred, mixed.score) == ("en", letter_counts[0] / letter_counts[1])
    assert [span.lang for span in loan_word.spans] == ["en"]
    assert [span.lang for span in other_script.spans] == ["en", "ru", "en"]


def test_non_alphabetic_and_unknown_script_texts_score_zero(spark, profiles):
    predictions = collect_language_labels(
        spark, profiles, [None, "", "12 + 3 🙂", "東京"]
    )
    assert [row[1:3] for row in predictions] == [("und", 0.0)] * 3 + [("en", 0.0)]
    assert [len(row.spans) for row in predictions] == [0, 0, 0, 1]


def test_spans_cover_full_text_of_edge_case_rows(spark, profiles):
    predictions = language_id.detect_languages(
        documents(spark, EDGE_CASE_ROWS), profiles
    ).collect()
    coverage = to_multiset(
        (row.doc_id, sum(stop - start for _, start, stop in row.spans))
        for row in predictions
    )
    assert coverage == to_multiset(
        (doc_id, len(text) if any(map(str.isalpha, text or "")) else 0)
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_profiles_label_text_as_undetermined(spark):
    empty_profiles = language_id.fit_language_profiles(
        documents(spark, [], "lang string")
    )
    assert collect_language_labels(spark, empty_profiles, ["some words"]) == [
        (0, "und", 0.0, [])
    ]
    assert collect_language_labels(spark, empty_profiles, []) == []


def test_rejects_too_many_languages(spark):
    docs_df = documents(spark, [(1, "word", "en"), (2, "wort", "de")], "lang string")
    with pytest.raises(ValueError, match="max_languages"):
        language_id.fit_language_profiles(docs_df, max_languages=1)


def test_held_out_accuracy_meets_threshold(spark, corpus_dir, corpus_rows):
    predictions = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(corpus_rows)
    pairs = [
        (corpus_rows[row.doc_id]["lang"], row.lang_pred)
        for row in predictions
        if row.held_out
    ]
    assert np.mean([label == predicted for label, predicted in pairs if label]) >= 0.95
