"""Language identification for mixed-language texts.

A word's script determines its candidate languages, which are scored using character n-grams of
length 1 to 4. Viterbi decoding then finds the best label sequence for the whole text. Each language
switch is penalized, so a foreign sentence starts a new span but one foreign-looking word does not.

Training pre-aggregates hashed counts in each task. The model has a fixed size per language, so it
can be broadcast, and inference is a single scan with no shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditmart.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Words,
    lengths_to_offsets,
    chunks,
    segment_ids,
    run_starts,
    segment_sums,
)
from creditmart.llm.frames import select_id_and_text
from creditmart.llm.spelling import NGRAM_BUCKETS, NGRAM_WIDTHS, N_SCRIPTS, Spelling
from creditmart.scratch import checkpoint

UNDETERMINED = "und"

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the mean n-gram distribution across languages. Avoids zero probabilities.
_SMOOTHING = 0.01
# Viterbi decoding stores one byte per word and language, so more languages require smaller chunks.
_TEXT_BYTES_TIMES_LANGUAGES = 256 * 2**20

_SPAN_TYPE = pa.struct(
    [("lang", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]
)
_SPAN_LIST_TYPE = pa.list_(_SPAN_TYPE)
_PREDICTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "spans": _SPAN_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained language profiles. Languages are ordered by descending frequency to break ties."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray  # Log-probabilities, indexed by [language, hash bucket]
    candidates: np.ndarray  # Boolean mask, indexed by [script, language]


def fit_language_profiles(
    documents: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Fit language profiles on the ``text`` and ``lang`` of all rows, including duplicates.

    Rows with no language or no letters are ignored. The model is collected and broadcast at 1 MB
    per language, so more than ``max_languages`` languages raises ``ValueError``.
    """

    def count_features(batches: Batches) -> Batches:
        counts_by_lang = defaultdict(lambda: np.zeros(NGRAM_BUCKETS + N_SCRIPTS))
        for chunk in chunks(batches):
            for lang in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                counts_by_lang[lang.as_py()] += _feature_counts(Words.split(texts))
        for lang, counts in counts_by_lang.items():
            features = np.flatnonzero(counts)
            langs = pa.repeat(lang, len(features))
            yield pa.record_batch(
                {"lang": langs, "feature": features, "n": counts[features]}
            )

    examples = documents.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = examples.mapInArrow(
        count_features, "lang string, feature bigint, n double"
    )
    totals = checkpoint(
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    )
    by_frequency = (
        totals.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang")
    )
    languages = tuple(row.lang for row in by_frequency.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than max_languages = {max_languages} values")

    table = totals.toArrow()
    counts = np.zeros((len(languages), NGRAM_BUCKETS + N_SCRIPTS), np.float32)
    lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), table["feature"].to_numpy()] = table["n"].to_numpy()
    ngram_probs, script_probs = (
        x / x.sum(1, keepdims=True) for x in np.hsplit(counts, [NGRAM_BUCKETS])
    )
    background = (ngram_probs.sum(axis=0) + 1 / NGRAM_BUCKETS) / (len(languages) + 1)
    ngram_scores = np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background)
    return LanguageProfiles(
        languages, ngram_scores, (script_probs >= _MIN_SCRIPT_SHARE).T
    )


def detect_languages(
    documents: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 20.0
) -> DataFrame:
    """Segment each full text into single-language ``spans`` and predict its dominant language.

    Returns one row per input row with ``doc_id``, ``lang_pred`` (the language with the most
    letters), ``score`` (its fraction of the letters) and ``spans`` (``lang``, ``start`` and
    ``stop``). Spans cover the text and use zero-based code point offsets. ``switch_penalty`` is in
    natural-log units.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if
    ``profiles`` is empty. Words in an unknown script take the language of neighbouring words. A
    text of only such words gets the most frequent language and score 0. Ids may be null or
    duplicated.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)
    chunk_bytes = min(
        2 * CHUNK_BYTES, _TEXT_BYTES_TIMES_LANGUAGES // max(len(profiles.languages), 1)
    )

    def label_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches, chunk_bytes):
            yield _label_chunk(chunk, broadcast_profiles.value, switch_penalty)

    return select_id_and_text(documents).mapInArrow(
        label_partition, from_arrow_schema(_PREDICTION_SCHEMA)
    )


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the word labels that maximize each text's total score minus ``penalty`` per switch.

    ``scores`` has one row per distinct word, indexed by ``word_ids``. Decoding is vectorized across
    texts, one word per step. Texts are sorted longest first so the active ones form a prefix.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    ).tolist()
    text_indices = np.arange(len(lengths))

    # Score of the best path ending in each label, relative to the best path overall.
    relative_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    labels = np.empty(len(word_ids), np.intp)
    is_self_transition = np.empty((len(word_ids), scores.shape[1]), bool)
    for step, n_active in enumerate(active_counts):
        positions = starts[:n_active] + step
        is_self_transition[positions] = relative_scores[:n_active] >= -penalty
        path_scores = (
            np.maximum(relative_scores[:n_active], -penalty)
            + scores[word_ids[positions]]
        )
        labels[positions] = best_labels = path_scores.argmax(axis=1)
        relative_scores = (
            path_scores - path_scores[text_indices[:n_active], best_labels, None]
        )
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        positions = positions[is_self_transition[positions, labels[positions]]]
        labels[positions - 1] = labels[positions]
    return labels


def _feature_counts(words: Words) -> np.ndarray:
    spelling = Spelling.of(words.vocabulary)
    word_counts = np.bincount(words.codes) * (spelling.letter_counts() > 0)
    ngram_counts = sum(
        np.bincount(buckets, word_counts[word_ids], NGRAM_BUCKETS)
        for word_ids, buckets in map(spelling.grams, NGRAM_WIDTHS)
    )
    return np.append(
        ngram_counts, np.bincount(spelling.scripts(), word_counts, N_SCRIPTS)
    )


def _word_scores(
    spelling: Spelling, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language word scores and a mask of the words that have a candidate language."""
    candidates = profiles.candidates[spelling.scripts()]
    has_candidate = candidates.any(axis=1) & (spelling.letter_counts() > 0)
    scores = np.zeros(candidates.shape, np.float32)
    for word_ids, buckets in map(spelling.grams, NGRAM_WIDTHS):
        for lang_index in np.flatnonzero(candidates.any(axis=0)):
            ngram_scores = profiles.gram_scores[lang_index][buckets]
            scores[:, lang_index] += np.bincount(word_ids, ngram_scores, len(scores))
    scores = np.where(candidates, scores / len(NGRAM_WIDTHS), -np.inf)
    return np.where(has_candidate[:, None], scores, 0), has_candidate


def _label_chunk(
    chunk: pa.RecordBatch, profiles: LanguageProfiles, penalty: float
) -> pa.RecordBatch:
    n_texts = len(chunk)
    langs = pa.array([*profiles.languages, UNDETERMINED])
    if not profiles.languages:
        defaults = [
            chunk["doc_id"],
            [UNDETERMINED] * n_texts,
            [0.0] * n_texts,
            [[]] * n_texts,
        ]
        return pa.record_batch(defaults, _PREDICTION_SCHEMA)
    words = Words.split(chunk["text"])
    spelling = Spelling.of(words.vocabulary)
    scores, has_candidate = _word_scores(spelling, profiles)
    labels = viterbi_decode(scores, words.codes, words.bounds, penalty)

    letter_counts = spelling.letter_counts()
    text_indices = segment_ids(words.counts)
    has_letters = segment_sums(letter_counts[words.codes], words.bounds) > 0
    text_lang_keys = text_indices * len(langs) + labels
    votes = np.bincount(
        text_lang_keys,
        (letter_counts * has_candidate)[words.codes],
        n_texts * len(langs),
    )
    votes = votes.reshape(n_texts, -1)
    predictions = np.where(has_letters, votes.argmax(axis=1), len(profiles.languages))
    shares = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1)

    first_words = run_starts(text_lang_keys)
    first_words = first_words[has_letters[text_indices[first_words]]]
    spans = _build_spans(
        words, first_words, text_indices[first_words], langs.take(labels[first_words])
    )
    return pa.record_batch(
        [chunk["doc_id"], langs.take(predictions), shares, spans], _PREDICTION_SCHEMA
    )


def _build_spans(
    words: Words, first_words: np.ndarray, text_indices: np.ndarray, langs: pa.Array
) -> pa.Array:
    """Build the list of language spans for each text.

    A span starts at its first word (offset 0 for a text's first span) and ends at the next span or
    the end of the text.
    """
    text_starts, text_ends = (
        words.byte_bounds[text_indices],
        words.byte_bounds[text_indices + 1],
    )
    starts = np.where(
        first_words == words.bounds[text_indices],
        text_starts,
        words.starts[first_words],
    )
    stops = np.minimum(np.append(starts, len(words.data))[1:], text_ends)
    continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
    text_starts, starts, stops = (
        offsets - continuation_bytes.searchsorted(offsets)
        for offsets in (text_starts, starts, stops)
    )
    spans = pa.StructArray.from_arrays(
        [langs, starts - text_starts, stops - text_starts], type=_SPAN_TYPE
    )
    list_offsets = lengths_to_offsets(
        np.bincount(text_indices, minlength=len(words.counts))
    )
    return pa.ListArray.from_arrays(list_offsets, spans)
