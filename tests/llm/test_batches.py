"""Property-based tests that check word hashing and batch slicing against plain Python operations."""

import re

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pricemill.llm.batches import Words, slice_by_bytes

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("aAbé😀\0 \t\n,’«", max_size=60)
    | st.text("ab", min_size=7, max_size=26)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans(), st.integers(1, 3))
@example(["a", "a\0"], False, 1)
def test_ngram_hashes_match_iff_words_match(texts, drop_punctuation, ngram_size):
    ngrams = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:], drop_punctuation
    ).ngrams(ngram_size)
    words_per_text = [
        re.findall(
            "[abé😀]+" if drop_punctuation else "[^ \t\n]+", (text or "").lower()
        )
        for text in texts
    ]
    expected = [
        list(zip(*(words[offset:] for offset in range(ngram_size))))
        for words in words_per_text
    ]
    assert ngrams.counts.tolist() == list(map(len, expected))
    flat_ngrams = sum(expected, [])
    hashes = ngrams.hashes.tolist()
    assert (
        len(set(flat_ngrams)) == len(set(hashes)) == len(set(zip(flat_ngrams, hashes)))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_slice_by_bytes_covers_each_row_exactly_once(texts):
    assert [
        text
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), 200)
        for text in texts[row_slice]
    ] == texts
