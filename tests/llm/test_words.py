import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.llm.blocks import slice_by_size
from caseloom.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("aB é\n\t\x00😀", max_size=60), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(texts, length):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], lower=True
    )
    word_lists = [split_words(text, lower=True) for text in texts]
    expected = [
        " ".join(w[i : i + length])
        for w in word_lists
        for i in range(len(w) - length + 1)
    ]
    starts, hashes = tokenized.windows(length)
    assert tokenized.counts.tolist() == list(map(len, word_lists))
    assert [phrase.decode() for phrase in tokenized.phrases(starts, length)] == expected
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = [
        "x" * position + "y" + "x" * (size - position - 1)
        for size in range(1, 70)
        for position in range(size)
    ]
    hashes = TokenizedTexts(pa.array([" ".join(variants * 2)])).hashes()
    assert len(set(hashes)) == len(variants)


def test_take_returns_original_words():
    actual = TokenizedTexts(pa.array(EDGE_CASE_TEXTS)).take().to_pylist()
    assert actual == [
        word.encode() for text in EDGE_CASE_TEXTS for word in split_words(text)
    ]


def test_slices_cover_each_row_once_including_oversized_rows():
    slices = list(slice_by_size(np.array([3, 3, 50, 1, 1, 9]), 10))
    assert [row for row_slice in slices for row in range(6)[row_slice]] == list(
        range(6)
    )
    assert len(slices) > 1 and not list(slice_by_size(np.array([], int), 10))
