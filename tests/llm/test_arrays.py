"""Test the array helpers against pure Python equivalents."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carefold.llm.arrays import iter_groups, from_binary, slice_texts_by_size, to_binary
from carefold.llm.tiles import union_components
from carefold.llm.words import count_words, rolling_hashes, split_words
from tests.llm.corpora import reference_connected_components, words_of

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12), max_size=8
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(texts, pa.string()))
    decoded = [
        words.vocabulary.take(codes).to_pylist()
        for codes in np.split(words.codes, words.offsets[1:])[:-1]
    ]
    assert decoded == list(map(words_of, texts))
    assert count_words(pa.array(texts, pa.string())).tolist() == list(map(len, decoded))


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 30))
def test_chunks_contain_each_text_exactly_once(texts, size):
    assert [
        text
        for chunk in slice_texts_by_size(pa.array(texts, pa.string()), size)
        for text in texts[chunk]
    ] == texts


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 9))
def test_rolling_hashes_match_iff_windows_are_equal(values, length):
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    hashes = rolling_hashes(np.array(values, dtype=np.uint64), length).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 4), max_size=20), st.integers(1, 5))
def test_groups_are_not_split_at_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [group["key"].to_pylist() for group in iter_groups(batches, "key")]
    assert groups == [list(group) for _, group in groupby(sorted(keys))]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=15))
def test_union_components_labels_nodes_with_min_reachable_index(edges):
    src, dst = np.array(edges, dtype=int).reshape(-1, 2).T
    assert dict(
        enumerate(union_components(np.arange(12), src, dst))
    ) == reference_connected_components(range(12), edges)


def test_segments_round_trip_through_sliced_binary_array():
    values, offsets = from_binary(
        to_binary(np.arange(5, dtype=np.uint32), np.array([0, 2, 2, 5]))[1:], np.uint32
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])
