import pyarrow as pa
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm.arrays import iter_slice_bounds
from furrow.llm.words import tokenize_alphanumeric, tokenize_whitespace, window_hashes

texts = st.lists(st.text("aAbÉ. \t\n\x0b\x1c\xa0\U0001f33d", max_size=30), max_size=6)


def split_by_offsets(values, offsets):
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(texts)
def test_whitespace_tokenizer_splits_on_ascii_whitespace(documents):
    tokens = tokenize_whitespace(pa.array(["skipped", *documents], pa.string())[1:])
    expected = [
        [xxhash.xxh3_64_intdigest(token) for token in text.encode().lower().split()]
        for text in documents
    ]
    assert split_by_offsets(tokens.hashes, tokens.offsets) == expected


@given(texts, st.integers(1, 4))
def test_windows_do_not_cross_document_boundaries(documents, window_size):
    batch_hashes = split_by_offsets(
        *window_hashes(
            tokenize_whitespace(pa.array(documents, pa.string())), window_size
        )
    )
    assert batch_hashes == [
        window_hashes(tokenize_whitespace(pa.array([text])), window_size)[0].tolist()
        for text in documents
    ]


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    tokens = tokenize_alphanumeric(pa.array(["“ÉTÉ”—l’an 2,\xa0да!", "été l an 2 ДА"]))
    first, second = split_by_offsets(tokens.hashes, tokens.offsets)
    assert first == second and len(first) == 5


def test_slices_are_bounded_without_splitting_long_documents():
    documents = pa.array(["a" * 600, "b" * 600, "c" * 5000, None, ""])
    assert list(iter_slice_bounds(documents, 1000)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
