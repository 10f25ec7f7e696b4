"""Test the array helpers against pure-Python reference implementations on arbitrary text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_lowercase_words, word_ngrams, split_words
from wirewatch.llm.arrays import EncodedWords, word_shingles
from wirewatch.llm.frames import iter_slices

TEXTS = st.lists(
    st.text("aAbé \t\n\x0b\x1c\x85\xa0\x00", max_size=30), min_size=1, max_size=6
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = EncodedWords.split(pa.array(["cut off", *texts])[1:])
    decoded = [words.vocabulary.take(row).to_pylist() for row in words.codes.rows()]
    assert decoded == [split_words(text) for text in texts]


@no_deadline
@given(TEXTS, st.integers(1, 4))
def test_hashes_match_iff_shingles_are_equal(texts, width):
    hashes = word_shingles(pa.array(texts), width)
    ngrams = [word_ngrams(split_lowercase_words(text), width) for text in texts]
    assert hashes.sizes.tolist() == [len(row) for row in ngrams]
    flat_ngrams = [ngram for row in ngrams for ngram in row]
    assert (
        len(set(zip(hashes.values, flat_ngrams)))
        == len(set(flat_ngrams))
        == len(set(hashes.values))
    )


def test_slices_are_size_bounded_and_cover_all_texts():
    texts = pa.array(["x" * size for size in (10, 5000, 0, 700, 700, 700, 3)])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 1000)
    ]
    assert [text for batch in batches for text in batch] == texts.to_pylist()
    assert all(sum(map(len, batch[1:])) <= 1000 for batch in batches)
    assert not list(iter_slices(texts[:0]))
