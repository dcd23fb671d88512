import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm.words import Words, iter_chunk_slices

TEXTS = st.lists(
    st.none() | st.text("abAB1 é.É\n—漢_", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected_words = [
        regex.findall(r"漢|[abé1]+", (text or "").lower()) for text in texts
    ]
    actual = Words.of(pa.array(texts, pa.string()))
    assert list(actual.bounds[1:] - actual.bounds[:-1]) == list(
        map(len, expected_words)
    )
    pairs = set(zip(sum(expected_words, []), actual.hashes, strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(actual.hashes))


def test_long_words_are_hashed_without_truncation():
    text = f"{'a' * 100_000}b {'a' * 100_000}c aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"
    assert len(set(Words.of(pa.array([text])).hashes)) == 4


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * 700_000, None, "y" * 3_000_000, "", "z" * 700_000])
    assert len(list(iter_chunk_slices(texts))) > 1
    assert (
        pa.concat_arrays([texts[chunk] for chunk in iter_chunk_slices(texts)]) == texts
    )
