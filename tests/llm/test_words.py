import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from auscult.llm.words import Words, pieces, hash_windows
from tests.llm.corpora import split_words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x0c\r\xa0\x1f\x00🙂", max_size=9), max_size=8
)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])

    assert words.joined().to_pylist() == [" ".join(split_words(text)) for text in texts]
    assert words.sums(np.ones(len(words.codes))).tolist() == [
        len(split_words(t)) for t in texts
    ]


@settings(deadline=None)
@given(st.text("ab", max_size=60), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(letters, width):
    hashes = hash_windows(
        Words.of(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = [letters[i : i + width] for i in range(len(letters) - width + 1)]

    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_chunking_keeps_texts_whole_and_isolates_oversized_text():
    texts = pa.array(["aaa", None, "bb", "c" * 20, "d"])

    assert list(pieces(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
