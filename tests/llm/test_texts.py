import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerward.llm.texts import TextBuffer, iter_text_chunks, merge_ranges
from tests.llm.corpora import words_of


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉ\0\u00a0 \n\x0b", max_size=60)))
def test_words_and_hashes_match_regex_tokenization(texts):
    buffer = TextBuffer(pa.array(texts, pa.string()), lower_ascii=True)
    words = buffer.words()
    tokens = [
        buffer.raw[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert [tokens[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == list(
        map(words_of, texts)
    )
    hashes = buffer.hashes(words).tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hashes_depend_on_last_byte_and_block_order():
    a, b, prefix = "a" * 8, "b" * 8, "x" * 1000
    buffer = TextBuffer(
        pa.array([prefix + "a", prefix + "b", prefix + a + b, prefix + b + a])
    )
    assert len(set(buffer.hashes(buffer.words()))) == 4


def test_chunks_contain_each_row_exactly_once():
    batch = pa.record_batch({"text": ["a" * 50, None, "b" * 5, "c" * 5, "", "d" * 30]})
    chunks = list(iter_text_chunks([batch, batch.slice(0, 0)], n_bytes=10))
    assert (
        len(chunks) > 2
        and pa.Table.from_batches(chunks).to_pydict() == batch.to_pydict()
    )


def test_merges_overlapping_and_adjacent_ranges():
    assert merge_ranges([(6, 7), (1, 3), (3, 4), (2, 3)]) == [(1, 4), (6, 7)]
