import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forecourt.llm.inputs import read_documents, tokenizer_file
from forecourt.llm.queries import COUNTING_VOCABULARY, token_counts
from forecourt.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, corpus_frame

TEXT_FRAGMENTS = [
    " ",
    " " * 7,
    "\n",
    "\r",
    "\t",
    "▁",
    *"<s> </s> <unk> <0x41> the ing = .".split(),
]


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter.from_model_file(model_file)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 1, "ab": 2, "cd": 3}) == 1
    assert count_merges("abcd", {"bc": 3, "ab": 2, "cd": 1, "abcd": 4}) == 3
    assert count_merges("aaab", {"aa": 1, "ab": 2}) == 2
    assert count_merges("", {}) == 0


@settings(max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join)
    )
)
def test_counts_match_sentencepiece(counter, library, texts):
    counts = counter.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_rejects_pieces_that_span_words():
    with pytest.raises(ValueError, match="spans words"):
        TokenCounter({"a": 1, " ": 2, "a a": 3})


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_every_row_without_truncation(spark, model_file, library, rows):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert sorted_rows(
        count_tokens(corpus_frame(spark, rows), model_file)
    ) == sorted_rows(expected)


def test_sample_corpus_counts_match_sentencepiece(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    rows = read_documents(spark, data_dir).select("doc_id", "text").collect()
    counts = {doc_id: len(library.encode(text)) for doc_id, text in rows}
    actual_df = token_counts(spark, data_dir).drop("n_bytes")
    assert sorted_rows(actual_df) == sorted_rows(
        (doc_id, n, n > 4096) for doc_id, n in counts.items()
    )
