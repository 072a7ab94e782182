from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from forecourt.llm.inputs import read_documents, tokenizer_file
from forecourt.llm.queries import OUTPUT_VOCABULARY, token_files
from forecourt.llm.range_coder import BLOCK_IDS, CorruptBlockError, decode, encode
from forecourt.llm.text_encoder import TextEncoder
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.session import settings_changed
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, corpus_frame

EDGE_CASE_TEXTS = [
    "it's <|endoftext|>ΟΔΟΣ 's",
    "e \u0301 e\u0301\u2003a\x1cb",
    "<|startoftext|> 12,5\r\n",
]
TEXT_FRAGMENTS = [
    *"aJIÉßİΣ'sT.,!1\u030c\u0307\u00a0\u0085 \n<|",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(OUTPUT_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(library):
    encoder = TextEncoder(library.to_str(), end_id=1)
    assert encoder._works_by_word
    return encoder


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * sum(map(len, encode(ids))) / len(ids)


@settings(max_examples=60)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=200))
def test_arbitrary_ids_round_trip(ids):
    assert decode(encode(np.array(ids, np.uint32))).tolist() == ids


def test_edge_case_blocks_round_trip_independently():
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(0, 2**32, BLOCK_IDS),
        np.full(BLOCK_IDS, 2**32 - 1),
        np.append(0, np.ones(BLOCK_IDS - 1)),
        np.arange(BLOCK_IDS)[::-1],
        *rng.zipf(1.3, (40, BLOCK_IDS)) % 50_000,
        rng.integers(0, 9, 77),
    ]
    blocks = encode(np.concatenate(sequences))
    assert np.array_equal(decode(blocks[::-1]), np.concatenate(sequences[::-1]))
    assert encode(sequences[-1]) == blocks[-1:]


def test_block_encoding_is_independent_of_batch():
    sequences = np.random.default_rng(3).zipf(1.3, (150, BLOCK_IDS)) % 50_000
    blocks = encode(sequences.ravel())
    assert np.array_equal(decode(blocks), sequences.ravel())
    assert all(
        encode(sequences[index]) == [blocks[index]] for index in (0, 63, 64, 149)
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    assert bits_per_id(rng.choice(4, BLOCK_IDS, p=[0.85, 0.05, 0.05, 0.05])) < 1.1
    first_order_ids = np.column_stack(
        [context_ids := rng.integers(0, 64, 2048), context_ids + 64]
    ).ravel()
    assert bits_per_id(first_order_ids) < 4.2
    # Each ID has several possible successors, but each pair of IDs has exactly one.
    second_order_ids = [0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3] * 256
    assert bits_per_id(np.array(second_order_ids)) < 0.3


def test_decode_detects_corrupt_blocks():
    (block,) = encode(np.arange(50) % 7)
    # The bytes are corrupted on purpose.
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped, block[:-1], block + b"\0", b""]:
        with pytest.raises(CorruptBlockError):
            decode([corrupt_block])


@settings(max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    expected = [
        library.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("vocabulary", [OUTPUT_VOCABULARY, "byte_bpe_50k.json"])
def test_files_match_reference_tokenizer_in_doc_id_order(spark, tmp_path, vocabulary):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    tokenizer_path = tokenizer_file(vocabulary)
    output_path = f"{tmp_path}/out"
    multi_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings_changed(spark, multi_partition_conf):
        write_token_files(
            corpus_frame(spark, rows), tokenizer_path, output_path, end_id=1
        )
    actual = sorted(
        read_token_files(spark, output_path).collect(), key=lambda row: row.start
    )

    doc_ids = [doc_id for doc_id, _ in rows if doc_id is not None]
    assert [row.doc_id for row in actual] == sorted(doc_ids) + [None, None]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert sorted_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sorted_rows(
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    )


def test_empty_table_writes_empty_files_that_are_not_overwritten(spark, tmp_path):
    write_args = (
        corpus_frame(spark, []),
        tokenizer_file(OUTPUT_VOCABULARY),
        f"{tmp_path}/out",
        1,
    )
    write_token_files(*write_args)
    assert read_token_files(spark, f"{tmp_path}/out").isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*write_args)


def test_sample_corpus_tokens_match_reference_tokenizer(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_documents(spark, data_dir).select("doc_id", "text").collect()
    ):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert sorted_rows(token_files(spark, data_dir)) == sorted_rows(expected)
