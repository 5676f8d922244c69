from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import queries
from tallyloom.llm.packing import assemble_sequences, pack_documents
from tallyloom.llm.tokens import Vocabulary
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    *"aZsΣİJ'.,!7 \n\x0b\x1c\x85\xa0́̌😀",
    "'re",
    "The",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_training_vocabulary()


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encode, plain_ids, texts):
    assert encode(pa.array(texts)).to_pylist() == [
        plain_ids(text).tobytes() for text in texts
    ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load("byte_bpe_50k.json", 50256, by_word=True)


def test_query_packs_every_token_once_without_gaps(spark, small_data_dir, plain_ids):
    token_ids = {
        doc_id: plain_ids(text)
        for doc_id, text in read_stored_rows(
            small_data_dir, "documents", "doc_id", "text"
        )
    }
    chunks = (
        queries.packed_pieces(spark, small_data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    packed_counts = Counter()
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(
            packed_counts.total(), 4096
        ) and chunk.offset + chunk.length <= 4096
        assert chunk.start == packed_counts[chunk.doc_id] and chunk.doc_tokens == len(
            token_ids[chunk.doc_id]
        )
        assert chunk.ids_crc32 == crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_edge_case_documents_round_trip_through_sequences(
    large_spark, vocabulary, plain_ids
):
    docs = with_conflicting_columns(
        documents(large_spark, edge_case_documents())
    ).repartition(7, "doc_id")
    sequences = collect_sorted(
        assemble_sequences(pack_documents(docs, vocabulary, 64), 64, pad_id=9)
    )
    assert [(sequence_id, len(ids)) for sequence_id, ids, _ in sequences] == [
        (sequence_id, 256) for sequence_id in range(len(sequences))
    ]
    restored = []
    for _, ids, boundaries in sequences:
        for offset, length, doc_id, start in boundaries:
            restored.append(
                (
                    doc_id,
                    (restored.pop()[1] if start else b"")
                    + ids[4 * offset : 4 * (offset + length)],
                )
            )
    assert Counter(restored) == Counter(
        (doc_id, plain_ids(text).tobytes()) for doc_id, text in edge_case_documents()
    )
    token_stream = np.frombuffer(b"".join(ids for _, ids, _ in sequences), "<u4")
    padding = token_stream[sum(len(ids) for _, ids in restored) // 4 :]
    assert len(padding) < 64 and (padding == 9).all()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
