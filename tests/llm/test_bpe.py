import hashlib
import os
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadwright.llm import bpe, queries
from loadwright.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS

PIECES = st.sampled_from(
    [*" \n\t'strevmld1!é", "  ", "'ll", " ", "<|endoftext|>", "<|", "aaa"]
)
TEXTS = st.lists(PIECES | st.text(max_size=3), max_size=12).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)
    )


def encode_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_reference_tokenizer_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_ids(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, "acgt", "的一是不了人我在有他"]
)
def test_encodes_very_long_word(vocabulary, library, letters):
    word = "".join(random.Random(0).choices(letters, k=100_000))
    assert vocabulary.encode(pa.array([word])).to_pylist() == [
        encode_ids(library, word)
    ]


def test_special_tokens_encode_as_plain_text_when_matching_is_disabled():
    (ids,) = (
        bpe.Vocabulary.load(match_special=False)
        .encode(pa.array(["<|endoftext|>"]))
        .to_pylist()
    )
    assert ids == [27, 91, 437, 1659, 5239, 91, 29]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_handles_edge_cases_and_empty_input(documents, vocabulary, library):
    decoded_df = bpe.decode(
        bpe.encode(documents(*EDGE_CASE_DOCUMENTS), vocabulary), vocabulary
    )
    expected = [
        (doc_id, encode_ids(library, text), text or "", "theirs")
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        decoded_df.select("doc_id", "token_ids", "decoded", "fields"), expected
    )
    assert_same_rows(
        bpe.round_trip(documents(*EDGE_CASE_DOCUMENTS), vocabulary), decoded_df
    )
    assert bpe.round_trip(documents(), vocabulary).isEmpty()


def test_decode_matches_reference_tokenizer_on_unknown_ids_and_invalid_utf8(
    frame, vocabulary, library
):
    df = frame(
        "token_ids array<int>",
        [None],
        [[64, None, 99_999, -1, 65]],
        [[127, 64, 172, 253]],
    )
    decoded = [row.decoded for row in bpe.decode(df, vocabulary).collect()]
    assert decoded == ["", "ab", library.decode([127, 64, 172, 253])]


def test_round_trip_query_hashes_match_reference_tokenizer(spark, small_dir, library):
    def build_expected_row(doc) -> tuple:
        ids = encode_ids(library, doc.text)
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    docs = read_corpus_table(spark, small_dir, "documents").collect()
    assert_same_rows(
        queries.bpe_round_trip(spark, small_dir), map(build_expected_row, docs)
    )
