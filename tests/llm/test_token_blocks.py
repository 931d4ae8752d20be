import cProfile
import pstats

import pyarrow as pa

from loadwright.llm.token_blocks import TokenBlock, _encode_block


def tokenize_texts(*texts: tuple[str, str]) -> list[int]:
    batch = pa.RecordBatch.from_pylist(
        [{"lang": lang, "text": text} for lang, text in texts]
    )
    return TokenBlock(_encode_block(batch)).tokens.tolist()


def test_token_hash_depends_on_every_byte_and_language_but_not_context():
    # Synthetic words that differ by a single byte or only in length.
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(80)
        for suffix_len in range(80)
        for char in "\0\1é"
    ]
    start, *tokens, end = tokenize_texts(("en", " ".join(words)))

    assert len({start, *tokens, end}) == len(words) + 2
    assert tokenize_texts(("en", ""), ("en", "\t\n".join(words[::-1]) + " ")) == [
        start,
        end,
        start,
        *tokens[::-1],
        end,
    ]
    assert {start, *tokens, end}.isdisjoint(tokenize_texts(("de", " ".join(words))))


def test_word_hashing_is_vectorized():
    text = " ".join(f"word{i}" for i in range(100_000))
    tokenize_texts(("en", "warm up"))
    with cProfile.Profile() as profile:
        tokens = tokenize_texts(("en", text))

    assert len(set(tokens)) == 100_002
    assert pstats.Stats(profile).total_calls < 5_000
