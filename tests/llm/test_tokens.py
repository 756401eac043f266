"""Tests for pre-tokenization, token counting, encoding and decoding against reference tokenizer libraries."""

import json
import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tillscope.llm import recipe
from tillscope.llm.byte_bpe import read_ranks
from tillscope.llm.perfect_hash import build_displacements, lookup_slots
from tillscope.llm.pretokens import (
    PATTERN,
    character_classes,
    pretokenize,
    tokenizer_file,
)
from tillscope.llm.queries import token_counts, token_round_trip
from tillscope.llm.token_counts import single_token_bytes, with_token_counts

CLASSES = character_classes()
FRAGMENTS = [
    *"'stmdlreva Z7²é青🙂.\n\t\xa0\u2003\x1c\x00",
    " ",
    "'",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def encoding():
    ranks = read_ranks(tokenizer_file(recipe.ENCODING_RANKS))
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(recipe.COUNTING_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def hard_rows():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(500)
    ]
    unicode_text = "a".join(
        chr(codepoint)
        for codepoint in range(1, 0x40000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_text,
        "".join(rng.choices("ab", k=20_000)),
        "many words " * 100_000,
    ]
    return [*enumerate(texts), (None, "no id"), (3, texts[3])]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_pretokenize_matches_regex(texts):
    pretokens, indices, offsets = pretokenize(pa.array(texts, pa.string()), CLASSES)
    actual = pretokens.take(indices).cast(pa.string()).to_pylist()
    assert [actual[start:end] for start, end in pairwise(offsets)] == [
        regex.findall(PATTERN, text) for text in texts
    ]


@settings(deadline=None)
@given(st.sets(st.binary(max_size=60), min_size=1, max_size=200))
def test_hash_is_perfect_and_minimal(keys):
    keys = pa.array(keys, pa.binary())
    assert sorted(lookup_slots(build_displacements(keys), keys)) == list(
        range(len(keys))
    )


def test_edge_case_token_ids_match_tiktoken_and_round_trip(
    spark, encoding, hard_rows, capsys
):
    codec = recipe.load_codec(spark)
    docs_df = with_conflicting_columns(create_docs_df(spark, hard_rows))
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in hard_rows
    ]
    for decoded_df in (codec.decode(codec.encode(docs_df)), codec.round_trip(docs_df)):
        assert_rows(decoded_df.select("doc_id", "token_ids", "decoded"), expected)
    decoded_df.explain()
    assert capsys.readouterr().out.count("apply(") == 1


def test_codec_with_invalid_utf8_null_ids_unknown_ids_and_empty_input(spark):
    codec = recipe.load_codec(spark)
    # Deliberately invalid UTF-8.
    assert codec.decode(
        codec.encode(spark.sql("SELECT string(X'61FF') AS text"))
    ).select("decoded").first()[0] == ("a\ufffd".encode())
    assert (
        codec.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"))
        .first()
        .decoded
        == b""
    )
    assert codec.decode(codec.encode(create_docs_df(spark, []))).collect() == []
    with pytest.raises(PythonException):
        codec.decode(spark.sql("SELECT array(60000) AS token_ids")).collect()


def test_edge_case_token_counts_match_reference_tokenizer(spark, count, hard_rows):
    path = tokenizer_file(recipe.COUNTING_TOKENIZER)
    counts_df = with_token_counts(
        with_conflicting_columns(create_docs_df(spark, hard_rows)), path
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, count(text)) for doc_id, text in hard_rows],
    )
    assert with_token_counts(create_docs_df(spark, []), path).collect() == []


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_one_token(
    spark, tmp_path
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert sorted(single_token_bytes(tokenizer).to_pylist()) == [
        b"a",
        b"ab",
        b"b",
        b"bc",
        b"c",
    ]
    counts_df = with_token_counts(
        create_docs_df(spark, [(1, "abc"), (2, "ab")]), tmp_path / "tiny.json"
    )
    assert_rows(counts_df, [(1, "abc", 2), (2, "ab", 1)])


def test_rejects_tokenizer_with_lowercase_normalizer(spark, tmp_path):
    config = json.loads(tokenizer_file(recipe.COUNTING_TOKENIZER).read_text())
    (tmp_path / "lower.json").write_text(
        json.dumps({**config, "normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(create_docs_df(spark, []), tmp_path / "lower.json")


def test_queries_match_reference_tokenizers(spark, stores, encoding, count):
    expected_counts, expected_digests = [], []
    for doc_id, text in read_sample_texts(stores["medium"]).items():
        n_tokens, ids = count(text), encoding.encode_ordinary(text)
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(
                    sha256(s.encode()).hexdigest()
                    for s in (",".join(map(str, ids)), text)
                ),
            )
        )
    assert_rows(token_counts(spark, stores["medium"]), expected_counts)
    assert_rows(token_round_trip(spark, stores["medium"]), expected_digests)
