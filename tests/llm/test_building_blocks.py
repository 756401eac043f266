"""Tests for word splitting, hashing, Bloom filters, tiling and other shared utilities."""

from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import create_docs_df, split_words
from tests.support import assert_rows
from tillscope.llm.bloom import build_duplicate_filter, split_by_filter
from tillscope.llm.frames import bloom_join, deduplicate_by_key, with_tiles
from tillscope.llm.words import Words
from tillscope.sources.scratch import materialize


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("aAé青 \t\n\v\f\r\x00\x1c\xa0")
        | st.text("ab", min_size=47, max_size=50)
    )
)
def test_words_split_on_ascii_whitespace_and_hash_by_content(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:], lower=True)
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert [strings[start:end] for start, end in pairwise(words.offsets)] == [
        split_words(text, True) for text in texts
    ]
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )


@pytest.mark.parametrize(
    ("words", "most_false"), [(1 << 14, 0.1), (8, 1)], ids=["roomy", "saturated"]
)
def test_duplicate_filter_has_no_false_negatives(spark, words, most_false):
    copies = F.expr("explode(sequence(0, if(id < 600, 1 + id % 6, 0)))")
    df = spark.range(30_000).select("id", copies)
    key = F.xxhash64("id")
    bloom = materialize(build_duplicate_filter(df, key, df.count(), words))
    candidates_df, unique_df = split_by_filter(df, key, bloom, words)
    assert bloom.count() <= words and unique_df.filter("id < 600").isEmpty()
    assert candidates_df.count() + unique_df.count() == df.count()
    assert candidates_df.filter("id >= 600").count() <= most_false * 29_400


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_join_matches_regular_join(spark, how):
    docs = create_docs_df(
        spark, [(None, "nameless"), *((i, str(i)) for i in range(100))]
    )
    lookup_df = materialize(
        spark.range(0, 200, 7).selectExpr("id AS doc_id", "-id AS extra")
    )
    assert_rows(bloom_join(docs, lookup_df, how), docs.join(lookup_df, "doc_id", how))


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")]
    assert_rows(
        deduplicate_by_key(create_docs_df(spark, rows)), [(1, "b"), (2, None), (3, "c")]
    )


def test_tiles_have_bounded_size_and_cover_each_pair_in_bucket_once(spark):
    df = spark.range(400).selectExpr(
        "id", "if(id < 300, 0, id % 7) AS bucket", "id % 3 = 0 AS probe"
    )
    tiles = defaultdict(lambda: ([], []))
    for tile, row_id, is_probe in with_tiles(df, "id", 20).collect():
        tiles[tile][is_probe].append(row_id)
    pairs = product(df.collect(), repeat=2)
    expected = [
        (a.id, b.id) for a, b in pairs if a.bucket == b.bucket and b.probe > a.probe
    ]
    assert Counter(
        pair for sides in tiles.values() for pair in product(*sides)
    ) == Counter(expected)
    assert max(len(side) for sides in tiles.values() for side in sides) < 40
