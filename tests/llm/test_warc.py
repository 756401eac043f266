"""Tests for lossless WARC round trips and corruption detection, using synthetic pages and simulated corruption."""

import gzip
import random
import shutil
from datetime import UTC, datetime
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import assert_rows
from tillscope.llm.fixity import FAN_OUT, find_corrupt_records, build_merkle_tree
from tillscope.llm.warc import read_warc, write_warc
from tillscope.sources.scratch import create_local_dataframe, materialize

SCHEMA = "page_id long, url string, html string"
LOCATION_COLUMNS = ("file", "position", "offset", "length")
BODIES = [
    *EDGE_CASE_TEXTS,
    "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    "<p>long</p>" * 200_000,
]
BODIES += [" ".join(random_words(random.Random(seed), 20)) for seed in range(700)]
PAGES = [
    (page_id, f"https://example.org/{page_id}", body)
    for page_id, body in enumerate(BODIES)
]
PAGES += [
    PAGES[20],
    (None, None, "nameless"),
    (-1, "https://example.org/a b\r\nInjected: yes", ""),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, PAGES, SCHEMA).coalesce(1)
    )
    index_df = write_warc(
        pages_df, str(warc_dir), datetime(2024, 1, 1, tzinfo=UTC), file_bytes=60_000
    )
    return warc_dir, index_df, build_merkle_tree(index_df, str(warc_dir))


def corrupt_byte(warc_dir, record, byte_offset):
    content = bytearray((warc_dir / record.file).read_bytes())
    content[record.offset + byte_offset % record.length] ^= 0x10
    (warc_dir / record.file).write_bytes(content)


def test_pages_round_trip_at_indexed_offsets(spark, archive):
    warc_dir, index_df, _ = archive
    records = read_warc(spark, str(warc_dir)).collect()
    assert_rows([record[:4] for record in records], index_df.select(*LOCATION_COLUMNS))
    actual = [
        (dict(record.headers).get("Page-ID"), record.block.decode())
        for record in records
    ]
    assert_rows(
        actual,
        [
            (None if page_id is None else str(page_id), html or "")
            for page_id, _, html in PAGES
        ],
    )
    uris = {dict(record.headers)["WARC-Target-URI"] for record in records}
    assert {"about:blank", "https://example.org/a%20b%0D%0AInjected:%20yes"} < uris
    for record in records:
        member = gzip.decompress(
            (warc_dir / record.file).read_bytes()[record.offset :][: record.length]
        )
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            record.block + b"\r\n\r\n"
        )
        assert (
            dict(record.headers)["WARC-Block-Digest"]
            == f"sha256:{sha256(record.block).hexdigest()}"
        )


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(create_local_dataframe(spark, PAGES[:1], SCHEMA), str(archive[0]))


def test_locates_every_corruption_type(archive, tmp_path):
    warc_dir, index_df, trusted_tree = archive
    replica = shutil.copytree(warc_dir, tmp_path / "replica")
    records = sorted(index_df.collect())
    altered, truncated, padded, missing, *_ = (
        list(rows) for _, rows in groupby(records, lambda record: record.file)
    )
    corrupt_byte(replica, altered[0], 0)
    corrupt_byte(replica, altered[40], -1)
    (replica / truncated[0].file).write_bytes(
        (warc_dir / truncated[0].file).read_bytes()[: truncated[-2].offset + 5]
    )
    (replica / padded[0].file).write_bytes(
        (warc_dir / padded[0].file).read_bytes() + b"\x00"
    )
    (replica / missing[0].file).unlink()
    expected = [(*row[:2], "altered") for row in (altered[0], altered[40])]
    expected += [(*row[:2], "truncated") for row in truncated[-2:]]
    expected += [(padded[0].file, len(padded), "trailing bytes")]
    expected += [
        (missing[0].file, position, "missing file")
        for position in range(len(missing) + 1)
    ]
    assert_rows(
        find_corrupt_records(
            trusted_tree, build_merkle_tree(index_df, str(replica))
        ).select("file", "position", "damage"),
        expected,
    )


def test_traverses_only_mismatched_subtrees(archive, tmp_path, no_broadcasts):
    warc_dir, index_df, trusted_tree = archive
    replica = shutil.copytree(warc_dir, tmp_path / "replica")
    corrupt_byte(replica, min(index_df.collect()), 30)
    leaves_df, *upper_levels = build_merkle_tree(index_df, str(replica))
    corrupt_leaves_df = materialize(leaves_df.withColumn("digest", F.lit(b"wrong")))
    assert (
        find_corrupt_records(trusted_tree, [corrupt_leaves_df, *upper_levels]).count()
        == FAN_OUT
    )


def test_duplicate_and_null_index_rows_cause_no_false_positives(archive):
    warc_dir, index_df, trusted_tree = archive
    dirty_df = (
        index_df.union(index_df)
        .union(index_df.withColumn("offset", F.lit(None)))
        .withColumn("digest", F.lit("other"))
    )
    assert (
        find_corrupt_records(
            trusted_tree, build_merkle_tree(dirty_df, str(warc_dir))
        ).collect()
        == []
    )


def test_empty_input_yields_no_records_or_corruption(spark, tmp_path):
    tree = build_merkle_tree(
        write_warc(create_local_dataframe(spark, [], SCHEMA), str(tmp_path)),
        str(tmp_path),
    )
    assert (
        find_corrupt_records(tree, tree).collect()
        == read_warc(spark, str(tmp_path)).collect()
        == []
    )
