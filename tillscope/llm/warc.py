"""Read and write WARC 1.1 files on the executors, with one gzip member per record.

Spark has no writer for binary files and can only read them whole, so tasks stream them through Arrow's file systems
(shared local folders, HDFS, S3 and GCS). A record's location is its ``file`` name, its 0-based ``position`` in the
file, and the ``offset`` and ``length`` of its compressed bytes.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.batches import make_batch_builder
from tillscope.llm.frames import stage
from tillscope.sources.files import Location

RECORD_LOCATION_SCHEMA = "file string, position long, offset long, length long"
READ_BYTES = 1 << 16
RECORDS_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in a new ``folder`` and return each record's location, page_id and url.

    Every row, including duplicates, becomes one resource record, dated ``date`` or now. Null html is written as empty,
    a null url as ``about:blank``, and a null id is omitted from the header. A file rolls over after the record that
    brings it to ``file_bytes``, so page size is not limited. Other columns are ignored; empty input writes no files.

    Files get their final name only once complete, and a retried task writes the same bytes under the same names.
    """
    location = Location(pages.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{location} is not empty")
    record = _build_record((date or datetime.now(UTC)).astimezone(UTC)).alias("record")
    records = pages.select(
        F.col("page_id").cast("long"), "url", record
    ).sortWithinPartitions("page_id", "record")
    schema = f"{RECORD_LOCATION_SCHEMA}, page_id long, url string"
    return stage(
        _map_rows(records, partial(_write_files, str(location), file_bytes), schema)
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``folder``, returning each record's location, ``headers`` and ``block`` bytes.

    A corrupt file raises an error; use ``fixity`` to locate the corruption.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    names = paths.select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file"
        )
    )
    schema = f"{RECORD_LOCATION_SCHEMA}, headers array<struct<name: string, value: string>>, block binary"
    return _map_rows(names, partial(_read_files, str(Location(spark, folder))), schema)


def resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _build_record(date: datetime) -> Column:
    block = F.coalesce("html", F.lit("")).cast("binary")
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in " \r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    digest = F.sha2(block, 256)
    timestamp = F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}")
    id_hash = F.md5(F.concat_ws(" ", "page_id", uri, timestamp, digest))
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": timestamp,
        "WARC-Target-URI": uri,
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), digest),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(block),
    }
    lines = (
        F.concat(F.lit(f"{field}: "), value.cast("string"))
        for field, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n"))


def _map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition as a stream of tuples."""
    build_batch = make_batch_builder(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        return (
            build_batch(zip(*chunk))
            for chunk in batched(partition_fn(rows), RECORDS_PER_BATCH)
        )

    return df.mapInArrow(map_partition, schema)


def _write_files(
    folder: str, file_bytes: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    fs, path = resolve_file_system(folder)
    for file_index, members in groupby(
        _compress_records(records, file_bytes), itemgetter(0)
    ):
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=READ_BYTES
        ) as stream:
            for position, (_, offset, member, page_id, url) in enumerate(members):
                stream.write(member)
                yield name, position, offset, len(member), page_id, url
        fs.move(temp_path, f"{path}/{name}")


def _compress_records(records: Iterator[tuple], file_bytes: int) -> Iterator[tuple]:
    """Compress each record into a gzip member and yield (file index, offset, member, page_id, url)."""
    file_index = offset = 0
    for page_id, url, record in records:
        member = gzip.compress(record, compresslevel=1, mtime=0)
        yield file_index, offset, member, page_id, url
        offset += len(member)
        if offset >= file_bytes:
            file_index, offset = file_index + 1, 0


def _read_files(folder: str, names: Iterator[tuple]) -> Iterator[tuple]:
    fs, path = resolve_file_system(folder)
    for (name,) in names:
        with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
            offset, buffer = 0, b""
            for position in count():
                if not (buffer := buffer or stream.read(READ_BYTES)):
                    break
                decompressor, record, length = (
                    zlib.decompressobj(zlib.MAX_WBITS | 16),
                    bytearray(),
                    0,
                )
                while not decompressor.eof:
                    if not (buffer := buffer or stream.read(READ_BYTES)):
                        raise EOFError(
                            f"{name} ends within the record at offset {offset}"
                        )
                    record += decompressor.decompress(buffer)
                    length, buffer = (
                        length + len(buffer) - len(decompressor.unused_data),
                        decompressor.unused_data,
                    )
                yield name, position, offset, length, *_parse_record(bytes(record))
                offset += length


def _parse_record(record: bytes) -> tuple[list[dict[str, str]], bytes]:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = [
        (name, value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    content_length = next(
        (int(value) for name, value in fields if name.lower() == "content-length"), None
    )
    if (
        not version.startswith("WARC/")
        or content_length is None
        or body[content_length:] != b"\r\n\r\n"
    ):
        raise ValueError("a gzip member does not hold exactly one WARC record")
    return [{"name": name, "value": value} for name, value in fields], body[
        :content_length
    ]
