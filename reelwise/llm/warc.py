"""Write pages to sharded WARC archives with deterministic file names and contents.

Pages are range-partitioned by id, with boundaries computed from exact cumulative sizes rather than
sampling. Each task writes its range to temporary files, rolls over at a compressed size limit, and
renames each completed file using its content hash, so task retries are idempotent. The archive is
committed by renaming its manifest into place, and readers open only the files the manifest lists.

Tasks access the folder through PyArrow, which supports mounted filesystems, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelwise.functions.lists import long_array
from reelwise.llm.warc_records import (
    RECORDS,
    Capture,
    info_record,
    page_record,
    read_pages,
)
from reelwise.operators.blocks import slices
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import with_running_total
from reelwise.session import ship_package
from reelwise.sources import filesystem
from reelwise.sources.schemas import INT, LONG, TEXT, make_struct_type
from reelwise.sources.scratch import materialize

MANIFEST = make_struct_type(
    file=TEXT,
    shard=INT,
    records=LONG,
    first_id=LONG,
    last_id=LONG,
    bytes=LONG,
    sha256=TEXT,
)

# Cap the shard count because each shard's first key is collected to the driver and sent to every task.
MAX_SHARDS = 32_768

_MANIFEST_FOLDER = "manifest"
_HEADER_BYTES = 512
_BATCH_ROWS = 256
_BATCH_BYTES = 4 * 1024**2


def write_warc(
    pages_df: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    revisit_bytes: int = 100,
    shard_bytes: int = 32 * 1024**2,
    file_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Write one WARC record per row, ordered by the integer `key` column, and return the manifest.

    Payloads of at least `revisit_bytes` are deduplicated: the row with the smallest key becomes a
    response record and the rest, including duplicate rows, become revisit records. Null payloads are
    written as empty, null keys sort first, and null URLs become 'about:blank'. Characters that are
    invalid in a header are percent-encoded.

    Each shard holds about `shard_bytes` of pages, or more if needed to stay within `MAX_SHARDS`. A
    file exceeds `file_bytes` only if it holds a single page. Other columns are ignored, and empty
    input produces an empty manifest. An interrupted write can be retried, but a committed archive is
    never overwritten.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/{_MANIFEST_FOLDER}"):
        raise FileExistsError(f"{folder} holds an archive already")
    payload_col = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records_df = pages_df.select(
        F.col(key).cast("long").alias("id"),
        F.col(url).alias("url"),
        payload_col.alias("payload"),
    )
    records_df = records_df.selectExpr(
        "*", "sha2(payload, 256) AS digest", "bigint(length(payload)) AS size"
    )
    index_df = materialize(records_df.drop("payload"))

    by_digest = index_df.where(F.col("size") >= revisit_bytes).groupBy("digest")
    originals_df = by_digest.agg(
        F.min(F.struct("id", "url")).alias("original"), F.count("*").alias("copies")
    )
    joined_df = lookup_join(
        records_df,
        materialize(originals_df.where("copies > 1").drop("copies")),
        "digest",
        keys_like=index_df,
    )
    deduplicated_payload = F.expr(
        "if(original IS NULL OR original.id <=> id, payload, NULL)"
    )
    boundaries = _compute_range_boundaries(index_df, shard_bytes)
    sharded_df = joined_df.withColumns(
        {"payload": deduplicated_payload, "shard": _find_range_index(boundaries)}
    )
    sorted_df = sharded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("id", "digest", "url")

    timestamp = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest_df = sorted_df.mapInArrow(
        partial(_write_shards, folder=folder, date=timestamp, file_bytes=file_bytes),
        MANIFEST,
    )
    staging_path = f"{folder}/.{_MANIFEST_FOLDER}-{uuid.uuid4().hex}.open"
    manifest_df.write.json(staging_path)
    filesystem.rename(spark, staging_path, f"{folder}/{_MANIFEST_FOLDER}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.json(
        f"{folder}/{_MANIFEST_FOLDER}", schema=MANIFEST, mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive into a DataFrame with the `RECORDS` schema.

    Revisit records have a null payload but keep the original's size and digest. Files are streamed.
    The job fails on a block digest mismatch or if a file's record count differs from the manifest.
    """
    ship_package(spark)
    manifest_df = read_manifest(spark, folder)
    files_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    return files_df.mapInArrow(
        partial(_read_files, folder=filesystem.qualify_path(spark, folder)), RECORDS
    )


class _WarcFileWriter:
    """Writer for a single WARC file, staged at a temporary path until it is complete."""

    def __init__(
        self, folder: str, shard: int, file_index: int, first_page: Capture, date: str
    ) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._stem = f"{shard:06d}-{file_index:04d}"
        self._path = f"{self._folder}/.{self._stem}-{uuid.uuid4().hex}.open"
        self._system.create_dir(self._folder)
        self._stream = self._system.open_output_stream(
            self._path, compression=None, buffer_size=_BATCH_BYTES
        )
        self._hash = hashlib.sha256()
        self._shard = shard
        self._first = first_page
        self._last = first_page
        self._records = 0
        self.size = 0
        self._write(info_record(f"{self._stem} {first_page.record_id}", date))

    def add(self, page: Capture, gzip_member: bytes) -> None:
        self._write(gzip_member)
        self._last, self._records = page, self._records + 1

    def finish(self) -> dict:
        """Close the file, move it to its final path and return its manifest row."""
        self._stream.close()
        digest = self._hash.hexdigest()
        file_name = f"{self._stem}-{digest[:12]}.warc.gz"
        self._system.move(self._path, f"{self._folder}/{file_name}")
        stats = {
            "records": self._records,
            "first_id": self._first.page_id,
            "last_id": self._last.page_id,
        }
        return {
            "file": file_name,
            "shard": self._shard,
            **stats,
            "bytes": self.size,
            "sha256": digest,
        }

    def _write(self, gzip_member: bytes) -> None:
        self._stream.write(gzip_member)
        self._hash.update(gzip_member)
        self.size += len(gzip_member)


def _compute_range_boundaries(index_df: DataFrame, shard_bytes: int) -> list[int]:
    """Return the ids at which the cumulative size crosses a multiple of the target shard size."""
    sizes_df = index_df.groupBy("id").agg(
        F.sum(F.col("size") + _HEADER_BYTES).alias("size")
    )
    totals_df = with_running_total(sizes_df, ["id"], "size", "total").dropna(
        subset="id"
    )
    target_bytes = max(
        shard_bytes, (totals_df.agg(F.max("total")).first()[0] or 0) // MAX_SHARDS + 1
    )
    boundaries_df = totals_df.where(
        f"total div {target_bytes} > (total - size) div {target_bytes} AND total > size"
    )
    return sorted(row.id for row in boundaries_df.select("id").collect())


def _find_range_index(boundaries: list[int]) -> Column:
    """Build an expression that finds the index of the range containing `id` by binary search."""
    strides = long_array(
        [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        boundary_reached = F.get(
            long_array(boundaries), (index + stride - 1).cast("int")
        ) <= F.col("id")
        return F.when(boundary_reached, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0).cast("long"), advance).cast("int")


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for chunk in slices(len(batch), _BATCH_ROWS)
        for row in batch[chunk].to_pylist()
    )
    for shard, pages in groupby(rows, itemgetter("shard")):
        manifest_rows, writer = [], None
        for page, gzip_member in _encode_records(pages, date):
            if writer and writer.size + len(gzip_member) > file_bytes:
                manifest_rows.append(writer.finish())
                writer = None
            writer = writer or _WarcFileWriter(
                folder, shard, len(manifest_rows), page, date
            )
            writer.add(page, gzip_member)
        yield pa.RecordBatch.from_pylist(
            [*manifest_rows, writer.finish()], to_arrow_schema(MANIFEST)
        )


def _encode_records(rows: Iterable[dict], date: str) -> Iterator[tuple[Capture, bytes]]:
    for (page_id, digest), duplicates in groupby(rows, itemgetter("id", "digest")):
        for duplicate_index, row in enumerate(duplicates):
            page = Capture(page_id, row["url"], digest, duplicate_index)
            original = row["original"] and Capture(
                row["original"]["id"], row["original"]["url"], digest
            )
            yield page, page_record(
                page,
                date,
                row["size"],
                row["payload"],
                None if original == page else original,
            )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    pages, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for page in _read_file(folder, entry["file"], entry["records"]):
            pages.append(page)
            buffered_bytes += _HEADER_BYTES + len(page["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, to_arrow_schema(RECORDS))
                pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, to_arrow_schema(RECORDS))


def _read_file(folder: str, file_name: str, expected_count: int) -> Iterator[dict]:
    arrow_fs, path = _resolve_filesystem(folder)
    actual_count = 0
    with io.BufferedReader(
        arrow_fs.open_input_stream(f"{path}/{file_name}", compression="gzip"),
        _BATCH_BYTES,
    ) as stream:
        for page in read_pages(stream):
            actual_count += 1
            yield page
    if actual_count != expected_count:
        raise ValueError(
            f"{file_name} holds {actual_count} pages, but the manifest lists {expected_count}"
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop path, which is unescaped and uses `s3a://` for S3."""
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )
