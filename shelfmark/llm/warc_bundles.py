"""Store web pages as WARC records in seekable Zstandard bundles.

Records are grouped into independent frames. This compresses much better than one frame per record, while reading a
record still requires decompressing only one frame. An archive is a folder of ``*.warc.zst`` bundles and an
``index`` table that maps each record id to its bundle, frame and offset within the frame.

The index is committed last and determines which bundles belong to the archive. Orphaned bundles from lost executors
are not referenced by the index and are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, length, sha2, unhex

from shelfmark.llm.batches import map_rows
from shelfmark.llm.seekable_zstd import SeekableReader, SeekableWriter
from shelfmark.llm.warc_records import format_record, parse_record
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.sources.shared_files import create_file, open_file
from shelfmark.workspace import scratch_scope

INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame int, frame_offset long, record_bytes long"

_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row (page_id, url, html) of ``pages`` to a new archive and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    and the others as revisits of it. The writer rolls over to a new bundle once the current one exceeds ``bundle_bytes``.

    Null html is treated as an empty payload. A page larger than ``frame_bytes`` gets its own frame. A null or empty url
    is written as ``about:blank``, and spaces and control characters in a url are percent-encoded. A page with a null id
    is always a response. Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces
    an empty index.
    """
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        row = next(rows, None)
        while row:
            bundle = f"{uuid4().hex}.warc.zst"
            with create_file(f"{folder}/{bundle}") as file:
                writer = SeekableWriter(file, frame_bytes, level)
                while row and file.tell() <= bundle_bytes:
                    record_id, record = format_record(*row, warc_date)
                    yield record_id, row[0], bundle, *writer.add(record), len(record)
                    row = next(rows, None)
                writer.finish()

    with scratch_scope():
        map_rows(
            _with_revisit_targets(pages, min_revisit_bytes),
            write_partition,
            INDEX_SCHEMA,
        ).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index table of an archive."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_entries: DataFrame, folder: str, *, with_payload: bool = True
) -> DataFrame:
    """Read the records referenced by ``index_entries``, which may be any subset of the archive's index.

    Only frames containing a requested record are decompressed, once each. Every payload is verified against its
    digest. Revisit records have the size and digest of the full payload, and a null ``payload``.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bundle, frames in groupby(rows, itemgetter(0)):
            with open_file(f"{folder}/{bundle}") as file:
                reader = SeekableReader(file)
                for _, frame, offsets in frames:
                    content = reader.frame(frame)
                    for offset in offsets:
                        record, _ = parse_record(content, offset)
                        yield record if with_payload else record[:-1]

    frames = index_entries.groupBy("bundle", "frame").agg(collect_list("frame_offset"))
    # Index entries are much smaller than their records, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        index_entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = frames.repartition(
        num_partitions, "bundle", expr(f"frame div {_FRAMES_PER_READ}")
    )
    schema = f"{_RECORD_SCHEMA}, payload binary" if with_payload else _RECORD_SCHEMA
    return map_rows(
        partitioned.sortWithinPartitions("bundle", "frame"), read_partition, schema
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's id, url and payload, plus the id of the page it revisits, if any.

    Only hashes of duplicated payloads are joined back, so pages are not shuffled when those are few enough to broadcast.
    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    by_hash = payloads.where(length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_hash.agg(
        F.min("page_id").alias("lowest"), F.max("page_id").alias("original")
    )
    originals = broadcast_if_small(originals.where("lowest < original").drop("lowest"))
    return skew_join(payloads, originals, ["content"], "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id < original, original, NULL) AS refers_to",
    )
