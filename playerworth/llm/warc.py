"""Write pages to WARC archives with payload deduplication, and read payloads back."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.llm.joins import join_lookup
from playerworth.llm.storage import resolve_file_system, write_table
from playerworth.llm.tasks import map_batches
from playerworth.llm.warc_records import (
    compress_record,
    header_block,
    payload_digest,
    read_records,
    split_header,
)
from playerworth.sources.files import HadoopFileSystem

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 256 << 20
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_ROW_BATCH_SIZE = 256


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new directory and return its archives.

    `captured_at` is the crawl time or the name of a timestamp column. Among pages with identical payloads, the one
    with the smallest id is written as a response, and the others as revisits that refer to it.

    Null html becomes an empty payload, and payloads are never truncated. A null URL becomes `about:blank`, unsafe
    URL characters are percent-encoded, and a null timestamp becomes the Unix epoch. A page with a null id is always
    a response. Duplicate rows produce duplicate records, and other columns are ignored. Empty input produces no
    archives.

    Each task attempt writes its own files, and the manifest lists only those from successful attempts, so always
    read the directory through `list_archives`.
    """
    spark = pages.sparkSession
    archive_dir = HadoopFileSystem(spark, archive_dir).qualified(archive_dir)
    capture_time = (
        F.col(captured_at) if isinstance(captured_at, str) else F.lit(captured_at)
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(_PLACEHOLDER_URL)).alias("url"),
        F.coalesce(F.unix_seconds(capture_time.cast("timestamp")), F.lit(0)).alias(
            "seconds"
        ),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    # Only duplicated payloads need a lookup. If there are few, the join avoids shuffling the pages.
    originals = (
        captures.filter(F.col("page_id").isNotNull())
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url", "seconds")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .filter(F.col("last_id") > F.col("original.page_id"))
        .drop("last_id")
    )
    captures_with_original = join_lookup(
        captures, originals, "content", "left", salt_by=F.col("page_id")
    ).drop("content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(archive_dir)
        records = (_record(page, compression_level) for page in _rows(batches))
        for first_record in records:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            bytes_written = 0
            fs.create_dir(root)
            with fs.open_output_stream(
                f"{root}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                for record in chain([first_record], records):
                    record_count, bytes_written = (
                        record_count + 1,
                        bytes_written + stream.write(record),
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch(
                {
                    "name": [file_name],
                    "records": [record_count],
                    "bytes": [bytes_written],
                }
            )

    write_table(
        map_batches(
            captures_with_original,
            write_partition,
            "name string, records long, bytes long",
        ),
        f"{archive_dir}/manifest",
    )
    return list_archives(spark, archive_dir)


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the path (`archive`), `records` and `bytes` of each archive in the manifest from `write_archives`."""
    archive_dir = HadoopFileSystem(spark, archive_dir).qualified(archive_dir)
    manifest = spark.read.parquet(f"{archive_dir}/manifest")
    return manifest.select(
        F.concat(F.lit(f"{archive_dir}/"), "name").alias("archive"), "records", "bytes"
    )


def read_payloads(requested: DataFrame, index: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `payload` for the `requested` rows of a capture index, reading each by offset.

    A revisit resolves to the payload of the response it refers to, or null if that response is not in `index`.
    """
    response_locations = (
        index.filter(F.col("record_type") == RESPONSE)
        .groupBy(F.col("record_id").alias("holder"))
        .agg(F.min(F.struct("archive", "offset")).alias("place"))
    )
    captures = requested.select(
        "page_id", "url", F.coalesce("refers_to_record", "record_id").alias("holder")
    )
    captures_with_location = join_lookup(
        captures, response_locations, "holder", "left", salt_by=F.col("page_id")
    )
    schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary()}
    )

    def attach_payloads(archive: str | None, rows: Iterator[dict]) -> Iterator[dict]:
        if archive is None:
            yield from rows
            return
        fs, path = resolve_file_system(archive)
        with fs.open_input_file(path) as stream:
            for row in rows:
                stream.seek(row["offset"])
                yield {
                    **row,
                    "payload": split_header(next(read_records(stream)).block)[1],
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, rows in groupby(_rows(batches), itemgetter("archive")):
            payload_rows = attach_payloads(archive, rows)
            while chunk := list(islice(payload_rows, _ROW_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        captures_with_location.select("page_id", "url", "place.*")
        .hint("rebalance", "archive")
        .sortWithinPartitions("archive", "offset")
        .transform(
            map_batches, read_partition, "page_id long, url string, payload binary"
        )
    )


def target_uri(url: str) -> str:
    """Convert a URL to a WARC target URI, percent-encoding spaces, line breaks and non-ASCII characters."""
    return quote(url, safe=_URL_SAFE_CHARS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date. The id is deterministic so revisits can reference it."""
    uri = target_uri(capture["url"])
    date = (
        datetime.fromtimestamp(capture["seconds"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_key = f"{uri} {date} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", uri, date


def _record(page: dict, compression_level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and page["page_id"] not in (
        None,
        original["page_id"],
    )
    digest = payload_digest(payload)
    record_id, uri, date = _record_identity(page, digest)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= dict(
            zip(field_names, _record_identity(original, digest), strict=True)
        )
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Truncated": "length"}
        fields["Refers-To-Page-ID"] = original["page_id"]
    http_header = header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return compress_record(
        fields, http_header if is_revisit else http_header + payload, compression_level
    )
