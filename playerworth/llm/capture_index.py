"""Build an index of captures across WARC archives, ordered by URL key and timestamp, using an external merge sort.

Each archive is read once, and its captures are sorted locally into runs. Keys sampled from the runs range-partition
the key space into shards of roughly equal size. Each shard receives a sorted slice of every run and merges the slices
with a loser tree. The sort key ends with the archive and offset, so even a single URL's history can span shards.
"""

import io
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playerworth.llm.arrays import sizes_to_offsets
from playerworth.llm.loser_tree import merge_sorted
from playerworth.llm.storage import resolve_file_system, write_scratch_table
from playerworth.llm.tasks import map_batches
from playerworth.llm.warc import RESPONSE, REVISIT, target_uri
from playerworth.llm.warc_records import (
    Record,
    WarcError,
    payload_digest,
    read_records,
    split_header,
)

CAPTURES_PER_RUN = 20_000
CAPTURES_PER_SHARD = 50_000

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "record_id": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
_SORT_KEY_FIELDS = ("url_key", "timestamp", "record_id", "archive", "offset")
_RUN_SCHEMA = pa.schema({"captures": pa.list_(pa.struct(_CAPTURE_SCHEMA))})
_SLICE_SCHEMA = _RUN_SCHEMA.append(pa.field("shard", pa.int32()))
_MERGED_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("position", pa.int64()), *_CAPTURE_SCHEMA]
)
_KEYS_SAMPLED_PER_SHARD = 64
_URL_PATTERN = re.compile(
    r"[^:/?#]*://(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)(?::(?:80|443)|(:\d+))?(?=[/?#]|\Z)/?([^#]*)"
)


def url_key(url: str) -> str:
    """Lowercase the URL and reverse its host, e.g. `com,example,blog)/path?query`, so a site's URLs sort together.

    Strips the scheme, user info, leading `www.`, default port and fragment. Input without `://` is only
    lowercased.
    """
    if not (match := _URL_PATTERN.match(url.lower())):
        return url.lower()
    host, port, path_and_query = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"


def build_sorted_runs(
    archives: DataFrame, captures_per_run: int = CAPTURES_PER_RUN
) -> DataFrame:
    """Read the files in the `archive` column and write their response and revisit records as locally sorted runs.

    Each response payload is validated against its digest, and corrupt data raises `WarcError`. Other record types
    are skipped. Null paths are dropped, and duplicate paths are read once.
    """

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            fs, path = resolve_file_system(archive)
            with fs.open_input_file(path) as file:
                records = read_records(io.BufferedReader(file, 1 << 20))
                captures = (
                    _parse_capture(archive, record)
                    for record in records
                    if _is_capture(record)
                )
                while run := sorted(islice(captures, captures_per_run), key=_sort_key):
                    yield pa.record_batch([[run]], schema=_RUN_SCHEMA)

    paths = archives.select("archive").dropna().distinct()
    runs = paths.repartition(max(paths.count(), 1)).transform(
        map_batches, scan_archives, from_arrow_schema(_RUN_SCHEMA)
    )
    return write_scratch_table(runs, "capture-runs")


def merge_runs(
    runs: DataFrame, captures_per_shard: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Merge sorted runs into one row per capture, with the global order given by `shard` and then `position`.

    In that order, each URL's captures appear oldest first. Ties are broken by record id, archive and offset, and
    duplicate records are preserved. Empty input produces no rows.
    """
    spark = runs.sparkSession
    num_captures = runs.agg(F.sum(F.size("captures.offset"))).first()[0] or 0
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_captures / captures_per_shard),
    )
    bounds = spark.sparkContext.broadcast(
        _compute_shard_bounds(runs, num_captures, num_shards)
    )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row.values for batch in batches for row in batch["captures"]):
            keys = zip(
                *(run.field(name).to_pylist() for name in _SORT_KEY_FIELDS), strict=True
            )
            shard_ids, starts = np.unique(
                [bisect_right(bounds.value, key) for key in keys], return_index=True
            )
            slices = pa.ListArray.from_arrays([*starts.tolist(), len(run)], run)
            yield pa.record_batch([slices, shard_ids], schema=_SLICE_SCHEMA)

    def merge_shard(key: tuple, slices: pa.Table) -> pa.Table:
        captures = slices["captures"].combine_chunks()
        flattened = pa.Table.from_struct_array(captures.flatten())
        keys = list(
            zip(
                *(flattened[name].to_pylist() for name in _SORT_KEY_FIELDS), strict=True
            )
        )
        spans = pairwise(sizes_to_offsets(captures.value_lengths().to_numpy()).tolist())
        order = list(
            merge_sorted(
                [range(start, stop) for start, stop in spans], keys.__getitem__
            )
        )
        shard_ids = np.full(len(order), key[0].as_py())
        return pa.table(
            [shard_ids, np.arange(len(order)), *flattened.take(order).columns],
            schema=_MERGED_SCHEMA,
        )

    slices = runs.select("captures").transform(
        map_batches, split_runs, from_arrow_schema(_SLICE_SCHEMA)
    )
    return (
        slices.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_shard, from_arrow_schema(_MERGED_SCHEMA))
    )


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures matching the normalized URL, oldest first. Stored shards are pruned by key range."""
    return index.where(F.col("url_key") == url_key(target_uri(url))).orderBy(
        "shard", "position"
    )


def _compute_shard_bounds(
    runs: DataFrame, num_captures: int, num_shards: int
) -> list[tuple]:
    """Return the lower bound of every shard except the first. Bounds affect only shard balance, not sort order."""
    step = max(1, num_captures // (num_shards * _KEYS_SAMPLED_PER_SHARD))
    sample = (
        runs.select(F.inline("captures"))
        .select(*_SORT_KEY_FIELDS)
        .where(F.pmod(F.xxhash64(*_SORT_KEY_FIELDS), F.lit(step)) == 0)
    )
    partitioned = sample.repartitionByRange(num_shards, *_SORT_KEY_FIELDS).select(
        F.spark_partition_id().alias("shard"), *_SORT_KEY_FIELDS
    )
    min_keys = partitioned.groupBy("shard").agg(
        F.min(F.struct(*_SORT_KEY_FIELDS)).alias("key")
    )
    return sorted(tuple(row["key"]) for row in min_keys.collect())[1:]


def _sort_key(capture: dict) -> tuple:
    return tuple(capture[name] for name in _SORT_KEY_FIELDS)


def _is_capture(record: Record) -> bool:
    return record.fields.get("warc-type") in (RESPONSE, REVISIT)


def _parse_capture(archive: str, record: Record) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if re.fullmatch(r"-?[0-9]+", text or "") else None

    fields = record.fields
    http_headers, payload = split_header(record.block)
    expected_digest = fields.get("warc-payload-digest", "")
    size = parse_int(http_headers.get("content-length"))
    digest = expected_digest.removeprefix("sha1:")
    if fields["warc-type"] == RESPONSE:
        size = len(payload)
        digest = payload_digest(payload)
        if expected_digest.startswith("sha1:") and expected_digest != f"sha1:{digest}":
            raise WarcError(
                f"the payload at byte {record.offset} of {archive} does not match its digest"
            )
    url = fields.get("warc-target-uri", "")
    return {
        "url_key": url_key(url),
        "timestamp": re.sub(r"\D", "", fields.get("warc-date", ""))[:14],
        "record_id": fields.get("warc-record-id", ""),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "url": url,
        "page_id": parse_int(fields.get("page-id")),
        "record_type": fields["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }
