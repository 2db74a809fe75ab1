"""Write WARC archives, convert single-stream gzip files to a seekable format, and read records by offset.

An archive compressed as one gzip stream is not splittable. :func:`normalise` decompresses it once, rewrites each
record as a separate gzip member, and stores the offsets in a sidecar index so that tasks can read it in parallel.

Payloads are streamed between files and never shuffled; Spark moves only names, digests and offsets. Folders must be on
storage shared by all executors and supported by Arrow: a mounted disk, HDFS, S3 or Google Cloud Storage.
"""

import gzip
import io
import json
import posixpath
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.pandas.types import from_arrow_schema

from millpond.files import Files
from millpond.llm.arrays import slice_by_bytes
from millpond.llm.staging import Staging
from millpond.llm.warc_format import Record, new_file, open_file, read_records

_SUFFIX = ".warc.gz"
_INDEX_SUFFIX = ".idx"
_GZIP_WINDOW = 31
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 20

_CAPTURES = pa.schema(
    dict.fromkeys(("archive", "record_id", "uri", "date", "digest"), pa.string())
    | dict.fromkeys(("page_id", "n_bytes"), pa.int64())
)
# Maps each output column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "page_id": "page-id",
}
_RECORDS = pa.schema(dict.fromkeys(_FIELDS, pa.string()) | {"payload": pa.binary()})


def write_archives(
    pages: DataFrame, folder: str, staging: Staging, *, archive_bytes: int = 256 << 20
) -> DataFrame:
    """Write each row's ``page_id``, ``url`` and ``html`` as a response to single-stream gzip archives in a new folder.

    Each archive holds about ``archive_bytes`` before compression. Returns one row per capture: ``archive``,
    ``record_id``, ``uri``, ``date``, ``page_id``, and the payload's ``digest`` and ``n_bytes``.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and whitespace in URLs is escaped.
    Rows with a null or duplicate id each get a record. Other columns are ignored, and empty input writes no archive.
    """
    folder = _make_new_folder(staging.spark, folder)
    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(coalesce(html, '')) AS html",
    )
    write = partial(
        _write_partition,
        folder,
        datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        archive_bytes,
    )
    return staging.save(df.mapInArrow(write, from_arrow_schema(_CAPTURES)))


def find_revisits(
    captures: DataFrame, staging: Staging, *, min_bytes: int = 100
) -> DataFrame:
    """Return the ``archive`` and ``record_id`` of captures with a duplicate payload of at least ``min_bytes``.

    ``original`` is the capture with the smallest page id; null ids sort last, and ties are broken by record id.
    """
    candidates = captures.where(col("n_bytes") >= min_bytes)
    original_expr = "min_by(struct(record_id, uri, date), struct(page_id IS NULL, page_id, record_id)) AS original"
    originals = (
        candidates.groupBy("digest")
        .agg(expr(original_expr), count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = candidates.join(staging.save(originals), "digest").where(
        "record_id <> original.record_id"
    )
    return duplicates.select("archive", "record_id", "original")


def normalise(
    archives: DataFrame,
    folder: str,
    staging: Staging,
    *,
    revisits: DataFrame | None = None,
    level: int = 6,
) -> DataFrame:
    """Rewrite each distinct ``archive`` URI to a new folder, with one gzip member per record and a sidecar index.

    Records are copied unchanged, except that ``revisits`` from :func:`find_revisits` have their payload removed. Each
    archive is streamed record by record in one task and may have any number of gzip members. A corrupt archive fails
    the job and leaves no file at its output path. Null URIs are skipped. Returns each ``source`` with its new
    ``archive`` and ``n_records``.
    """
    folder = _make_new_folder(staging.spark, folder)
    sources = staging.save(archives.select("archive").dropna().distinct())
    n_tasks = max(1, sources.count())
    if revisits is not None:
        per_archive = revisits.groupBy("archive").agg(
            expr("collect_list(struct(record_id, original)) AS revisits")
        )
        sources = sources.join(per_archive, "archive", "left")
    rewrite = partial(_normalise_partition, folder, level)
    return staging.save(
        sources.repartition(n_tasks).mapInArrow(
            rewrite, "source string, archive string, n_records bigint"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: ``file``, ``offset``, ``length``, ``record_id``, ``type`` and ``uri``."""
    schema = "file string, offset bigint, length bigint, record_id string, type string, uri string"
    return spark.read.schema(schema).json(
        folder, pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_indexed(index: DataFrame, folder: str, staging: Staging) -> DataFrame:
    """Read the records referenced by rows of :func:`read_index`, decompressing each independently.

    The columns are ``record_id``, ``record_type``, ``uri``, ``date``, ``refers_to`` (a record id), ``page_id`` and
    ``payload``, which is empty for revisits. Missing fields are null.
    """
    members = index.selectExpr(
        "file", f"offset DIV {_READ_CHUNK_BYTES} AS stretch", "offset", "length"
    )
    sorted_members = staging.spread(members, "file", "stretch").sortWithinPartitions(
        "file", "offset"
    )
    read = partial(_read_members, Files(staging.spark, folder).qualified(folder))
    records = sorted_members.mapInArrow(read, from_arrow_schema(_RECORDS))
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def _make_new_folder(spark: SparkSession, folder: str) -> str:
    fs = Files(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return fs.qualified(folder)


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in slice_by_bytes(batch, "html")
        for page in chunk.to_pylist()
    )
    for archive_number, first_page in enumerate(pages):
        archive = f"{folder}/part-{TaskContext.get().partitionId():05}-{archive_number:03}{_SUFFIX}"
        for captures in batched(
            _write_archive(archive, chain([first_page], pages), date, archive_bytes),
            4096,
        ):
            yield pa.record_batch([*map(list, zip(*captures))], _CAPTURES)


def _write_archive(
    archive: str, pages: Iterator[dict], date: str, archive_bytes: int
) -> Iterator[tuple]:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
    uncompressed_bytes = 0
    with new_file(archive) as stream:
        for page in pages:
            payload, digest = page["html"], sha256(page["html"]).hexdigest()
            record_id = (
                f"<{uuid5(NAMESPACE_URL, f'{archive}#{uncompressed_bytes}').urn}>"
            )
            uri = quote(page["url"] or "about:blank", safe=string.punctuation)
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                "WARC-Target-URI": uri,
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Page-ID": page["page_id"],
                "Content-Type": "application/http; msgtype=response",
            }
            record = bytes(Record.of(fields, _HTTP_HEAD % len(payload) + payload))
            stream.write(compressor.compress(record))
            uncompressed_bytes += len(record)
            yield archive, record_id, uri, date, digest, page["page_id"], len(payload)
            if uncompressed_bytes >= archive_bytes:
                break
        stream.write(compressor.flush())


def _normalise_partition(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            source = row["archive"]
            # Prefix a hash of the URI because archives from different folders may have the same name.
            file_name = f"{sha256(source.encode()).hexdigest()[:16]}-{posixpath.basename(source)}"
            originals = {
                revisit["record_id"]: revisit["original"]
                for revisit in row.get("revisits") or ()
            }
            try:
                n_records = _rewrite(source, folder, file_name, originals, level)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                raise ValueError(f"{source} is damaged: {exc}") from exc
            yield pa.record_batch(
                {
                    "source": [source],
                    "archive": [f"{folder}/{file_name}"],
                    "n_records": [n_records],
                }
            )


def _rewrite(
    source: str, folder: str, file_name: str, originals: dict[str, dict], level: int
) -> int:
    offset = n_records = 0
    # The index is closed last, so it only becomes visible once its archive exists.
    with (
        new_file(f"{folder}/{file_name}{_INDEX_SUFFIX}") as index,
        new_file(f"{folder}/{file_name}") as archive,
        open_file(source) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed,
    ):
        for record in read_records(decompressed):
            if original := originals.get(record.fields.get("warc-record-id")):
                record = _as_revisit(record, original)
            length = archive.write(zlib.compress(bytes(record), level, _GZIP_WINDOW))
            entry = {
                "file": file_name,
                "offset": offset,
                "length": length,
                "record_id": record.fields.get("warc-record-id"),
                "type": record.fields.get("warc-type"),
                "uri": record.fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            offset, n_records = offset + length, n_records + 1
    return n_records


def _as_revisit(response: Record, original: dict) -> Record:
    copied_fields = (
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Payload-Digest",
        "Page-ID",
        "Content-Type",
    )
    fields = {
        "WARC-Type": "revisit",
        **{name: response.fields.get(name.lower()) for name in copied_fields},
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return Record.of(fields, response.block[: response.payload_start])


def _read_members(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read gzip members, using one range request for all members that start in the same chunk of a file."""
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (file_name, _), chunk_entries in groupby(
        entries, itemgetter("file", "stretch")
    ):
        byte_ranges = [
            (entry["offset"], entry["offset"] + entry["length"])
            for entry in chunk_entries
        ]
        base = byte_ranges[0][0]
        with open_file(f"{folder}/{file_name}") as archive:
            data = archive.read_at(byte_ranges[-1][1] - base, base)
        rows, buffered_bytes = [], 0
        for start, end in byte_ranges:
            (record,) = read_records(
                io.BytesIO(
                    zlib.decompress(data[start - base : end - base], _GZIP_WINDOW)
                )
            )
            rows.append(
                (
                    *map(record.fields.get, _FIELDS.values()),
                    record.block[record.payload_start :],
                )
            )
            buffered_bytes += len(record.block)
            if buffered_bytes >= 8 * _READ_CHUNK_BYTES or end == byte_ranges[-1][1]:
                yield pa.record_batch([*map(list, zip(*rows))], _RECORDS)
                rows, buffered_bytes = [], 0
