"""Write web pages to WARC archives and read archives into DataFrames.

Tasks stream the archives directly, so they can be on any filesystem that PyArrow supports and all
executors can access. Each archive is written or read by a single task, one record at a time.
"""

import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, regexp_extract, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.batches import BATCH_BYTES, with_small_arrow_batches
from tillwise.llm.documents import text_or_empty
from tillwise.llm.warc_records import (
    encode_record,
    encode_header_block,
    read_records,
    format_sha1_digest,
)
from tillwise.scaling.joins import join_lookup
from tillwise.scratch import hadoop_path, materialize

_BUFFER_BYTES = 2**22
_RECORD_OVERHEAD_BYTES = 2**11
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new archives in ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. Returns the ``archive`` each task
    wrote and its number of ``records``. An archive is moved to its final path only once complete,
    and a retried task overwrites its own output. Existing files are not modified.

    Null html is written as an empty payload, and pages are never truncated. A null or empty URL
    becomes ``about:blank``, and characters that are invalid in a header are percent-encoded.
    Duplicate rows each get a record of the same type. A page with a null id is always a response.
    """
    file_system, path = hadoop_path(pages.sparkSession, folder)
    file_system.mkdirs(path)
    folder_uri = file_system.makeQualified(path).toUri().toASCIIString()
    run_id = uuid.uuid4().hex
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if (first_row := next(rows, None)) is None:
            return
        task = TaskContext.get()
        arrow_fs, root = _resolve_filesystem(folder_uri)
        file_name = f"pages-{run_id}-{task.partitionId():05d}.warc.gz"
        temp_path = f"{root}/.{file_name}.{task.taskAttemptId()}"
        with arrow_fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
            for count, page in enumerate(chain([first_row], rows), start=1):
                archive.write(_encode_page_record(page, run_id, date, level))
        arrow_fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"archive": [f"{folder_uri}/{file_name}"], "records": [count]}
        )

    prepared_pages = with_small_arrow_batches(
        _with_revisit_references(pages, min_revisit_bytes)
    )
    return materialize(
        prepared_pages.mapInArrow(write_partition, "archive string, records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the URI of every ``archive`` under ``folder``."""
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return files.select(col("_metadata.file_path").alias("archive"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each distinct ``archive`` into one row per record, verifying framing and digests.

    Returns ``archive``, ``offset``, ``headers``, ``http_headers``, ``payload`` and ``problem``,
    plus the derived ``record_type``, ``url``, ``payload_digest`` and ``payload_bytes``. The last
    two describe the full payload, even for a revisit. Records written by :func:`write_archives`
    also have a ``page_id``, and their revisits have the referenced id in ``refers_to``.

    Corrupt records never fail the job: the error is reported in ``problem`` and reading continues.
    An empty archive produces no rows, and null URIs are skipped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                yield from _read_record_batches(archive)

    def get_header(name: str) -> Column:
        return col("headers")[name]

    def parse_page_id(record_id: Column) -> Column:
        return regexp_extract(record_id, r"^<urn:page:\w+:(-?\d+)>$", 1).try_cast(
            "long"
        )

    archives = archives.select("archive").dropna().distinct()
    records = archives.repartition(max(archives.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    is_revisit = get_header("warc-type") == "revisit"
    content_length = col("http_headers")["content-length"].try_cast("long")
    return records.withColumns(
        {
            "record_type": get_header("warc-type"),
            "url": get_header("warc-target-uri"),
            "payload_digest": get_header("warc-payload-digest"),
            "payload_bytes": when(is_revisit, content_length).otherwise(
                length("payload")
            ),
            "page_id": parse_page_id(get_header("warc-record-id")),
            "refers_to": parse_page_id(get_header("warc-refers-to")),
        }
    )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``refers_to`` id of duplicate pages, grouping by digest rather than by payload."""
    pages = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    duplicate_digests = materialize(
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return join_lookup(
        pages, duplicate_digests, ["digest"], spread_by=["page_id"]
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id < response_id, response_id, NULL) AS refers_to",
    )


def _encode_page_record(page: dict, run_id: str, date: str, level: int) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<urn:page:{run_id}:{page_id}>"
        )

    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(payload).digest()),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["refers_to"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = encode_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return encode_record(
        fields, http_headers if is_revisit else http_headers + payload, level
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Spark URI, mapping the s3a scheme to s3."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _read_record_batches(archive: str) -> Iterator[pa.RecordBatch]:
    arrow_fs, path = _resolve_filesystem(archive)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(arrow_fs.open_input_file(path), _BUFFER_BYTES) as stream:
        for offset, record in read_records(stream):
            rows.append({"archive": archive, "offset": offset, **record._asdict()})
            buffered_bytes += len(record.payload or b"") + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
