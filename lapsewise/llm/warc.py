"""Read and write web archives (WARC 1.1, ISO 28500) with payload deduplication.

Only headers are shuffled to find revisits: they are grouped by payload digest, and the page with the smallest id
becomes the ``response`` while the others become ``revisit`` records that reference it. Each task then writes one
archive, with new headers and one gzip member per record. Reading joins the revisits back to their responses.

A null payload is written as empty, and a null URL as ``about:blank``. Rows with a null id are dropped. Duplicate rows
produce duplicate records of the same type. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewise.llm.groups import with_group_min
from lapsewise.operators.joins import join_lookup, join_salted
from lapsewise.operators.skew import shuffle_partitions
from lapsewise.sources.files import list_names
from lapsewise.sources.scratch import materialize

# For smaller payloads, a revisit record would be longer than the response.
MIN_REVISIT_BYTES = 100

# The profile that the standard defines for revisits of an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 31
_BATCH_BYTES = 2**23
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one record per page to a new or empty directory, and return each archive's ``path`` and ``records`` count.

    The directory must be accessible to PyArrow on every executor. Each archive is written to a temporary file per task
    attempt and then renamed, so a retried task replaces the whole file. ``captured_at`` defaults to now.
    """
    if list_names(pages.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(url_col), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "key", F.concat_ws(" ", "id", "digest")
    )
    records = join_lookup(
        captures,
        materialize(_find_revisits(captures, min_revisit_bytes)),
        "key",
        "left",
    ).drop("key")
    return materialize(
        records.mapInArrow(
            lambda batches: _write_archive(batches, output_dir, date),
            "path string, records long",
        )
    )


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the plain or gzipped files listed in the ``path`` column.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record``, ``payload_digest``,
    ``payload_bytes`` and ``payload``. The last three come from the bytes read, and are null for a revisit. If
    ``payloads`` is false, only each payload's digest and size are returned. A corrupt archive raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, fs_path = _resolve_filesystem(path)
            with io.BufferedReader(fs.open_input_stream(fs_path), 2**20) as stream:
                for record in _parse_records(stream):
                    records.append(record if payloads else record | {"payload": None})
                    buffered_bytes += 2**10 + (record["payload_bytes"] or 0)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    num_tasks = min(
        max(archives.count(), 1), 4 * shuffle_partitions(archives.sparkSession)
    )
    return (
        archives.select("path")
        .repartition(num_tasks)
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, digest and size from its response, whose page id is added as ``refers_to``.

    These columns stay null if the response is missing from ``records``.
    """
    records = materialize(records)
    payload_cols = ["payload_digest", "payload_bytes", "payload"]
    responses, revisits = (
        records.where(F.col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    resolved = join_salted(
        revisits.drop(*payload_cols),
        originals.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``key`` of each capture with a duplicate payload to its ``original_id`` and ``original_url``."""
    headers = materialize(
        captures.where(F.octet_length("payload") >= min_bytes).select(
            "id", "url", "digest"
        )
    )
    with_original = with_group_min(
        headers.select("digest", F.struct("id", "url").alias("page")), "digest", "page"
    )
    return (
        with_original.where("page.id > smallest.id")
        .select(
            F.concat_ws(" ", "page.id", "digest").alias("key"),
            F.col("smallest.id").alias("original_id"),
            F.col("smallest.url").alias("original_url"),
        )
        .distinct()
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _write_archive(
    batches: Iterator[pa.RecordBatch], output_dir: str, date: str
) -> Iterator[pa.RecordBatch]:
    captures = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first := next(captures, None)) is None:
        return
    context = TaskContext.get()
    name = f"part-{context.partitionId():05d}.warc.gz"
    fs, fs_path = _resolve_filesystem(output_dir)
    fs.create_dir(fs_path)
    temp_path = posixpath.join(fs_path, f".{name}.{context.taskAttemptId()}.open")
    record_count = 0
    with fs.open_output_stream(temp_path) as archive:
        fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        archive.write(
            _build_gzip_record(
                "warcinfo",
                _record_id(date, output_dir, name),
                date,
                fields,
                b"software: lapsewise\r\n",
            )
        )
        for capture in chain([first], captures):
            archive.write(_serialize_capture(capture, date))
            record_count += 1
    fs.move(temp_path, posixpath.join(fs_path, name))
    yield pa.record_batch(
        {"path": [posixpath.join(output_dir, name)], "records": [record_count]}
    )


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_capture(capture: dict[str, Any], date: str) -> bytes:
    http_header = _HTTP_HEADER % len(capture["payload"])
    record_id = _record_id(date, capture["id"], capture["digest"])
    fields = {
        "WARC-Target-URI": quote(capture["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Page-ID": capture["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if capture["original_id"] is None:
        return _build_gzip_record(
            "response", record_id, date, fields, http_header + capture["payload"]
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, capture["original_id"], capture["digest"]),
        "WARC-Refers-To-Target-URI": quote(
            capture["original_url"], safe=string.punctuation
        ),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_gzip_record("revisit", record_id, date, fields, http_header)


def _build_gzip_record(
    kind: str, record_id: str, date: str, fields: dict[str, Any], block: bytes
) -> bytes:
    header = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return zlib.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", wbits=_GZIP_WBITS
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("a WARC record is cut short")
        if (kind := fields.get("warc-type")) not in ("response", "revisit"):
            continue
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = (
            None
            if kind == "revisit"
            else block.partition(b"\r\n\r\n")[2] if is_http else block
        )
        yield {
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "record_type": kind,
            "record_id": fields.get("warc-record-id"),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_digest": (
                None if payload is None else hashlib.sha256(payload).hexdigest()
            ),
            "payload_bytes": None if payload is None else len(payload),
            "payload": payload,
        }
