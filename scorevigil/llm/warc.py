"""Write pages to WARC files, and read WARC files sequentially with integrity checks.

Tasks stream files directly through PyArrow file systems. Paths are resolved as Spark resolves them, using the
session's default file system and mounts, and must be on a ``file``, ``hdfs``, ``s3``, ``s3a`` or ``gs`` file system
accessible to all executors.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from scorevigil.functions.sql import named_columns
from scorevigil.llm.salting import auto_salted_join, salted_join
from scorevigil.llm.warc_records import (
    CorruptRecordError,
    Record,
    gzip_record,
    format_sha1_digest,
    read_records,
)
from scorevigil.locations import get_file_system, resolve_path
from scorevigil.operators.joins import replicate_rows
from scorevigil.operators.sampling import top_n_per_group
from scorevigil.storage import Folder, snapshot, store

PAGE_ID_HEADER = "Page-ID"
FILE_BYTES = 1 << 30
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BUFFER_BYTES = 4 << 20
_BATCH_RECORDS = 4096
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new or empty folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes the response
    record, and the others become revisit records that refer to it. Null ids sort last, and ties are broken by URL.
    Identical rows are deduplicated the same way. Null html is written as an empty payload, a null URL as
    ``about:blank``, and invalid URL characters are percent-encoded. Other columns are ignored.

    Payloads are deduplicated map-side before the shuffle. A task rolls over to a new file after ``file_bytes``.
    Files are staged under hidden names until all tasks finish, and only those from attempts that Spark accepted are
    committed, so retries do not duplicate records. A ``_SUCCESS`` marker is written on completion. Raises an error if
    the folder is not shared between the driver and the executors.
    """
    output_folder = Folder(pages_df.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    payloads_df = pages_df.selectExpr(
        "named_struct('unnumbered', page_id IS NULL, 'page_id', page_id, 'url', url) AS page",
        "BINARY(coalesce(html, '')) AS payload",
    ).selectExpr(
        "page", "unhex(sha1(payload)) AS digest", "length(payload) AS size", "payload"
    )
    dedup_candidates_df = payloads_df.where(f"size >= {min_revisit_bytes}")
    records_df = (
        top_n_per_group(dedup_candidates_df, ["digest"], "page", 1, "place")
        .drop("place")
        .union(_find_revisits(dedup_candidates_df))
    )
    if min_revisit_bytes > 0:
        records_df = records_df.union(payloads_df.where(f"size < {min_revisit_bytes}"))
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    root = resolve_path(pages_df.sparkSession, folder)
    write_partition = partial(
        _write_files, root, uuid.uuid4(), date, min_revisit_bytes, level, file_bytes
    )
    staged_df = store(
        records_df.mapInArrow(
            write_partition, "hidden string, name string, records bigint"
        ),
        "archive-files",
    )
    committed_df = staged_df.mapInArrow(partial(_commit_files, root), staged_df.schema)
    record_count, sample_file = committed_df.selectExpr(
        "coalesce(sum(records), 0)", "max(name)"
    ).first()
    if record_count and not output_folder.has(sample_file):
        raise FileNotFoundError(
            f"{sample_file} did not arrive in {folder}, which all executors must share"
        )
    output_folder.write_text("_SUCCESS")
    return record_count


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    strict: bool = True,
    max_record_bytes: int = 1 << 29,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` as one row per record. Files are read in parallel, each in one pass.

    Returns ``archive``, ``offset`` (of the record's gzip member), ``record_type``, ``record_id``, ``refers_to``,
    ``url``, ``payload_digest``, ``payload_bytes``, ``payload``, ``headers`` (keyed by lowercase name), and ``damage``.
    Framing and digests are always verified; if ``payloads`` is false, payloads are discarded after verification.
    In ``strict`` mode, a corrupt or oversized record fails the read. Otherwise it produces a row with only its location
    and an error message in ``damage``, and reading continues. An empty file or folder produces no rows.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    paths_df = reader.load(resolve_path(spark, path), "binaryFile").select("path")
    records_df = paths_df.mapInArrow(
        partial(_read_files, payloads, strict, max_record_bytes),
        from_arrow_schema(_RECORDS_SCHEMA),
    )
    return records_df.selectExpr(
        "archive",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS refers_to",
        "headers['warc-target-uri'] AS url",
        "headers['warc-payload-digest'] AS payload_digest",
        "payload_bytes",
        "payload",
        "headers",
        "damage",
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit, joining each revisit to the payload of the response it refers to.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``payload`` and, for
    revisits, ``original_page_id``. The last three are null if the referenced response is missing from ``records_df``.
    """
    page_id_expr = f"try_cast(headers['{PAGE_ID_HEADER.lower()}'] AS BIGINT) AS page_id"
    passthrough_cols = ["url", "record_type", "payload_digest"]
    content_expr = "struct(payload_bytes, payload) AS content"
    pages_df = records_df.where("record_type IN ('response', 'revisit')")
    pages_df = snapshot(
        pages_df.selectExpr(
            page_id_expr, *passthrough_cols, "record_id", "refers_to", content_expr
        )
    )
    responses_df = pages_df.where("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id AS refers_to", "page_id AS original_page_id", "content"
    )
    revisits_df = auto_salted_join(
        pages_df.where("record_type = 'revisit'").drop("content"),
        originals_df,
        ["refers_to"],
        "left",
    )
    restored_df = revisits_df.unionByName(responses_df, allowMissingColumns=True)
    return restored_df.select(
        "page_id", *passthrough_cols, "content.*", "original_page_id"
    )


def _find_revisits(df: DataFrame) -> DataFrame:
    """Return all rows except the first for each digest, with ``payload`` set to null."""
    page_counts_df = snapshot(
        df.groupBy("page", "digest", "size").agg(*named_columns(copies="count(*)"))
    )
    digest_groups_df = page_counts_df.groupBy("digest").agg(
        *named_columns(first="min(page)", members="sum(copies)")
    )
    duplicates_df = salted_join(
        page_counts_df,
        store(digest_groups_df.where("members > 1"), "shared-payloads"),
        ["digest"],
        "members",
    )
    revisits_df = duplicates_df.withColumn(
        "copies", expr("copies - INT(page = first)")
    ).where("copies > 0")
    return replicate_rows(revisits_df, "copies", "page").selectExpr(
        "page", "digest", "size", "BINARY(NULL) AS payload"
    )


def _write_files(
    folder: str,
    run: uuid.UUID,
    date: str,
    min_revisit_bytes: int,
    level: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    task_context, (fs, root) = TaskContext.get(), get_file_system(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    for file_index, first_row in enumerate(rows):
        file_name = f"part-{task_context.partitionId():05d}-{file_index:03d}.warc.gz"
        staging_name = f".{file_name}.{task_context.taskAttemptId()}"
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{staging_name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for record_count, row in enumerate(chain([first_row], rows), 1):
                # Derive a deduplicated response's id from its digest so that revisits in other files can refer to it.
                original_id = f"<{uuid.uuid5(run, row['digest'].hex()).urn}>"
                is_original = (
                    row["payload"] is not None and row["size"] >= min_revisit_bytes
                )
                record_id = (
                    original_id
                    if is_original
                    else f"<{uuid.uuid5(run, f'{file_name}/{record_count}').urn}>"
                )
                block = _HTTP_HEADER_TEMPLATE % row["size"] + (row["payload"] or b"")
                archive.write(
                    gzip_record(
                        _build_headers(row, record_id, original_id, date), block, level
                    )
                )
                if archive.tell() >= file_bytes:
                    break
        yield pa.record_batch(
            {"hidden": [staging_name], "name": [file_name], "records": [record_count]}
        )


def _commit_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = get_file_system(folder)
    for batch in batches:
        for file in batch.to_pylist():
            if not fs.get_file_info(f"{root}/{file['name']}").is_file:
                fs.move(f"{root}/{file['hidden']}", f"{root}/{file['name']}")
        yield batch


def _build_headers(
    row: dict, record_id: str, original_id: str, date: str
) -> dict[str, object]:
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
    }
    return {
        **(revisit_headers if row["payload"] is None else {"WARC-Type": "response"}),
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            row["page"]["url"] or "about:blank", safe=_URI_PUNCTUATION
        ),
        PAGE_ID_HEADER: row["page"]["page_id"],
        "WARC-Payload-Digest": format_sha1_digest(row["digest"]),
        "Content-Type": "application/http;msgtype=response",
    }


def _read_files(
    payloads: bool,
    strict: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = get_file_system(uri)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
            for record in read_records(archive, max_record_bytes):
                if record.damage and strict:
                    raise CorruptRecordError(
                        f"{uri} at byte {record.offset}: {record.damage}"
                    )
                rows.append(_record_to_row(uri, record, payloads))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BUFFER_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(uri: str, record: Record, payloads: bool) -> dict:
    payload_bytes = None if record.payload is None else len(record.payload)
    return {
        **vars(record),
        "archive": uri,
        "payload_bytes": payload_bytes,
        "payload": record.payload if payloads else None,
    }
