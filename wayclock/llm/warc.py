"""Write web pages to WARC archives and read archives in parallel.

An archive has no index, and a payload may contain bytes that look like a record, or even a whole archive. Each
task therefore scans one byte range and emits every *candidate* record with the offset of its successor. Only
candidates reachable from the start of the file through the successor chain are real records. The chain is resolved
by pointer jumping, first within each range and then across ranges, in a logarithmic number of joins.

Tasks open files through ``pyarrow.fs``, so a folder can be on any file system that both Arrow and Spark support.
"""

import base64
import functools
import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    nullif,
    octet_length,
    sequence,
    sha1,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wayclock.llm.texts import sanitize_text
from wayclock.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    InvalidRecordError,
    format_record,
    extract_http_payload,
    read_record,
)
from wayclock.operators.skew import as_lookup
from wayclock.session import get_target_parallelism
from wayclock.sources.storage import make_folder, materialize, qualified_uri

PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    fetched_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Each task writes one archive. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id gets a response record and the others get revisit records that refer to it. Rows tied for
    that id all get a response record. A null html becomes an empty payload, a null id ranks lowest, and a null url
    becomes ``about:blank``. Other columns are ignored. The folder must not already contain archives.
    """
    spark = pages.sparkSession
    make_folder(spark, folder)
    if not _list_archives(spark, folder).isEmpty():
        raise FileExistsError(f"{folder} already holds archives")
    uri = qualified_uri(spark, folder)
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payload = sanitize_text("html").cast("binary")
    rows = pages.select(
        "page_id", sanitize_text("url").alias("url"), payload.alias("payload")
    )
    rows = rows.withColumns(
        {"sha1": unhex(sha1("payload")), "n_bytes": octet_length("payload")}
    )
    originals = (
        rows.where(col("n_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("n_pages"))
        .where(col("n_pages") > 1)
    )
    rows = rows.join(as_lookup(originals.drop("n_pages")), "sha1", "left")
    rows = rows.withColumn("original", nullif("original", "page_id"))
    rows = rows.withColumn("payload", when(col("original").isNull(), col("payload")))

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(row, date, compress)
            for batch in batches
            for row in batch.to_pylist()
        )
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
        if (first := next(records, None)) is not None:
            yield pa.record_batch(
                {
                    "n_records": [
                        _write_archive_atomically(
                            uri, filename, itertools.chain([first], records)
                        )
                    ]
                }
            )

    return (
        rows.mapInArrow(write_archive, "n_records bigint")
        .agg(F.sum("n_records"))
        .first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Each row has the record's ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to_id``, ``page_id``,
    ``url`` and stored ``payload``. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the
    bytes actually read. To prevent silent data loss, the job fails if an archive's record chain breaks before
    the end of the file.
    """
    starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = _list_archives(spark, folder).select(
        "path", "length", starts.alias("start")
    )
    candidates = materialize(
        _repartition_work(ranges).mapInArrow(
            functools.partial(_scan_ranges, range_bytes=range_bytes),
            "path string, length bigint, offset bigint, successor bigint, exit bigint",
        )
    )
    entries = candidates.join(
        _find_entry_offsets(_list_archives(spark, folder), candidates),
        ["path", "offset"],
        "right",
    )
    record_ranges = _repartition_work(entries.select("path", "offset", "exit"))
    return record_ranges.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add the response's page id as ``refers_to``.

    Only the payload columns present in ``records`` are filled; they are null if the response is missing.
    """
    payload_columns = [name for name in PAYLOAD_COLUMNS if name in records.columns]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit).select(
        col("record_id").alias("refers_to_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    # Materialize this side of the join so Spark can split partitions skewed by a very common payload.
    originals = materialize(responses.dropDuplicates(["refers_to_id"]))
    revisits = (
        records.where(is_revisit)
        .drop(*payload_columns)
        .join(originals, "refers_to_id", "left")
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _format_page_record(row: dict, date: str, compress: bool) -> bytes:
    digest = base64.b32encode(row["sha1"]).decode()
    is_revisit = row["original"] is not None

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'sha1:{digest}#{page_id}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] or "about:blank",
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(row["original"]),
        }
    return format_record(
        fields,
        _HTTP_HEADER_TEMPLATE % row["n_bytes"] + (row["payload"] or b""),
        compress,
    )


def _write_archive_atomically(
    folder_uri: str, filename: str, records: Iterator[bytes]
) -> int:
    """Write to a hidden temporary file and rename it, so a failed or retried task leaves no partial archive."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.part"
    n_records = 0
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for n_records, record in enumerate(records, 1):
            file.write(record)
    file_system.move(temp_path, f"{folder}/{filename}")
    return n_records


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.where(col("length") > 0).select(
        col("_metadata.file_path").alias("path"), "length"
    )


def _repartition_work(ranges: DataFrame) -> DataFrame:
    """Distribute byte ranges across tasks.

    Each row represents megabytes of a file, but the rows are so small that Spark would put them all in one task.
    """
    return ranges.repartition(
        get_target_parallelism(ranges.sparkSession), xxhash64(*ranges.columns)
    )


def _open_archive(path: str) -> io.BufferedReader:
    file_system, location = FileSystem.from_uri(path)
    return io.BufferedReader(file_system.open_input_file(location), 1 << 20)


def _scan_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        magic, links = GZIP_MAGIC if row["path"].endswith(".gz") else PLAIN_MAGIC, []
        with _open_archive(row["path"]) as file:
            file.seek(row["start"])
            for match in re.finditer(
                re.escape(magic), file.read(range_bytes + len(magic) - 1)
            ):
                offset = row["start"] + match.start()
                try:
                    links.append(
                        (offset, read_record(file, offset, with_block=False)[2])
                    )
                except InvalidRecordError:
                    continue
        if links:
            offsets, successors = np.array(links).T
            chains = {
                "offset": offsets,
                "successor": successors,
                "exit": _find_exit_offsets(offsets, successors),
            }
            yield pa.record_batch(
                {name: [row[name]] * len(links) for name in ("path", "length")} | chains
            )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the first offset in its chain that is not a candidate in the same range."""
    successor_indices = np.searchsorted(offsets, successors)
    jumps = np.where(
        offsets.take(successor_indices, mode="clip") == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    while (jumps != jumps[jumps]).any():
        jumps = jumps[jumps]
    return successors[jumps]


def _find_entry_offsets(archives: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the offsets where the record chain from the start of each file enters a range or breaks."""
    reachable = archives.select("path", lit(0).cast("bigint").alias("offset"))
    edges = candidates.where(col("exit") < col("length")).select(
        "path", "offset", "exit"
    )
    targets = reachable.union(edges.select("path", "exit")).distinct()
    jumps = materialize(edges.join(targets, ["path", "offset"], "left_semi"))
    while not jumps.isEmpty():
        reachable = materialize(
            reachable.union(
                reachable.join(jumps, ["path", "offset"]).select("path", "exit")
            )
        )
        two_hop_jumps = jumps.join(
            jumps.toDF("path", "exit", "beyond"), ["path", "exit"]
        )
        jumps = materialize(
            two_hop_jumps.select("path", "offset", col("beyond").alias("exit"))
        )
    return reachable


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record_range in (row for batch in batches for row in batch.to_pylist()):
        path = record_range["path"]
        offset = record_range["offset"]
        records = []
        if record_range["exit"] is None:
            raise InvalidRecordError(
                f"{unquote(path)} is damaged: no record begins at byte {offset}"
            )
        with _open_archive(path) as file:
            while offset < record_range["exit"]:
                fields, block, end = read_record(file, offset)
                records.append(
                    {"path": path, "offset": offset} | _parse_record(fields, block)
                )
                offset = end
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    payload = (
        extract_http_payload(block)
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    page_id = fields.get("warc-page-id", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
