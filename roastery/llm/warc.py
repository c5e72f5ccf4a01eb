"""Web archives (WARC): pages are written as records by Spark's text writer and read by a Python data source.

The reader plans partitions from file sizes, parses headers first and skips the
payload of every record that a pushed predicate rules out.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

#: Small files share a partition up to this size; a larger file is one partition.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
#: Columns that come from one header field each.
FIELDS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "captured_at": "warc-date",
          "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "payload_length": "warc-payload-length"}
_SCHEMA = pa.schema([*((name, pa.string()) for name in FIELDS), ("payload", pa.binary())])
_LINE = "\r\n"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of bytes or of a text's UTF-8 bytes."""
    digest = F.sha1(data)  # 40 hex digits; five of them make four base32 digits
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, page_id: str, payload: str, min_bytes: int) -> DataFrame:
    """Add payload_digest and original: the largest id with an equal payload, or null if the page is that one.

    Payloads under ``min_bytes`` are never shared. Ids of a digest are combined
    before the shuffle; the join splits a digest that many pages share.
    """
    pages = pages.withColumn("payload_digest", base32_sha1(F.col(payload)))
    firsts = (pages.where(F.octet_length(payload) >= min_bytes).groupBy("payload_digest")
              .agg(F.max(page_id).alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    shared = (F.octet_length(payload) >= min_bytes) & ~F.col("_last").eqNullSafe(F.col(page_id))
    return pages.join(firsts, "payload_digest", "left").withColumn("original", F.when(shared, F.col("_last"))).drop("_last")


def write_warc(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
               captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write one record per page: a response with the page in UTF-8, or a revisit of the page that holds the same payload.

    A ``compression`` of ``none`` takes several times the space, but lets
    readers jump over unwanted payloads instead of unpacking them.

    A null page has an empty payload, a null address an empty target. White
    space and control characters in an address are percent-encoded as %20.
    """
    pages = pages.select(F.col(page_id).alias("id"), F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"), F.lit("")).alias("url"),
                         F.coalesce(html, F.lit("")).alias("payload"))
    pages = with_revisits(pages, "id", "payload", min_revisit_bytes)
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), size, F.lit(_LINE * 2))
    revisit = F.col("original").isNotNull()
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, "payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    fields = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
              F.concat(F.lit("WARC-Record-ID: "), name("id")), F.concat(F.lit("WARC-Target-URI: "), "url"), F.lit(f"WARC-Date: {captured_at}"),
              F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"), F.concat(F.lit("WARC-Payload-Length: "), size),
              F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("original"))),
              F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
              F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    record = F.concat(F.concat_ws(_LINE, *fields), F.lit(_LINE * 2), block)
    pages.select(record.alias("value")).write.text(path, compression=compression, lineSep=_LINE * 2)


@dataclass
class Files(InputPartition):
    paths: list[str]


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    path = re.sub("^s3[an]:", "s3:", path)
    return pafs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)


class WarcReader(DataSourceReader):
    """Reads the archives below a path; equality predicates on header columns are checked before a payload is read."""

    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            name = one.attribute[0] if hasattr(one, "attribute") and len(one.attribute) == 1 else None
            if name in FIELDS and isinstance(one, (EqualTo, In)):
                values = set(one.value) if isinstance(one, In) else {one.value}
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (isinstance(one, IsNotNull) and name in self.wanted):
                yield one

    def partitions(self) -> list[Files]:
        system, path = _open(self.path)
        info = system.get_file_info(path)
        found = system.get_file_info(pafs.FileSelector(path, recursive=True)) if info.type == pafs.FileType.Directory else [info]
        parts, held = [], 0
        for file in sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if not parts or held + file.size > PARTITION_BYTES:
                parts.append(Files([]))
                held = 0
            parts[-1].paths.append(file.path)
            held += file.size
        return parts

    def _records(self, file: io.BufferedIOBase) -> Iterator[tuple]:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {line[:40]!r}")
            fields = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            length, row = int(fields["content-length"]), tuple(fields.get(f) for f in FIELDS.values())
            if any(value not in self.wanted[name] for name, value in zip(FIELDS, row) if name in self.wanted):
                file.seek(length, io.SEEK_CUR)
                continue
            if not self.payloads:
                file.seek(length, io.SEEK_CUR)
                yield *row, None
                continue
            block = file.read(length)
            if fields.get("content-type", "").startswith("application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            yield *row, block

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 20) as raw:
                for row in self._records(gzip.open(raw) if path.endswith(".gz") else raw):
                    rows.append(row)
                    held += len(row[-1] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in FIELDS) + ", payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives (plain or gzip) below ``path``, one row each; without ``payloads`` those stay unread."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
