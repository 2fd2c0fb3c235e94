"""Web archives: captures written as WARC files in the order of their URLs,
with an index of compressed blocks and a small directory over the blocks."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.llm.url_filter import url_host
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

# Entries of an index block.
BLOCK = 1000


def url_key(url: Column) -> Column:
    """Sort key with the host's labels reversed, such as ``com,example)/a?b``;
    empty for null."""
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(host, F.lit(")"), F.coalesce(rest, F.lit(""))), F.lit(""))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for reading and writing in tasks."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri).replace("s3a://", "s3://", 1))


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A compressed WARC record.  A revisit keeps the HTTP header, with the
    payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def read_record(record: bytes) -> dict:
    """page_id, record_type, refers_to, payload (None for a revisit), and the
    full payload's length and SHA-1."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name):
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    out = {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if fields["WARC-Type"] == "revisit":
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return out | {"payload": None, "payload_bytes": length, "payload_digest": digest}
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 1000, date: str | None = None) -> DataFrame:
    """Write every page to WARC files in ``folder`` and return their catalogue.

    Of equal payloads of at least ``least_bytes`` bytes, that of the largest
    id is written and the others refer to it.  Pages are sorted by URL key;
    each task writes one run of them to an archive, and beside it an index:
    blocks of ``BLOCK`` entries (key, id, offset, length), each compressed,
    then a directory with each block's first key and place.  The catalogue
    has one row per archive: name, first_key, and the directory's place.
    A task that is run again writes new files; only those of the catalogue
    count.

    Null payloads are empty.  A null URL has an empty key.  Rows that repeat
    an id are all written.  A page without an id has a record id of its own
    and is read back without one.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(url_key(F.col(url_col)).alias("key"), F.col(id_col).cast("bigint").alias("page_id"),
                        F.sha1(payload).alias("digest"), F.lit(None).cast("bigint").alias("refers_to"),
                        F.col(url_col).alias("url"), payload.alias("payload"))
    digests = stored(rows.select("key", "page_id", "digest", F.octet_length("payload").alias("n")), "archive")
    kept = (digests.filter(F.col("n") >= least_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"))
    # A note with the id to refer to is sorted before its page, so that payloads are moved only once.
    notes = (digests.join(kept, "digest").filter("not page_id <=> refers_to").distinct()
             .select("key", "page_id", "digest", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload")))
    ordered = (rows.unionByName(notes).repartitionByRange("key", "page_id")
               .sortWithinPartitions("key", "page_id", F.col("payload").isNotNull()))

    def noted(rows):
        refers = {}
        for row in rows:
            if row["payload"] is None:
                refers = {k: v for k, v in refers.items() if k[0] == row["page_id"]}
                refers[row["page_id"], row["digest"]] = row["refers_to"]
            else:
                yield row | {"refers_to": refers.get((row["page_id"], row["digest"]))}

    def write(batches):
        store, path = open_folder(folder)
        name, entries, directory, at = uuid.uuid4().hex, [], [], 0
        rows = noted(row for batch in batches for part in range(0, batch.num_rows, 100) for row in batch.slice(part, 100).to_pylist())
        first = next(rows, None)
        if first is None:
            return
        with store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as archive, \
                store.open_output_stream(f"{path}/{name}.cdx.gz", compression=None) as index:

            def close_block():
                block = gzip.compress("\n".join(map(json.dumps, entries)).encode(), mtime=0)
                directory.append((entries[0][0], index.tell(), len(block)))
                index.write(block)
                entries.clear()

            for row in chain([first], rows):
                record = write_record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                archive.write(record)
                entries.append((row["key"], row["page_id"], at, len(record)))
                at += len(record)
                if len(entries) == BLOCK:
                    close_block()
            if entries:
                close_block()
            place, table = index.tell(), gzip.compress(json.dumps(directory).encode(), mtime=0)
            index.write(table)
        yield pa.RecordBatch.from_pylist([{"name": name, "first_key": first["key"], "place": place, "length": len(table)}])

    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    return stored(ordered.mapInArrow(write, "name string, first_key string, place bigint, length bigint"), "archive")


class Archives:
    """Reads archives of one folder, a range of bytes at a time."""

    def __init__(self, folder: str):
        self.store, self.path = open_folder(folder)
        self.directory = lru_cache(8)(self._table)
        self.block = lru_cache(8)(self._block)

    def read(self, file: str, at: int, length: int) -> bytes:
        with self.store.open_input_file(f"{self.path}/{file}") as f:
            return f.read_at(length, at)

    def _table(self, name: str, at: int, length: int) -> list:
        return json.loads(gzip.decompress(self.read(f"{name}.cdx.gz", at, length)))

    def _block(self, name: str, at: int, length: int) -> list:
        return [json.loads(line) for line in gzip.decompress(self.read(f"{name}.cdx.gz", at, length)).splitlines()]

    def records(self, name: str, entries: list) -> Iterator[dict]:
        """The records of neighbouring index entries, fetched together."""
        start = entries[0][2]
        data = self.read(f"{name}.warc.gz", start, entries[-1][2] + entries[-1][3] - start)
        for _, _, at, length in entries:
            yield read_record(data[at - start:at - start + length])


_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])
_RECORD_SQL = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def read_archives(catalogue: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives: page_id, payload_bytes and payload_digest
    (of the full payload), record_type and refers_to.  Tasks read whole index
    blocks and the records that these name."""
    def blocks(batches):
        archives = Archives(folder)
        for batch in batches:
            for row in batch.to_pylist():
                found = [{"name": row["name"], "at": at, "size": size}
                         for _, at, size in archives.directory(row["name"], row["place"], row["length"])]
                yield pa.RecordBatch.from_pylist(found)

    def read(batches):
        archives = Archives(folder)
        for batch in batches:
            for row in batch.to_pylist():
                entries = archives.block(row["name"], row["at"], row["size"])
                for start in range(0, len(entries), 100):
                    part = list(archives.records(row["name"], entries[start:start + 100]))
                    yield pa.RecordBatch.from_pylist([{k: r[k] for k in _RECORD.names} for r in part], schema=_RECORD)

    tasks = int(catalogue.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (catalogue.mapInArrow(blocks, "name string, at bigint, size bigint").repartition(tasks, "name", "at")
            .mapInArrow(read, _RECORD_SQL))


def find_captures(urls: DataFrame, catalogue: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """The captures of each distinct URL of ``urls``, with their payloads.

    The catalogue, a row per archive, goes to every task.  There, a binary
    search in it finds the archives that may hold a key, another in each
    archive's directory the blocks, and a third in a block the entries;
    only those ranges of the files are read.  URLs are sorted first, so that
    neighbours share blocks.  URLs without captures have no row.

    Returns ``url_col``, page_id, record_type, refers_to and payload (null
    for a revisit).
    """
    rows = sorted((r["first_key"], r["name"], r["place"], r["length"]) for r in catalogue.collect())
    firsts = [r[0] for r in rows]
    schema = pa.schema([(url_col, pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])

    def span(keys: list[str], key: str) -> range:
        """Parts that may hold ``key``, by their first keys."""
        return range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key))

    def find(batches):
        archives = Archives(folder)
        for batch in batches:
            for url, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for _, name, place, length in (rows[i] for i in span(firsts, key)):
                    directory = archives.directory(name, place, length)
                    for _, at, size in (directory[i] for i in span([d[0] for d in directory], key)):
                        block = archives.block(name, at, size)
                        found = block[bisect_left(block, key, key=lambda e: e[0]):bisect_right(block, key, key=lambda e: e[0])]
                        for entry in found:
                            record = next(archives.records(name, [entry]))
                            yield pa.RecordBatch.from_pylist(
                                [{url_col: url} | {k: record[k] for k in schema.names[1:]}], schema=schema)

    wanted = urls.select(F.col(url_col), url_key(F.col(url_col)).alias("_key")).filter(F.col(url_col).isNotNull()).distinct()
    return wanted.repartitionByRange("_key").sortWithinPartitions("_key").mapInArrow(
        find, f"`{url_col}` string, page_id bigint, record_type string, refers_to bigint, payload binary")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages, then read every record back."""
    archive = new_run_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, folder, "pages"), archive), archive)
