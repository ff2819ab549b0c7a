"""Web archives packaged as ZIP files, read by byte ranges.

A package holds stored (uncompressed) members: a WARC file of single gzip
records, and an index with each record's place.  The reader parses the ZIP
directories, ZIP64 ones included, finds where the members lie in the file, and
reads single records from there; nothing is extracted.

Files are reached through pyarrow's file systems by URI, so packages may lie in
any store that executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.texts import read_table, stored
from edumart.session import new_run_dir

WARC_NAME, INDEX_NAME = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "package string, records long"
PLACES = "package string, start long, length long, url string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """page_id, url, payload (UTF-8), digest and refers_to: the first page with the same payload, for the others.

    Payloads under ``least_bytes`` are never referred to.  Groups of equal
    payloads are reduced to their smallest id first, and that list is spread over
    16 parts, so one very common payload doesn't fill one task.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("part"))
    part = F.pmod(F.xxhash64("page_id"), F.lit(16)).cast("int")
    joined = rows.withColumn("part", part).join(first, ["digest", "part"], "left")
    return joined.select("page_id", "url", "payload", "digest",
                         F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))


def _header(pairs: list[tuple[str, object]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs if v is not None).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record, compressed by itself.  A revisit keeps the length of the payload but not the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    head = b"WARC/1.1\r\n" + _header([
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Profile", PROFILE if refers_to is not None else None),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ])
    return gzip.compress(head + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_packages(pages: DataFrame, folder: str, package_bytes: int = 256 << 20) -> DataFrame:
    """Write the rows of ``mark_revisits`` to ZIP packages below ``folder``; package and records of each.

    Every task writes files of its own names, so a task that runs again leaves
    unlisted files at most.  Read only what the returned table lists.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            index, at = [], 0
            with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(WARC_NAME), "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        record = warc_record(**row)
                        place = {"url": row["url"], "offset": str(at), "length": str(len(record)), "filename": "data.warc.gz"}
                        index.append(f"{row['page_id']} 19700101000000 {json.dumps(place)}\n")
                        member.write(record)
                        at += len(record)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX_NAME), "".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64())], names=["package", "records"])

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, WRITTEN)


def zip_members(file, size: int) -> dict[str, tuple[int, int, int]]:
    """name: (place of the data, length in the file, compression method) of each member of a ZIP file.

    ``file`` has ``read_at(length, place)``.  The end record lies in the last 64 KB
    or so; where its fields are full, the ZIP64 record holds the real ones.
    """
    tail_at = max(0, size - (1 << 16) - 42)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, place = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (record_at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, place = struct.unpack_from("<QQQ", file.read_at(56, record_at), 32)
    directory = file.read_at(length, place)
    members, at = {}, 0
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_note = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (start,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra, at = directory[at + 46 + n_name :][:n_extra], at + 46 + n_name + n_extra + n_note
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of just those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                start = next(wide) if start == 0xFFFFFFFF else start
            extra = extra[4 + n :]
        n_name, n_extra = struct.unpack("<HH", file.read_at(4, start + 26))
        members[name] = (start + 30 + n_name + n_extra, packed, method)
    return members


def record_places(packages: DataFrame) -> DataFrame:
    """package, start, length and url of every indexed record, with places in the package file itself."""

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (p for batch in batches for p in batch.column("package").to_pylist() if p):
            system, path = FileSystem.from_uri(package)
            with system.open_input_file(path) as file:
                members = zip_members(file, file.size())
                for name, (start, length, method) in members.items():
                    if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name):
                        continue
                    if method:
                        raise ValueError(f"{name} in {package} is compressed by ZIP; members must be stored")
                    raw = file.read_at(length, start)
                    lines = (gzip.decompress(raw) if name.endswith(".gz") else raw).decode().splitlines()
                    found = [json.loads(line[line.index("{") :]) for line in lines if "{" in line]
                    for at in range(0, len(found), 10_000):
                        part = found[at : at + 10_000]
                        homes = [members[f"archive/{x['filename']}"] for x in part]
                        if any(home[2] for home in homes):
                            raise ValueError(f"a WARC member in {package} is compressed by ZIP; members must be stored")
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([package] * len(part)), pa.array([h[0] + int(x["offset"]) for h, x in zip(homes, part, strict=True)], pa.int64()),
                             pa.array([int(x["length"]) for x in part], pa.int64()), pa.array([x.get("url") for x in part], pa.string())],
                            names=["package", "start", "length", "url"])

    return packages.select("package").mapInArrow(locate, PLACES)


def parse_record(raw: bytes) -> dict:
    """The fields of one compressed record; a revisit takes length and digest from its headers."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    own, other = (re.search(r"\d+|-\d+", fields.get(name, "").rpartition(":")[2]) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return {
        "page_id": int(own[0]) if own else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(other[0]) if other else None,
        "payload_bytes": int(told[1]) if revisit and told else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def read_records(places: DataFrame) -> DataFrame:
    """The records at the given places, each read by its own byte range; a file stays open for records in a row."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, file, rows, held = None, None, [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["package"] != package:
                package = row["package"]
                system, path = FileSystem.from_uri(package)
                file = system.open_input_file(path)
            rows.append(parse_record(file.read_at(row["length"], row["start"])))
            held += rows[-1]["payload_bytes"]
            if held > 8 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return places.select("package", "start", "length").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` in packages, then read all records back and report them.

    A page without html has an empty payload.  Pages that repeat with their id
    are archived as often as they occur.
    """
    packages = stored(write_packages(mark_revisits(read_table(spark, folder, "pages")), new_run_dir(spark, "packages")), "packages")
    records = read_records(record_places(packages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
