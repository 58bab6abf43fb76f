"""Web archives packaged as ZIP files, written and read in parallel.

Every package holds WARC records, each compressed on its own, in stored
(uncompressed) members below ``archive/``, and CDXJ indexes of their places below
``indexes/``. A reader therefore needs the package's directory and indexes, and can
then fetch any run of records by its byte range without unpacking anything. Pages with a payload
that was already archived become revisit records, which name the first page
instead of repeating the payload.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.llm.common import durable
from nordlys.session import checkpoint_dir
from nordlys.sources.io import read_table

ARCHIVES, INDEXES = "archive/", "indexes/"
RECORDS_NAME, INDEX_NAME = "data.warc.gz", "index.cdxj"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
_CAPTURED = "1970-01-01T00:00:00Z"
_PAGE = "urn:page:"


def store_uri(uri: str) -> str:
    """The URI as the file systems here know it; Spark has names of its own for S3."""
    scheme, _, rest = uri.partition("://")
    return f"s3://{rest}" if scheme in ("s3a", "s3n") else uri


# --- ZIP directories -------------------------------------------------------

@dataclass(frozen=True)
class Member:
    """One entry of a ZIP directory; ``header`` is the place of its local header."""

    name: str
    method: int
    size: int
    header: int


def _read(file, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def zip_members(file, size: int) -> dict[str, Member]:
    """Members of a ZIP file of ``size`` bytes, from its central directory.

    Follows the ZIP64 records where counts, sizes or places need them. Raises
    ValueError for a file without a directory.
    """
    tail_at = max(0, size - 65_557)
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20):end][:4] == b"PK\x06\x07":
        wide_at = struct.unpack_from("<Q", tail, end - 12)[0]
        count, length, start = struct.unpack_from("<QQQ", _read(file, wide_at, 56), 32)
    directory, members, at = _read(file, start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra_at = at + 46 + name_size
        at = extra_at + extra_size + note_size
        extra = directory[extra_at:extra_at + extra_size]
        while len(extra) >= 4:
            tag, field = struct.unpack_from("<HH", extra)
            if tag == 1:
                # Only the fields that overflow are listed, in this order.
                wide = iter(struct.unpack_from(f"<{field // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + field:]
        members[name] = Member(name, method, packed, header)
    return members


def stored_start(file, member: Member) -> int:
    """Place of the first byte of a stored member; ValueError if it is packed."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed and cannot be read by range")
    return data_start(file, member)


def data_start(file, member: Member) -> int:
    name_size, extra_size = struct.unpack_from("<HH", _read(file, member.header, 30), 26)
    return member.header + 30 + name_size + extra_size


def index_entries(file, members: dict[str, Member]) -> list[tuple[str, int, int]]:
    """(member, offset, length) of every record that the indexes of a package list.

    A line holds a search key, a time and a JSON object with the file name, or the
    object alone. An archive member that no index mentions is one entry, so that none
    of its records is lost.
    """
    found = []
    archives = {name: m for name, m in members.items() if name.startswith(ARCHIVES) and not name.endswith("/")}
    for name, member in members.items():
        if not name.startswith(INDEXES) or not name.removesuffix(".gz").endswith((".cdxj", ".cdx")):
            continue
        data = _read(file, data_start(file, member), member.size)
        data = data if member.method == zipfile.ZIP_STORED else zlib.decompress(data, -15)
        data = b"".join(split_records(data)) if name.endswith(".gz") else data
        for line in data.decode().splitlines():
            if "{" in line:
                entry = json.loads(line[line.index("{"):])
                found.append((ARCHIVES + entry["filename"].removeprefix(ARCHIVES), int(entry["offset"]), int(entry["length"])))
    listed = {name for name, *_ in found}
    return sorted({*found, *((name, 0, m.size) for name, m in archives.items() if name not in listed)})


# --- WARC records ----------------------------------------------------------

def _page_uri(page_id, copy: int = 0) -> str:
    return f"<{_PAGE}{'' if page_id is None else page_id}:{copy}>"


def _page_of(uri: str) -> int | None:
    """Page number of a record that this module wrote; NULL for others."""
    number = uri.strip("<>").removeprefix(_PAGE).split(":")[0]
    return int(number) if number.isdecimal() else None


def index_line(page: dict, offset: int, length: int) -> str:
    """CDXJ line of a record: host from the top domain down, path, time and place."""
    url = urlsplit(quote(page["url"] or "about:blank", safe=":/?#@!$&'()*+,;=%~"))
    host = ",".join(reversed(url.netloc.lower().split(".")))
    key = f"{host}){url.path or '/'}" + (f"?{url.query}" if url.query else "")
    return f"{key} {_CAPTURED.translate({ord(c): None for c in '-:TZ'})} " + json.dumps(
        {"url": url.geturl(), "filename": RECORDS_NAME, "offset": offset, "length": length})


def warc_record(page: dict) -> bytes:
    """One gzip-compressed WARC record; a page without ``html`` is a revisit."""
    revisit = page["html"] is None
    payload = b"" if revisit else page["html"].encode("utf-8", "surrogatepass")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {page['size']}\r\n\r\n").encode() + payload
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    target = quote(page["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%~")
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_page_uri(page['page_id'], page['copy'])}", f"WARC-Date: {_CAPTURED}",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: {_page_uri(page['first_id'])}"]
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_record(data: bytes) -> dict:
    """Fields of one unpacked WARC record. The payload of a response is checked
    against its SHA-1 digest, where it has one; a revisit tells the length of the
    payload it stands for. Records of other kinds have their block as payload."""
    names = lambda lines: {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = names(head.decode("utf-8", "replace").split("\r\n")[1:])
    payload, length = rest[:int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = names(http.decode("latin-1").split("\r\n")[1:]).get("content-length")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "")
    length = int(length) if kind == "revisit" and length else len(payload)
    digest = digest[5:] if digest.startswith("sha1:") else None
    if kind == "response" and digest not in (None, base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return {"page_id": _page_of(fields["warc-record-id"]), "payload_bytes": length,
            "payload_digest": digest, "record_type": kind,
            "refers_to": _page_of(fields.get("warc-refers-to", "")) if kind == "revisit" else None,
            "url": fields.get("warc-target-uri"), "payload": None if kind == "revisit" else payload}


def split_records(data: bytes) -> Iterator[bytes]:
    """Unpack the gzip members that stand one after the other in ``data``."""
    while data:
        unpacker = zlib.decompressobj(31)
        yield unpacker.decompress(data) + unpacker.flush()
        data = unpacker.unused_data


# --- Jobs ------------------------------------------------------------------

def page_records(pages: DataFrame) -> DataFrame:
    """What to archive for each row of ``pages`` (page_id, url, html).

    Of equal payloads, the page with the smallest id keeps the payload and the
    others become revisits. Payloads are merged on the map side and revisits
    travel without them, so a payload with many copies costs little. NULL
    payloads are empty; pages without an id come last. Of repeated rows one
    keeps the payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.struct(F.col("page_id").isNull().alias("none"), F.col("page_id").alias("id")).alias("page"),
        "url", html.alias("html"), F.sha1(html).alias("digest"),
        F.octet_length(html).cast("bigint").alias("size"))
    responses = (rows.groupBy("digest", "size").agg(F.min(F.struct("page", "url", "html")).alias("r"))
                 .select(F.col("r.page.id").alias("page_id"), F.lit(0).alias("copy"), "r.url", "r.html",
                         "digest", "size", F.lit(None).cast("bigint").alias("first_id")))
    first = rows.groupBy("digest").agg(F.min("page").alias("first"))
    left = F.col("count") - (F.col("page") == F.col("first")).cast("int")
    revisits = (rows.groupBy("digest", "size", "page")
                .agg(F.min("url").alias("url"), F.count(F.lit(1)).alias("count")).join(first, "digest")
                .select("*", left.cast("int").alias("left")).where("left > 0")
                .select(F.col("page.id").alias("page_id"),
                        F.explode(F.sequence(F.lit(1), F.col("left"))).alias("copy"), "url",
                        F.lit(None).cast("string").alias("html"), "digest", "size",
                        F.col("first.id").alias("first_id")))
    return responses.unionByName(revisits)


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` as ZIP packages into ``folder`` and list them.

    Tasks give their packages new names, and only the packages of tasks that
    succeeded are listed: a repeated task leaves unlisted files, never double
    records. Returns (package, size), stored so that nothing is written twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(store_uri(folder))
        store.create_dir(path, recursive=True)
        pages = (page for batch in batches for part in range(0, len(batch), 256)
                 for page in batch.slice(part, 256).to_pylist())
        page = next(pages, None)
        while page is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{path}/{name}") as out:
                with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                    with package.open(ARCHIVES + RECORDS_NAME, "w", force_zip64=True) as member:
                        while page is not None and at < PACKAGE_BYTES:
                            record = warc_record(page)
                            member.write(record)
                            index.append(index_line(page, at, len(record)))
                            at, page = at + len(record), next(pages, None)
                    package.writestr(INDEXES + INDEX_NAME, "\n".join(sorted(index)))
            size = store.get_file_info(f"{path}/{name}").size
            yield pa.RecordBatch.from_pydict({"package": [f"{folder.rstrip('/')}/{name}"], "size": [size]})

    return durable(records.mapInArrow(write, "package string, size bigint"))


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the listed (package, size).

    A first step reads directories and indexes and cuts each package into runs
    of about ``RANGE_BYTES``; these are dealt to all tasks, which fetch them by
    range. All members below ``archive/`` are read, whoever wrote them; ``page_id`` is
    NULL for records that do not name a page. Columns: page_id, payload_bytes, payload_digest, record_type,
    refers_to, url, payload.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(store_uri(row["package"]))
                with store.open_input_file(path) as file:
                    members = zip_members(file, row["size"])
                    index = index_entries(file, members)
                    starts = {name: stored_start(file, members[name]) for name in {name for name, *_ in index}}
                runs: list[list[int]] = []
                for name, offset, length in index:
                    at = starts[name] + offset
                    if not runs or runs[-1][1] >= RANGE_BYTES or at != sum(runs[-1]):
                        runs.append([at, 0])
                    runs[-1][1] += length
                yield pa.RecordBatch.from_pydict({
                    "package": [row["package"]] * len(runs), "start": [r[0] for r in runs],
                    "length": [r[1] for r in runs]})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(store_uri(run["package"]))
                with store.open_input_file(path) as file:
                    data = _read(file, run["start"], run["length"])
                yield pa.RecordBatch.from_pylist(list(map(read_record, split_records(data))), schema=_RECORDS)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = packages.mapInArrow(plan, "package string, start bigint, length bigint")
    return runs.repartition(tasks, "package", "start").mapInArrow(
        fetch, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
               "refers_to bigint, url string, payload binary")


_RECORDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as packaged WARC records below the shared checkpoint
    folder, and report every record as read back from the packages."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/web-archives-{uuid.uuid4().hex}"
    packages = write_packages(page_records(read_table(spark, root, "pages")), folder)
    return read_packages(packages).drop("url", "payload")
