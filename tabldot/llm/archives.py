"""Web archives in WARC format, compressed with Zstandard, one frame for each record.

An archive begins with a skippable frame that holds the dictionary of all later frames, so
short records compress well and each can still be decoded alone. The writer stores a
payload once: records with an equal one become revisits that refer to it. The reader decodes
frame by frame and checks every record's headers, lengths and digest.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.session import ship_package, work_dir

#: The frame before all others that holds the dictionary, and any frame that decoders skip.
DICTIONARY_FRAME, SKIPPED_FRAMES = 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
FRAME = struct.pack("<I", 0xFD2FB528)
ID = "urn:record"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
CHUNK = 1 << 16


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?=[^/])", r"\1:///", path))


# --- writing ------------------------------------------------------------------------------

def _id(value: str | None) -> str:
    return f"<{ID}>" if value is None else f"<{ID}:{quote(value, safe='')}>"


def record_bytes(
    record_id: str | None, uri: str | None, payload: bytes, sha1: bytes, date: str, original: str | None, is_revisit: bool
) -> bytes:
    """One WARC record that holds an HTTP response; of a revisit only the response's header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _id(record_id),
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Length": len(block),
    }
    if uri is not None:
        # A line break would end the field.
        fields["WARC-Target-URI"] = uri.replace("\r", "%0D").replace("\n", "%0A")
    if is_revisit:
        fields |= {"WARC-Refers-To": _id(original), "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _records(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for record_id, uri, payload, original, is_revisit in zip(*(c for c in batch.columns)):
            data = payload.as_buffer().to_pybytes()
            yield record_bytes(
                record_id.as_py(), uri.as_py(), data, hashlib.sha1(data).digest(), date, original.as_py(), is_revisit.as_py()
            )


def trained_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for texts like ``records``; None if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, [r[:8192] for r in records], k=200, d=8)
    except zstandard.ZstdError:
        return None


def _write(
    folder: str, date: str, dictionary_bytes: int, sample_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's records to one archive. It gets its name when it is whole, so a task may run twice."""
    records, sample, size = _records(date, batches), [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= sample_bytes:
            break
    if not sample:
        return
    dictionary = trained_dictionary(sample, dictionary_bytes)
    encoder = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    name, n_records = f"part-{TaskContext.get().partitionId():06d}.warc.zst", 0
    store, path = _opened(folder)
    store.create_dir(path)
    unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as out:
        if dictionary is not None:
            packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
        for record in chain(sample, records):
            out.write(encoder.compress(record))
            n_records += 1
        n_bytes = out.tell()
    store.move(unfinished, f"{path}/{name}")
    yield pa.RecordBatch.from_pydict({"archive": [name], "n_records": [n_records], "n_bytes": [n_bytes]})


def write_archives(
    spark: SparkSession,
    records: DataFrame,
    folder: str,
    date: dt.datetime | None = None,
    least_revisited: int = 1000,
    dictionary_bytes: int = 32 << 10,
    sample_bytes: int = 1 << 20,
) -> DataFrame:
    """Write ``records`` (record_id, uri, payload) to archives in ``folder``; (archive, n_records, n_bytes) of each.

    ``folder`` is new and lies where all executors can write. Of records with an equal payload of at
    least ``least_revisited`` bytes, that with the greatest record_id holds it and the others
    refer to it. Rows that share that id all hold it. A null payload is written as an empty
    one, a null uri is left out, and a null id is kept as none. Other columns are ignored.
    Every archive's dictionary is learnt from its first ``sample_bytes`` of records.
    """
    ship_package(spark)
    date = date or dt.datetime.now(dt.timezone.utc)
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = records.select("record_id", F.col("uri").cast("string").alias("uri"), payload.alias("payload")).withColumn(
        "digest", F.when(F.octet_length("payload") >= least_revisited, F.sha1("payload"))
    )
    # Written first, so that the join below can split a payload that very many records share.
    path = work_dir(spark, "payloads")
    rows.where("digest is not null").groupBy("digest").agg(
        F.max("record_id").alias("original"), F.count("*").alias("n")
    ).where("n > 1").select("digest", "original", F.lit(True).alias("is_shared")).write.parquet(path)
    is_revisit = F.coalesce("is_shared", F.lit(False)) & ~F.col("record_id").eqNullSafe(F.col("original"))
    rows.join(spark.read.parquet(path), "digest", "left").select(
        F.col("record_id").cast("string").alias("record_id"), "uri", "payload",
        F.col("original").cast("string").alias("original"), is_revisit.alias("is_revisit"),
    ).mapInArrow(
        partial(_write, folder, date.strftime("%Y-%m-%dT%H:%M:%SZ"), dictionary_bytes, sample_bytes),
        "archive string, n_records long, n_bytes long",
    ).write.parquet(f"{folder}/_archives")
    return spark.read.parquet(f"{folder}/_archives")


# --- reading ------------------------------------------------------------------------------

def frames(source) -> Iterator[tuple[int, bytes | None]]:
    """Place and content of every frame of an open archive; None if the archive is damaged from there on."""
    decoder, rest, at = zstandard.ZstdDecompressor(), b"", 0
    while True:
        while len(rest) < 8 and (more := source.read(CHUNK)):
            rest += more
        if not rest:
            return
        magic, size = struct.unpack("<II", rest[:8]) if len(rest) >= 8 else (0, 0)
        start = at
        if magic in SKIPPED_FRAMES:
            while len(rest) < 8 + size and (more := source.read(8 + size - len(rest))):
                rest += more
            content, rest, at = rest[8 : 8 + size], rest[8 + size :], at + 8 + size
            if magic == DICTIONARY_FRAME and start == 0:
                try:
                    raw = decoder.decompress(content) if content.startswith(FRAME) else content
                    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
                except zstandard.ZstdError:
                    yield start, None
                    return
            continue
        frame, parts = decoder.decompressobj(), []
        try:
            while not frame.eof:
                if not rest and not (rest := source.read(CHUNK)):
                    raise zstandard.ZstdError("the archive ends within a frame")
                parts.append(frame.decompress(rest))
                at += len(rest) - len(frame.unused_data)
                rest = frame.unused_data
        except zstandard.ZstdError:
            yield start, None
            return
        yield start, b"".join(parts)


def _fields(head: bytes) -> dict[str, str] | None:
    """Header fields by lower-case name, after the first line; None if a line is no field."""
    pairs = [line.partition(b":") for line in head.split(b"\r\n")[1:]]
    if not all(name and colon for name, colon, _ in pairs):
        return None
    return {name.decode("utf-8", "replace").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in pairs}


def _named(uri: str | None) -> str | None:
    """The id within a record's URI; URIs of other writers stay whole."""
    inner = (uri or "").strip("<>")
    return None if inner in ("", ID) else unquote(inner.removeprefix(f"{ID}:")) if inner.startswith(f"{ID}:") else inner


def _digest(text: str | None) -> str | None:
    """A SHA-1 digest in base 32 or hexadecimal form as lower-case hexadecimal digits; None if it is neither."""
    kind, _, value = (text or "").partition(":")
    if kind.lower() != "sha1":
        return None
    if re.fullmatch("[0-9a-fA-F]{40}", value):
        return value.lower()
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", value) else None


def read_record(data: bytes) -> dict:
    """The parts of one record, and what is wrong with it, if anything."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head) if blank and head.startswith(b"WARC/1.") else None
    if fields is None:
        return {"problem": "no WARC header"}
    found = {
        "record_id": _named(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": _named(fields.get("warc-refers-to")),
        "payload_digest": _digest(fields.get("warc-payload-digest")),
    }
    if missing := [name for name in REQUIRED if name not in fields]:
        return found | {"problem": f"no {missing[0]}"}
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return found | {"problem": "wrong length"}
    payload = rest[:-4]
    found["payload_bytes"] = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, blank, payload = payload.partition(b"\r\n\r\n")
        size = (_fields(http) or {}).get("content-length", "")
        if not blank or size and not re.fullmatch("[0-9]{1,18}", size):
            return found | {"problem": "no HTTP header"}
        found["payload_bytes"] = int(size) if size else len(payload)
    if found["record_type"] == "revisit":
        return found
    if found["payload_bytes"] != len(payload):
        return found | {"problem": "wrong payload length"}
    sha1 = hashlib.sha1(payload).hexdigest()
    problem = "wrong payload digest" if "warc-payload-digest" in fields and found["payload_digest"] != sha1 else None
    return found | {"payload": payload, "payload_digest": sha1, "problem": problem}


COLUMNS = pa.schema([
    ("archive", pa.string()), ("place", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
    ("uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("problem", pa.string()), ("payload", pa.binary()),
])


def _read(with_payload: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive in chain.from_iterable(b.column(0).to_pylist() for b in batches):
        store, path = _opened(archive)
        with store.open_input_stream(path, compression=None) as source:
            rows, size = [], 0
            for place, data in frames(source):
                row = {"problem": "damaged frame"} if data is None else read_record(data)
                if not with_payload:
                    row.pop("payload", None)
                rows.append(row | {"archive": archive, "place": place})
                size += len(row.get("payload", b""))
                if size > 8 << 20 or len(rows) >= 4096:
                    yield pa.RecordBatch.from_pylist(rows, COLUMNS)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, COLUMNS)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives (``*.warc.zst``) in ``folder``, decoded one at a time.

    (archive, place, record_id, record_type, uri, refers_to, payload_bytes, payload_digest,
    problem, payload). ``place`` is the first byte of the record's frame. ``payload_bytes`` and the
    hexadecimal SHA-1 ``payload_digest`` are those of the full payload, also for a revisit,
    whose own payload is null. ``problem`` says which header, length or digest is wrong, or
    that the archive is damaged from there on; it is null for a sound record. Without
    ``with_payload``, payloads are checked but not returned.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path")
    return archives.mapInArrow(
        partial(_read, with_payload),
        "archive string, place long, record_id string, record_type string, uri string, refers_to string, "
        "payload_bytes long, payload_digest string, problem string, payload binary",
    )
