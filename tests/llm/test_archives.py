"""Archives: round trips, revisits, and records that are wrong on purpose."""

from __future__ import annotations

import hashlib
import struct

import zstandard

from tabldot.llm.archives import DICTIONARY_FRAME, read_archives, read_record, record_bytes, write_archives

SCHEMA = "record_id long, uri string, payload string, archive string, digest string, original string"
DATE = "2026-01-02T03:04:05Z"


def test_round_trip(spark, scratch):
    long, large = "<p>a page that many share</p>" * 50, "é中" * 200_000
    pages = [(i, f"http://example.com/{i}", f"<p>own page {i}</p>" * (i % 9 * 20)) for i in range(300)]
    pages += [(1000 + i, "http://example.com/\r\nX: y", long) for i in range(40)]
    pages += [(2000, None, None), (2001, "", ""), (2002, "u", "short"), (2003, "u", "short"), (2004, "u", large), (None, "u", long), (1039, "again", long)]
    rows = spark.createDataFrame([(*p, "a", "d", "o") for p in pages], SCHEMA).repartition(3)
    folder = f"{scratch}/archives"
    assert write_archives(spark, rows, folder).agg({"n_records": "sum"}).first()[0] == len(pages)
    found = read_archives(spark, folder).collect()
    assert len(found) == len(pages) and {r["problem"] for r in found} == {None}
    texts = {(None if i is None else str(i), u and u.replace("\r\n", "%0D%0A")): t or "" for i, u, t in pages}
    for r in found:
        text = texts[r["record_id"], r["uri"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(text), hashlib.sha1(text).hexdigest())
        is_copy = text == long.encode() and r["record_id"] != "1039"
        assert (r["record_type"], r["refers_to"]) == (("revisit", "1039") if is_copy else ("response", None))
        assert r["payload"] == (None if is_copy else text)
    assert read_archives(spark, folder, with_payload=False).where("payload is not null").count() == 0


def test_an_empty_table_gives_no_archives(spark, scratch):
    folder = f"{scratch}/archives"
    assert write_archives(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
    assert read_archives(spark, folder).count() == 0


def test_wrong_records_are_reported():
    # Records broken on purpose for the test.
    payload = b"<p>text</p>"
    sound = record_bytes("7", "http://example.com", payload, hashlib.sha1(payload).digest(), DATE, None, False)
    assert read_record(sound)["problem"] is None and read_record(sound)["payload"] == payload
    wrong = {
        "no WARC header": [b"", b"text", sound.replace(b"WARC/1.1", b"HTTP/1.1", 1), sound.replace(b"Type: application", b"Type application", 1)],
        "no warc-date": [sound.replace(b"WARC-Date", b"X-Date")],
        "wrong length": [sound[:-1], sound + b"x", sound.replace(b"Content-Length: ", b"Content-Length: -", 1)],
        "wrong payload length": [sound.replace(b"Content-Length: 11", b"Content-Length: 12")],
        "wrong payload digest": [sound.replace(b"text</p>", b"Text</p>")],
        "no HTTP header": [sound.replace(b"Content-Length: 11", b"Content-Length: xx")],
    }
    for problem, records in wrong.items():
        assert [read_record(r)["problem"] for r in records] == [problem] * len(records)


def test_archives_of_other_writers(spark, scratch):
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: x\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    dictionary = zstandard.train_dictionary(1024, [info + bytes([i]) * 9 for i in range(200)], k=50, d=8)
    encoder = zstandard.ZstdCompressor(dict_data=dictionary)
    plain = struct.pack("<II", DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes()
    note = struct.pack("<II", 0x184D2A50, 3) + b"any"
    frame = encoder.compress(info)
    # The second archive is cut off and the third damaged, both made up for the test.
    archives = {"a": plain + frame + note + frame, "b": plain + frame + frame[:-3], "c": plain + frame + b"no frame" + frame}
    for name, data in archives.items():
        with open(f"{scratch}/{name}.warc.zst", "wb") as out:
            out.write(data)
    found = sorted((r["archive"][-10], r["place"], r["record_id"], r["payload"], r["problem"]) for r in read_archives(spark, scratch).collect())
    first, second = len(plain), len(plain + frame)
    sound = lambda name, place: (name, place, "urn:uuid:1", b"a: b", None)
    damaged = lambda name: (name, second, None, None, "damaged frame")
    assert found == [sound("a", first), sound("a", second + len(note)), sound("b", first), damaged("b"), sound("c", first), damaged("c")]
