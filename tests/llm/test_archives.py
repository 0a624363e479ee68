"""Web archives: exact round trips, and recovery from damage done on purpose."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest

from hirelake.llm import warc
from tests.llm.conftest import prose

SCHEMA = "page_id long, url string, html string, payload string"


def test_round_trip(spark, tmp_path):
    same, short, long = prose(1, 300), "é" * 499, prose(2, 50) * 70_000
    pages = [(1, "https://a.example/1", same), (2, "https://a.example/2 x\r\n", same), (3, None, same), (4, "u4", short), (5, "u5", short),
             (6, "u6", None), (7, "u7", ""), (None, "u8", same), (9, "u9", long), (10, "u10", "é" * 500), (11, "u11", "é" * 500),
             (12, "u12", "twice"), (12, "u12", "twice"), (13, "ü", "WARC/1.1\r\n\r\n\0\x1f")]
    assert len(long) > 1 << 24
    warc.write_archives(spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA).repartition(3), str(tmp_path / "w"), archive_bytes=3000)
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert len({r.archive for r in rows}) > 1 and len(rows) == len(pages)
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in rows), key=str)
    holder = {1: 3, 2: 3, None: 3, 10: 11}
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        kept = page_id not in holder
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "response" if kept else "revisit",
                     holder.get(page_id), data if kept else None))
    assert got == sorted(want, key=str)
    assert {r.page_id: r.url for r in rows}[2] == "https://a.example/2%20x%0D%0A"


@pytest.mark.parametrize("pack", [warc.compressed, bytes])
def test_salvage(pack):
    records = [warc.page_record(i, f"u{i}", prose(i, 200).encode(), None, "2026-01-01T00:00:00Z") for i in range(6)]
    good = [pack(r) for r in records]
    starts = [sum(map(len, good[:i])) for i in range(7)]
    whole = b"".join(good)

    def read(data):
        return [(a, b, r and int(r.headers["warc-record-id"][12:-1])) for a, b, r in warc.salvage(data)]
    spans = [(starts[i], starts[i + 1], i) for i in range(6)]
    assert read(whole) == spans and read(b"") == []
    # Any damaged byte costs its own record only, and the gap names just those bytes.
    r = random.Random(7)
    for at in [starts[2], starts[3] - 1, *r.sample(range(starts[2], starts[3]), 40)]:
        broken = bytearray(whole)
        broken[at] ^= 0x15
        found = read(bytes(broken))
        assert [f for f in found if f[2] is not None] in ([s for s in spans if s[2] != 2], spans)
        assert found == [s if s[2] != 2 else (*s[:2], None) for s in spans] or found == spans
    # Missing bytes, foreign bytes between records, and an archive that breaks off.
    cut = whole[: starts[1] + 50] + whole[starts[2] :]
    assert [f[2] for f in read(cut)] == [0, None, 2, 3, 4, 5]
    assert [f[2] for f in read(b"noise\x1f\x8b\x08WARC/1.0\r\n" + whole[:-9])] == [None, 0, 1, 2, 3, 4, None]
    if pack is bytes:  # a plain record behind compressed ones
        mixed = warc.compressed(records[0]) + records[1] + warc.compressed(records[2])
        assert [f[2] for f in read(mixed)] == [0, 1, 2]


def test_damaged_files_are_read_on(spark, tmp_path):
    records = [gzip.compress(warc.page_record(i, None, b"x" * i, None, "2026-01-01T00:00:00Z")) for i in range(4)]
    os.makedirs(tmp_path / "w")
    (tmp_path / "w/a.warc.gz").write_bytes(records[0] + records[1][:-20] + records[2])
    (tmp_path / "w/b.warc").write_bytes(b"")
    (tmp_path / "w/c.warc").write_bytes(gzip.decompress(records[3]))
    rows = warc.read_archives(spark, str(tmp_path / "w"), payloads=False).collect()
    assert sorted(r.page_id for r in rows if r.record_type) == [0, 2, 3] and not any(r.payload for r in rows)
    assert [(r.start, r.end) for r in rows if not r.record_type] == [(len(records[0]), len(records[0]) + len(records[1]) - 20)]


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0


def test_pages_of_a_data_folder(spark, tmp_path):
    from hirelake.llm.jobs import archive_pages
    same = "x" * 1000
    spark.createDataFrame([(1, "a", same), (2, "b", same), (3, "c", None)], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    sha1 = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert sorted(map(tuple, archive_pages(spark, str(tmp_path)).collect())) == [
        (1, 1000, sha1(same), "revisit", 2), (2, 1000, sha1(same), "response", None), (3, 0, sha1(""), "response", None)]
