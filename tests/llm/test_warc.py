from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scorevigil.llm import queries
from scorevigil.llm.queries import archived_pages
from scorevigil.llm.warc import read_archives, restore_pages, write_archives
from scorevigil.llm.warc_records import gzip_record, read_records
from tests.llm.corpora import make_df, count_values

SCHEMA = "page_id bigint, url string, html string"
VALID_RECORD = gzip_record({"WARC-Type": "resource"}, b"intact", 6)


def read(content: bytes) -> list:
    return list(read_records(io.BytesIO(content), max_record_bytes=1 << 20))


def make_raw_record(headers: str, body: bytes) -> bytes:
    return gzip.compress(f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + body)


@given(
    st.lists(
        st.binary(max_size=50)
        | st.sampled_from([b"\r\n\r\nWARC/1.1\r\n", VALID_RECORD, bytes(70_000)]),
        max_size=5,
    )
)
def test_records_round_trip_with_correct_offsets(blocks):
    members = [
        gzip_record({"WARC-Type": "resource"}, block, level)
        for block in blocks
        for level in (0, 6)
    ]
    records = read(b"".join(members))
    assert [record.payload for record in records] == [
        block for block in blocks for _ in range(2)
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


def test_reads_records_from_third_party_writers():
    block = b"HTTP/1.0 200 OK\nServer: x\n\nbody\n\nmore"
    digest = hashlib.sha256(b"body\n\nmore").hexdigest()
    headers = f"content-TYPE: application/http;\r\n msgtype=response\r\nWARC-Payload-Digest: SHA-256:{digest}"
    (record,) = read(
        make_raw_record(
            f"{headers}\r\nContent-Length:{len(block)}", block + b"\r\n\r\n"
        )
    )
    assert (record.payload, record.headers["content-type"]) == (
        b"body\n\nmore",
        "application/http; msgtype=response",
    )


# Each gzip member is intentionally corrupt.
@pytest.mark.parametrize(
    ("member", "damage"),
    [
        (make_raw_record("Content-Length: 3", b"abcd\r\n\r\n"), "does not end where"),
        (make_raw_record("Content-Length: 9", b"abcd\r\n\r\n"), "does not end where"),
        (
            make_raw_record(
                "Content-Length: 1", b"a\r\n\r\n" + random.Random(1).randbytes(90_000)
            ),
            "does not end where",
        ),
        (make_raw_record("Content-Length: -1", b"\r\n\r\n"), "no valid Content-Length"),
        (
            make_raw_record("Content-Length: 2000000", bytes(2_000_000) + b"\r\n\r\n"),
            "longer than",
        ),
        (
            make_raw_record(
                "Content-Length: 1\r\nWARC-Block-Digest: sha1:AAAA", b"a\r\n\r\n"
            ),
            "warc-block-digest does not",
        ),
        (
            make_raw_record(
                "Content-Length: 1\r\nWARC-Payload-Digest: md5:00", b"a\r\n\r\n"
            ),
            "warc-payload-digest does not",
        ),
        (gzip.compress(b"plain text"), "no WARC header"),
        (VALID_RECORD[:-6] + b"\xff" + VALID_RECORD[-5:], "broken gzip member"),
        (b"junk \x1f\x8b\x08 junk", "broken gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_member_once_and_continues_reading(member, damage):
    first, corrupt, last = read(VALID_RECORD + member + VALID_RECORD)
    assert first.payload == last.payload == b"intact"
    assert damage in corrupt.damage and (corrupt.offset, last.offset) == (
        len(VALID_RECORD),
        len(VALID_RECORD + member),
    )


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-3])
    (tmp_path / "empty.warc.gz").touch()
    actual = count_values(
        read_archives(spark, str(tmp_path), strict=False), "payload", "damage"
    )
    assert actual == Counter(
        [(b"intact", None), (None, "the file ends inside a gzip member")]
    )
    with pytest.raises(PythonException, match="cut.warc.gz at byte"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    repeated_html = "<p>é\r\n\r\nWARC/1.1\r\n\x00</p>"
    large_html = random.Random(2).randbytes(3_000_000).hex()
    pages = [(7, "http://a.example/", repeated_html)] * 2 + [
        (None, "http://b.example/é x\r\nY: z", repeated_html),
        (3, None, large_html),
    ]
    pages += [
        (1, "http://c.example/", None),
        (2, "", ""),
        *((n, None, repeated_html) for n in range(10, 300)),
    ]
    output_dir = f"file://{tmp_path}/with space"
    assert write_archives(
        make_df(spark, pages, SCHEMA), output_dir, min_revisit_bytes
    ) == len(pages)

    records_df = read_archives(spark, output_dir)
    original_ids = [
        None,
        7,
        7,
        None,
        None,
        None if min_revisit_bytes else 1,
        *[7] * 290,
    ]
    expected = Counter(
        (
            page_id,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(pages, original_ids)
    )
    assert (
        count_values(
            restore_pages(records_df),
            "page_id",
            "payload",
            "record_type",
            "original_page_id",
        )
        == expected
    )
    ids, urls = zip(*count_values(records_df, "record_id", "url"))
    assert len(set(ids)) == len(pages) and {
        "about:blank",
        "http://b.example/%C3%A9%20x%0D%0AY:%20z",
    } < set(urls)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "with space").glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, [], SCHEMA), output_dir)


def test_archived_pages_returns_all_sample_pages(spark, data_dir):
    first_id_by_payload, expected = {}, Counter()
    for page in (
        pq.read_table(data_dir / "sf0.01/pages.parquet").sort_by("page_id").to_pylist()
    ):
        page_id = page["page_id"]
        payload = page["html"].encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, refers_to = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id, len(payload), digest, record_type, refers_to] += 1
    actual_df = archived_pages(spark, str(data_dir / "sf0.01"))
    assert (
        count_values(
            actual_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_files_roll_over_by_size_and_failed_task_attempts_are_ignored(spark, tmp_path):
    pages = [
        (page_id, None, random.Random(page_id).randbytes(500).hex())
        for page_id in range(60)
    ]
    assert (
        write_archives(make_df(spark, pages, SCHEMA), str(tmp_path), file_bytes=3000)
        == 60
    )
    files = sorted(tmp_path.glob("*.warc.gz"))
    assert len(files) > 12 and max(file.stat().st_size for file in files) < 4500
    (tmp_path / f".{files[0].name}.99").write_bytes(files[0].read_bytes()[:-5])
    assert count_values(
        restore_pages(read_archives(spark, str(tmp_path))), "page_id"
    ) == Counter(zip(range(60)))


def test_path_without_scheme_uses_default_filesystem(spark, mounted):
    path, local_dir = mounted
    pages_df = make_df(
        spark, [(page_id, None, f"<p>{page_id}</p>") for page_id in range(50)], SCHEMA
    )
    assert (
        write_archives(pages_df, f"{path}/archives")
        == read_archives(spark, f"{path}/archives").count()
        == 50
    )
    assert list((local_dir / "archives").glob("*.warc.gz"))


def test_archived_pages_raises_on_missing_records(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        queries, "write_archives", lambda *args: write_archives(*args) + 1
    )
    with pytest.raises(RuntimeError, match="were read back"):
        archived_pages(spark, str(data_dir / "sf0.001"))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, [], SCHEMA), f"{tmp_path}/out") == 0
    assert restore_pages(read_archives(spark, f"{tmp_path}/out")).count() == 0
