import base64
import gzip
import hashlib
import io
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.llm.corpora import sort_rows, read_stored_rows, table, collect_sorted_tuples
from tillwise import settings
from tillwise.llm import queries, warc, warc_records
from tillwise.llm.warc_records import encode_record, read_records


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                id
                for id, _, other_html in rows
                if (other_html or "") == (html or "") and id
            ),
            default=0,
        )
        is_revisit = page_id is not None and page_id < canonical_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, refers_to = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, record_type, refers_to


def edge_case_pages():
    # These pages are synthetic test data; some mimic WARC and gzip framing.
    return [
        (1, None, None),
        (2, "", ""),
        (
            3,
            "http://a.example/\r\nWARC-Type: forged",
            "\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08",
        ),
        (4, "http://é.example/ x", random.Random(0).randbytes(400_000).hex() + "😀"),
        *[(10 + n, "http://a.example/", "<p>hot</p>") for n in range(30)],
        (39, "http://a.example/", "<p>hot</p>"),
        (None, "http://a.example/", "<p>hot</p>"),
    ]


def test_query_reads_back_every_page(spark, typical_dir):
    rows = read_stored_rows(typical_dir, "pages", "page_id", "url", "html")
    assert collect_sorted_tuples(
        queries.archived_pages(spark, typical_dir), "*"
    ) == sort_rows(expected_records(rows))


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_edge_case_pages_round_trip(spark, tmp_path, configure, broadcast_rows):
    configure(settings.BROADCAST_MAX_ROWS.key, broadcast_rows)
    make_pages_df(spark, edge_case_pages()).write.parquet(f"{tmp_path}/pages.parquet")
    archive_dir = tmp_path / "web archives"
    archived_df = queries.archived_pages(spark, str(tmp_path), str(archive_dir))
    assert collect_sorted_tuples(archived_df, "*") == sort_rows(
        expected_records(edge_case_pages())
    )

    records_df = warc.read_archives(warc.list_archives(spark, str(archive_dir)))
    html_by_id = {
        page_id: (html or "").encode() for page_id, _, html in edge_case_pages()
    }
    responses = collect_sorted_tuples(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    )
    assert len(responses) == 6 and all(
        payload == html_by_id[page_id] for page_id, payload in responses
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records_df = warc.read_archives(
        warc.write_archives(make_pages_df(spark, rows), str(tmp_path), 3)
    )
    assert collect_sorted_tuples(records_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        warc.read_archives(
            warc.write_archives(make_pages_df(spark, []), str(tmp_path))
        ).count()
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_object_store_uris_are_mapped_to_pyarrow_schemes(monkeypatch):
    monkeypatch.setattr(warc, "FileSystem", SimpleNamespace(from_uri=lambda uri: uri))
    # These URIs are synthetic test data.
    assert (
        warc._resolve_filesystem("s3a://example/s3a:.warc.gz")
        == "s3://example/s3a:.warc.gz"
    )
    assert (
        warc._resolve_filesystem("hdfs://example/a.warc.gz")
        == "hdfs://example/a.warc.gz"
    )


@pytest.mark.parametrize("read_bytes", [1, 7, 2**16])
def test_reports_corrupt_records_and_continues_reading(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "_READ_BYTES", read_bytes)
    valid_member = encode_record({"WARC-Type": "resource"}, b"some content", level=6)
    # Every gzip member other than valid_member is deliberately corrupted.
    members = [
        (valid_member, None),
        (
            gzip.compress(gzip.decompress(valid_member).replace(b"some", b"same")),
            "wrong block digest",
        ),
        (
            gzip.compress(
                gzip.decompress(valid_member).replace(b"Length: 12", b"Length: 11")
            ),
            "wrong content length",
        ),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x", level=6),
            "wrong payload digest",
        ),
        (gzip.compress(b"something else"), "not a WARC record"),
        (valid_member[:-6] + b"\xff" * 6, "broken gzip member"),
        (valid_member, None),
        (valid_member[:30], "broken gzip member"),
    ]
    actual = list(read_records(io.BytesIO(b"".join(member for member, _ in members))))
    assert [record.problem for _, record in actual] == [
        problem for _, problem in members
    ]
    assert [offset for offset, _ in actual] == [
        sum(len(m) for m, _ in members[:n]) for n in range(8)
    ]
    assert actual[6][1].payload == b"some content"
