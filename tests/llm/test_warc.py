"""Tests for WARC round trips and format compliance. All pages are synthetic."""

import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from spanlab.execution import create_local_df
from spanlab.llm import queries
from spanlab.llm.warc import read_archives, write_archives
from spanlab.llm.warc_format import read_records
from tests.llm.corpora import (
    PAGE_SCHEMA,
    assert_matches_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    fail_first_task_attempt,
    spark_settings,
)


def create_pages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA))


def test_pages_round_trip_with_task_retries(spark, tmp_path):
    repeated_html = generate_text(random.Random(20), 50)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é"
    htmls = [
        None,
        "",
        warc_like_html,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "long " * 10**6,
    ]
    htmls += [repeated_html] * 900
    rows = [(n, f"https://example.org/{n}?q=%20", page) for n, page in enumerate(htmls)]
    rows += [
        rows[8],
        rows[9],
        (None, None, repeated_html),
        (-1, "https://example.org/a b\r\né", "small"),
    ]
    output_dir = str(tmp_path / "arch ives%")
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        write_archives(
            fail_first_task_attempt(create_pages_df(spark, rows).drop("a.b")),
            output_dir,
        )
    records = read_archives(spark, output_dir).collect()
    assert len({record.record_id for record in records}) == len(rows)

    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    restored = []
    for record in records:
        response = responses[record.refers_to_record or record.record_id]
        assert record.payload_digest == hashlib.sha256(response.payload).hexdigest()
        assert record.payload_bytes == len(response.payload)
        restored.append(
            (record.page_id, record.url, response.payload.decode(), record.refers_to)
        )
    normalized_urls = {
        None: "about:blank",
        rows[-1][1]: "https://example.org/a%20b%0D%0A%C3%A9",
    }
    original_ids = {6: 5} | dict.fromkeys(range(9, 908), 8)
    expected = [
        (n, normalized_urls.get(url, url), page or "", original_ids.get(n))
        for n, url, page in rows
    ]
    assert_same_rows(restored, expected)


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    rng = random.Random(21)
    boilerplate = f"<nav>{generate_text(rng, 200)}</nav>"
    rows = [
        (n, f"https://example.org/{n}", boilerplate + generate_text(rng, 30))
        for n in range(300)
    ]
    index_df = write_archives(
        create_pages_df(spark, rows), str(tmp_path), datetime(2024, 3, 1, tzinfo=UTC)
    )
    entries = index_df.collect()
    assert len(entries) == len(rows)
    for entry in entries:
        content = (tmp_path / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D and entry.offset >= 8 + size
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-03-01T00:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % len(block))
        assert block.endswith(b"\r\n\r\n" + rows[entry.page_id][2].encode())
        assert entry.length < 0.5 * len(zstandard.compress(record))

    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(read_records(io.BytesIO(content[:-40])))
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, rows), str(tmp_path))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no page", "one page"])
def test_handles_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    assert write_archives(create_pages_df(spark, rows), str(tmp_path)).count() == len(
        rows
    )
    assert read_archives(spark, str(tmp_path)).count() == len(rows)


def test_archived_pages_query_matches_sql(spark, medium):
    result_df = queries.archived_pages(spark, medium.folder)
    assert_matches_sql(result_df, queries.ARCHIVED_PAGES_SQL, medium.folder, "pages")
