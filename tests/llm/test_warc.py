"""Round-trip tests for WARC archives across different split sizes. All pages and URLs are synthetic."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from ordermart.llm.warc import extract_pages, read_records, write_pages
from tests.llm.corpus import generate_random_words, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def build_gzipped_warc_record(block, level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def test_reads_each_page_exactly_once_for_any_split_size(spark, tmp_path):
    rng = random.Random(0)
    htmls = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n\x00" * 20,
        " ".join(generate_random_words(rng, 40_000)),
    ] * 3
    htmls += [" ".join(generate_random_words(rng, 50)) for _ in range(50)] + [
        "a page that very many repeat " * 5
    ] * 100
    rows = [
        (i, [None, "http://example.org/é x\r\nWARC-Type: bad"][i % 2], html)
        for i, html in enumerate(htmls)
    ]
    output_dir = str(tmp_path / "web archive")
    write_pages(
        pages(spark, [*rows, rows[3], (None, "http://example.org/", "no id")]),
        output_dir,
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        first_page_id = htmls.index(html)
        record = (
            ("revisit", None)
            if len(payload) >= 100 and first_page_id < page_id
            else ("response", payload)
        )
        target_uri = (
            "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20bad"
            if url
            else "about:blank"
        )
        refers_to = first_page_id if record[0] == "revisit" else None
        expected.append(
            (
                page_id,
                target_uri,
                *record,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                refers_to,
            )
        )
    for split_bytes in (997, 50_000, 1 << 30):
        assert (
            sorted(
                map(
                    tuple,
                    extract_pages(
                        read_records(spark, output_dir, split_bytes)
                    ).collect(),
                )
            )
            == expected
        )


def test_nested_archive_is_not_parsed_as_records(spark, tmp_path):
    nested_archive = build_gzipped_warc_record(b"inner record") * 3
    blocks = [b"first", nested_archive, b"\x1f\x8b\x08" * 9, nested_archive]
    (tmp_path / "nested.warc.gz").write_bytes(
        b"".join(build_gzipped_warc_record(block, level=0) for block in blocks)
    )
    records = (
        read_records(spark, str(tmp_path), split_bytes=1).orderBy("offset").collect()
    )
    assert [record.block for record in records] == blocks
    assert records[0].headers["note"] == "one two"


@pytest.mark.parametrize(
    "damage", [slice(150_000, 150_001), slice(-5, None), slice(0, 3)]
)
def test_corrupt_archive_fails_job(spark, tmp_path, damage):
    rng = random.Random(0)
    content = bytearray(
        b"".join(build_gzipped_warc_record(rng.randbytes(1000)) for _ in range(300))
    )
    # Deliberately corrupt the archive.
    del content[damage]
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="is damaged"):
        read_records(spark, str(tmp_path), split_bytes=140_000).count()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_pages(pages(spark, []), str(tmp_path))
    assert extract_pages(read_records(spark, str(tmp_path))).collect() == []
