import gzip
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from millpond.llm import warc
from tests.llm.texts import collect_row_counts, generate_text, table

PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}

# A synthetic archive mimicking third-party output, with a folded header and a content block that looks like a record.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nWARC-Record-ID: <urn:x:2>\r\nContent-Length: 15\r\n\r\n"
    b"\r\n\r\nWARC/1.0\r\n\xff\r\n\r\n",
]


def write_normalised_warc(spark, staging, content: bytes, base_dir: Path) -> str:
    (base_dir / "foreign.warc.gz").write_bytes(content)
    paths = [(str(base_dir / "foreign.warc.gz"),)] * 2 + [(None,)]
    warc.normalise(
        table(spark, paths, archive=pa.string()), str(base_dir / "members"), staging
    )
    return str(base_dir / "members")


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, staging):
    duplicate_html = "é" * 50
    large_html = generate_text(1, 300_000)
    rows = [
        (5, "http://example.org/a b\r\nWARC-Type: forged", duplicate_html),
        (3, "http://example.org/ü", duplicate_html),
        (3, "http://example.org/ü", duplicate_html),
        (None, None, duplicate_html),
        (6, "", "x" * 99),
        (7, "", "x" * 99),
        (8, "http://example.org/", None),
        (9, "http://example.org/", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (10, "http://example.org/", large_html),
    ]
    pages, output_dir = table(spark, rows, **PAGE_COLUMNS).coalesce(2), staging.path(
        "members"
    )
    captures_df = warc.write_archives(
        pages, staging.path("streams"), staging, archive_bytes=900
    )
    archives = warc.normalise(
        captures_df,
        output_dir,
        staging,
        revisits=warc.find_revisits(captures_df, staging),
    ).collect()
    records = warc.read_indexed(
        warc.read_index(spark, output_dir), output_dir, staging
    ).collect()

    pages = {record.record_id: record.page_id for record in records}
    assert Counter(
        (r.page_id, r.record_type, pages.get(r.refers_to), r.payload.decode())
        for r in records
    ) == Counter(
        [(page_id, "revisit", 3, "") for page_id in (5, 3, None)]
        + [
            (page_id, "response", None, html or "")
            for page_id, _, html in [rows[1], *rows[4:]]
        ]
    )
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20forged"} < {
        record.uri for record in records
    }
    assert len(archives) > 2 and sum(archive.n_records for archive in archives) == len(
        rows
    )
    for archive in archives:
        decompressor = zlib.decompressobj(31)
        decompressor.decompress(Path.from_uri(archive.source).read_bytes())
        assert decompressor.eof and not decompressor.unused_data


def test_each_record_is_written_unchanged_as_a_gzip_member(spark, staging, tmp_path):
    output_dir = write_normalised_warc(
        spark, staging, gzip.compress(b"".join(EXTERNAL_WARC_RECORDS)), tmp_path
    )
    index_df = warc.read_index(spark, output_dir)
    entries = index_df.orderBy("offset").collect()
    content = Path(output_dir, entries[0].file).read_bytes()
    assert [
        gzip.decompress(content[entry.offset :][: entry.length]) for entry in entries
    ] == EXTERNAL_WARC_RECORDS
    assert gzip.decompress(content) == b"".join(EXTERNAL_WARC_RECORDS)
    resources_df = warc.read_indexed(
        index_df.filter("type = 'resource'"), output_dir, staging
    )
    expected = ("<urn:x:2>", None, b"\r\n\r\nWARC/1.0\r\n\xff")
    assert collect_row_counts(
        resources_df.select("record_id", "page_id", "payload")
    ) == {expected: 1}


@pytest.mark.parametrize(
    "damage", ["stream cut short", "record cut short", "no archive"]
)
def test_corrupt_archive_fails_without_committing_output(
    spark, staging, tmp_path, damage
):
    # These synthetic archives are intentionally corrupt.
    corrupt_archives = {
        "stream cut short": gzip.compress(b"".join(EXTERNAL_WARC_RECORDS))[:-12],
        "record cut short": gzip.compress(b"".join(EXTERNAL_WARC_RECORDS)[:-8]),
        "no archive": gzip.compress(b"plain text"),
    }
    with pytest.raises(PythonException, match="is damaged"):
        write_normalised_warc(spark, staging, corrupt_archives[damage], tmp_path)
    assert not list((tmp_path / "members").glob("*.warc.gz*"))


def test_empty_input_returns_no_records_and_non_empty_output_dir_is_rejected(
    spark, staging, tmp_path
):
    output_dir = staging.path("members")
    warc.normalise(
        warc.write_archives(
            table(spark, [], **PAGE_COLUMNS), staging.path("a"), staging
        ),
        output_dir,
        staging,
    )
    assert (
        warc.read_indexed(
            warc.read_index(spark, output_dir), output_dir, staging
        ).count()
        == 0
    )
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], **PAGE_COLUMNS), str(tmp_path), staging)
