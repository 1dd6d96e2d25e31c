"""Round-trip tests for WARC archives. All pages, forged records and corrupt records are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.building import collect_sorted_tuples
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text, run_sql
from wayclock.llm import queries, sql, warc
from wayclock.llm.warc_records import format_record

SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(page_id: int, block: bytes, compress: bool = False) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Page-ID": page_id}, block, compress
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, compress):
    forged_records = (make_resource_record(666, b"forged") * 40).decode()
    long_page = generate_text(20_000, 0)
    archive_dir = f"{tmp_path}/my crawl"
    pages = [
        (1, "http://example.com/a", "<p>é</p>"),
        (9, "http://example.com/\r\nWARC-Type: forged", "<p>é</p>"),
        (None, None, "<p>é</p>"),
        (2, None, None),
        (3, "", ""),
        (4, "http://example.com/b", forged_records),
        *[(5, "http://example.com/c", long_page)] * 2,
    ]
    assert (
        warc.write_archives(
            make_documents_df(spark, pages, SCHEMA), archive_dir, compress=compress
        )
        == 8
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, range_bytes=1500)
    )
    actual = Counter(
        (r.page_id, r.record_type, r.refers_to, r.payload.decode())
        for r in records.collect()
    )
    assert actual == {
        (1, "revisit", 9, "<p>é</p>"): 1,
        (9, "response", None, "<p>é</p>"): 1,
        (None, "revisit", 9, "<p>é</p>"): 1,
        (2, "revisit", 3, ""): 1,
        (3, "response", None, ""): 1,
        (4, "response", None, forged_records): 1,
        (5, "response", None, long_page): 2,
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(make_documents_df(spark, pages, SCHEMA), archive_dir)


@pytest.mark.parametrize("range_bytes", [150, 1 << 20])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    # The last inner record shares the outer record's terminator, so it is followed directly by a real record.
    nested = (make_resource_record(-1, b"inner") * 3).removesuffix(b"\r\n\r\n")
    (tmp_path / "plain.warc").write_bytes(
        b"".join(make_resource_record(n, nested) for n in range(12))
    )
    gzip_members = [
        gzip.compress(
            make_resource_record(n, make_resource_record(-1, b"inner", True) * 3), 0
        )
        for n in range(12, 20)
    ]
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "empty.warc").touch()
    assert collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path), range_bytes), "page_id"
    ) == [(n,) for n in range(20)]


@pytest.mark.parametrize(
    "content",
    [
        b"junk" + make_resource_record(1, b"a"),
        make_resource_record(1, b"a") + make_resource_record(2, b"bcd")[:-6],
    ],
)
def test_corrupt_archive_fails_the_job(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="damaged.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_small_payloads_are_not_deduplicated_and_archives_are_standard_gzip(
    spark, output
):
    pages = make_documents_df(
        spark,
        [(n, None, html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])],
        SCHEMA,
    )
    warc.write_archives(pages, output, min_revisit_bytes=4)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(output).iterdir()
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_corpus_round_trip_matches_reference_sql(spark, medium_dataset):
    expected = run_sql(sql.WARC_ROUND_TRIP_SQL, medium_dataset)
    assert_same_rows(queries.warc_round_trip(spark, medium_dataset).toArrow(), expected)


def test_empty_input_produces_no_records(spark, output):
    assert warc.write_archives(make_documents_df(spark, [], SCHEMA), output) == 0
    assert warc.resolve_revisits(warc.read_archives(spark, output)).collect() == []
