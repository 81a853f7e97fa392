import gzip
import hashlib
import re
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest

from reelwise.llm.warc import read_warc, write_warc
from reelwise.operators.frames import create_local_df
from reelwise.sources import filesystem
from tests.llm.samples import make_random_text, with_conflicting_columns
from tests.support import collect_records, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_OPTIONS = {"shard_bytes": 30_000, "file_bytes": 4_000}


@pytest.fixture
def crawl():
    """Return synthetic pages, a third of which share the same payload."""
    rng = np.random.default_rng(0)
    duplicate_html = make_random_text(rng, 60)
    return [
        (
            n,
            f"https://example.org/{n}",
            duplicate_html if n % 3 == 2 else make_random_text(rng, 60),
        )
        for n in range(150)
    ]


def read_archive_files(folder):
    return {
        path.name: path.read_bytes() for path in sorted(Path(folder).glob("*.warc.gz"))
    }


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, as_if_large, crawl, tmp_path
):
    manifest = collect_records(
        write_warc(
            create_local_df(spark, crawl, PAGES_SCHEMA),
            str(tmp_path),
            **SMALL_FILE_OPTIONS,
        )
    )
    rows = sorted(
        collect_records(read_warc(spark, str(tmp_path))), key=itemgetter("page_id")
    )
    records_by_id = {row["record_id"]: row for row in rows}
    for row, (page_id, url, html) in zip(rows, crawl, strict=True):
        is_revisit = page_id % 3 == 2 and page_id != 2
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", 2) if is_revisit else ("response", None)
        )
        assert (
            row["url"],
            records_by_id[row["refers_to_record"] or row["record_id"]]["payload"],
        ) == (url, html.encode())
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(html),
            hashlib.sha256(html.encode()).hexdigest(),
        )

    files = read_archive_files(tmp_path)
    manifest_by_file = {
        entry["file"]: (entry["bytes"], entry["sha256"]) for entry in manifest
    }
    assert manifest_by_file == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert (
        len({entry["shard"] for entry in manifest})
        == sum(len(html) + 512 for *_, html in crawl) // 30_000 + 1
    )
    assert max(map(len, files.values())) <= 4_000
    ids_in_file_order = re.findall(
        rb"\nWARC-Page-ID: (\d+)", gzip.decompress(b"".join(files.values()))
    )
    assert list(map(int, ids_in_file_order)) == list(range(150))


def test_output_files_are_independent_of_row_order_and_partitioning(
    spark, configure, crawl, tmp_path
):
    write_warc(
        create_local_df(spark, crawl, PAGES_SCHEMA),
        str(tmp_path / "one"),
        **SMALL_FILE_OPTIONS,
    )
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    write_warc(
        create_local_df(spark, crawl[::-1], PAGES_SCHEMA).repartition(5),
        str(tmp_path / "the other"),
        **SMALL_FILE_OPTIONS,
    )
    assert (
        read_archive_files(tmp_path / "one")
        == read_archive_files(tmp_path / "the other")
        != {}
    )


def test_interrupted_write_is_not_committed_and_can_be_retried(
    spark, crawl, tmp_path, monkeypatch
):
    pages = create_local_df(spark, crawl, PAGES_SCHEMA)
    folder = str(tmp_path)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", raise_interrupted)
        write_warc(pages.limit(40), folder, **SMALL_FILE_OPTIONS)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_warc(spark, folder)
    write_warc(pages, folder, **SMALL_FILE_OPTIONS)
    assert read_warc(spark, folder).count() == 150
    with pytest.raises(FileExistsError):
        write_warc(pages, folder)


def test_read_detects_corrupted_payload(spark, tmp_path):
    write_warc(
        create_local_df(spark, [(1, "https://example.org", "intact")], PAGES_SCHEMA),
        str(tmp_path),
    )
    ((name, content),) = read_archive_files(tmp_path).items()
    # The payload is deliberately corrupted for the test.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"intact", b"broken"))
    )
    with pytest.raises(Exception, match="is damaged"):
        collect_records(read_warc(spark, str(tmp_path)))


def test_edge_case_pages_round_trip(spark, tmp_path):
    below_threshold = "é" * 49 + "x"
    at_threshold = "é" * 50
    large_html = "long " * 600_000
    fake_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a", below_threshold),
        (4, "a", below_threshold),
        (5, "a", at_threshold),
        (5, "a", at_threshold),
    ]
    rows += [
        (6, "a", at_threshold),
        (7, "http://x/é b\r\nWARC-Type: x", fake_warc_header),
        (None, "a", large_html),
        (-8, "a", large_html),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA), "digest", "payload", "shard"
    )
    write_warc(pages, str(tmp_path), **SMALL_FILE_OPTIONS)
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_tuples(
        records_df.select("page_id", "record_type", "refers_to", "payload_bytes", "url")
    ) == [
        (None, "response", None, len(large_html), "a"),
        (-8, "revisit", None, len(large_html), "a"),
        (1, "response", None, 0, "about:blank"),
        (2, "response", None, 0, "about:blank"),
        (3, "response", None, 99, "a"),
        (4, "response", None, 99, "a"),
        (5, "response", None, 100, "a"),
        (5, "revisit", 5, 100, "a"),
        (6, "revisit", 5, 100, "a"),
        (
            7,
            "response",
            None,
            len(fake_warc_header),
            "http://x/%C3%A9%20b%0D%0AWARC-Type:%20x",
        ),
    ]
    assert records_df.select("record_id").distinct().count() == len(rows)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        collect_records(
            write_warc(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
        )
        == []
    )
    assert collect_records(read_warc(spark, str(tmp_path / "new"))) == []
