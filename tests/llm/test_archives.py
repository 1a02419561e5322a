"""Tests for WARC archives and fixity audits. All pages and file corruption are synthetic."""

import gzip
import shutil
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pytest

from skyledger.llm.fixity import audit_fixity, build_forest
from skyledger.llm.warc import read_warc, write_warc
from tests.comparing import collect_by_key
from tests.faults import fail_first_attempt
from tests.llm.corpora import random_text, table, with_clashing_columns

CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)
FIRST, SECOND, THIRD = (f"pages-00000{index}.warc.gz" for index in range(3))


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write three WARC files and return their folder and the records of the first file."""
    folder = tmp_path_factory.mktemp("archive")
    rng = Random(1)
    rows = [
        (n, f"https://pages.invalid/{n}", random_text(rng, 200)[:1000])
        for n in range(300)
    ]
    write_warc(pages(spark, rows), str(folder), CAPTURED_AT, file_bytes=120_000)
    return (
        folder,
        read_warc(spark, str(folder))
        .filter(f"file = '{FIRST}'")
        .orderBy("offset")
        .collect(),
    )


@pytest.fixture
def replicas(archive, tmp_path):
    return {
        name: shutil.copytree(archive[0], tmp_path / f"replica {name}")
        for name in "abc"
    }


def splice_file(path, offset, delete_count, replacement):
    data = path.read_bytes()
    path.write_bytes(data[:offset] + replacement + data[offset + delete_count :])


def audit_replicas(spark, replicas):
    folders = {name: str(folder) for name, folder in replicas.items()}
    return audit_fixity(
        build_forest(spark, folders, range_bytes=2048, fanout=4, split_bytes=10_000)
    )


def get_findings(report, scope):
    return {
        (row.replica, row.file, row.offset): row.status
        for row in report
        if row.scope == scope and row.status != "intact"
    }


def test_edge_case_pages_round_trip_across_task_retries_and_split_sizes(
    spark, tmp_path
):
    rows = [
        (1, "https://a.invalid/é", "<p>é</p>"),
        (1, "https://a.invalid/é", "<p>é</p>"),
        (None, None, None),
        (2, "u", ""),
    ]
    rows += [
        (3, "a b\r\nX: y", "WARC/1.1\r\n\r\n"),
        (4, "long", random_text(Random(2), 300_000)),
    ]
    write_warc(
        fail_first_attempt(with_clashing_columns(pages(spark, rows))),
        str(tmp_path),
        CAPTURED_AT,
    )
    (tmp_path / "plain.warc").write_bytes(
        gzip.decompress((tmp_path / FIRST).read_bytes())
    )
    normalized_urls = {None: "about:blank", "a b\r\nX: y": "a%20b%0D%0AX:%20y"}
    expected = Counter(
        (normalized_urls.get(url, url), html or "") for _, url, html in rows * 2
    )
    for split_bytes in (1 << 26, 50_001):
        records = read_warc(spark, str(tmp_path), split_bytes).collect()
        assert (
            Counter(
                (row.fields["warc-target-uri"], row.payload.decode()) for row in records
            )
            == expected
        )
    assert len({row.fields["warc-record-id"] for row in records}) == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), str(tmp_path), CAPTURED_AT)


def test_identical_replicas_have_equal_merkle_roots(spark, replicas):
    report = audit_replicas(spark, replicas).collect()
    assert Counter((row.scope, row.status) for row in report) == {("file", "intact"): 9}
    assert (
        len({(row.file, row.actual) for row in report})
        == len({row.actual for row in report})
        == 3
    )


def test_majority_vote_locates_corruption_in_any_replica(spark, archive, replicas):
    records = archive[1]
    second_size = (replicas["a"] / SECOND).stat().st_size
    splice_file(replicas["a"] / FIRST, records[40].offset + 100, 2, b"\xde\xad")
    splice_file(replicas["b"] / FIRST, records[7].offset + 4, 1, b"\x01")
    splice_file(replicas["b"] / SECOND, second_size, 0, b"\x00")
    (replicas["c"] / THIRD).unlink()
    report = audit_replicas(spark, replicas).collect()
    assert get_findings(report, "file") == {
        ("a", FIRST, 0): "changed",
        ("b", FIRST, 0): "changed",
        ("b", SECOND, 0): "changed",
        ("c", THIRD, 0): "missing",
    }
    report = [row for row in report if row.file != THIRD]
    corruptions = [
        ("a", FIRST, records[40].offset + 100),
        ("b", FIRST, records[7].offset + 4),
        ("b", SECOND, second_size),
    ]
    assert get_findings(report, "range") == {
        (name, file, offset // 2048 * 2048): "changed"
        for name, file, offset in corruptions
    }
    assert get_findings(report, "record") == {
        ("a", FIRST, records[40].offset): "missing"
    }
    assert [row.url for row in report if row.scope == "record"] == [
        records[40].fields["warc-target-uri"]
    ]


def test_two_replica_audit_trusts_first_and_reports_shifted_records_as_moved(
    spark, archive, replicas
):
    tampered, *later_records = archive[1][-3:]
    original = gzip.decompress(
        (replicas["b"] / FIRST).read_bytes()[
            tampered.offset : tampered.offset + tampered.length
        ]
    )
    splice_file(
        replicas["b"] / FIRST,
        tampered.offset,
        tampered.length,
        gzip.compress(original.replace(b"200 OK", b"404 No"), 0),
    )
    report = audit_replicas(spark, {name: replicas[name] for name in "ab"}).collect()
    assert get_findings(report, "record") == {
        ("b", FIRST, tampered.offset): "changed"
    } | {("b", FIRST, row.offset): "moved" for row in later_records}


def test_audit_skips_subtrees_with_matching_digests(spark, replicas):
    splice_file(replicas["a"] / FIRST, 50, 2, b"\xde\xad")
    forest = build_forest(
        spark,
        {name: str(folder) for name, folder in replicas.items()},
        range_bytes=2048,
        fanout=4,
    )
    leaves_df, *upper_levels = forest.levels
    pruned_forest = forest._replace(
        levels=[leaves_df.filter("replica != 'b' OR node < 4"), *upper_levels]
    )
    assert collect_by_key(
        audit_fixity(pruned_forest).filter("scope = 'range'"), "replica", "offset"
    ) == {"a": 0}


def test_handles_empty_input_and_missing_files(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path), CAPTURED_AT).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
    assert (
        audit_replicas(spark, {"a": tmp_path, "b": tmp_path / "absent"}).collect() == []
    )


def test_captures_of_same_url_are_distributed_across_files(spark, tmp_path):
    rng = Random(2)
    rows = [
        (None, "https://pages.invalid/", random_text(rng, 200)[:1000])
        for _ in range(300)
    ]
    files = write_warc(
        pages(spark, rows), str(tmp_path), CAPTURED_AT, file_bytes=75_000
    ).collect()
    assert sum(file.records for file in files) == len(rows)
    assert max(file.records for file in files) < len(rows) / 2
