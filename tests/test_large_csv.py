"""Tests that large CSV files are split across tasks and yield the same rows as a single-task read."""

import bz2
import csv
import gzip
import io
from collections import Counter
from random import Random

import pytest

from rinkbook import schemas
from rinkbook.sources import records
from rinkbook.sources.catalog import read_csv_table
from rinkbook.sources.delimited import scan_csv
from tests.support import explain_plan, settings
from tests.traffic import traffic

NOTES = schemas.struct(number=schemas.INT, note=schemas.TEXT, author=schemas.TEXT)


@pytest.fixture
def every_file_is_large(spark, monkeypatch):
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 0)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        yield


def edge_case_notes(count: int, seed: int) -> list[tuple]:
    """Generate synthetic rows whose text fields are mostly quotes, commas and line breaks."""
    rng = Random(seed)

    def random_text() -> str:
        fragments = ['"', '""', ",", "\n", "\n\n", '","', "1,b,c\n", " ", "é"]
        return "".join(rng.choices(fragments, k=rng.randint(1, 6)))

    return [(number, random_text(), random_text()) for number in range(count)]


def as_csv(rows: list[tuple], line_ending: str = "\n") -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator="\n").writerows([NOTES.names, *rows])
    return buffer.getvalue().replace("\n", line_ending).encode()


def test_multiline_fields_round_trip_across_split_boundaries(
    spark, tmp_path, every_file_is_large
):
    expected = Counter()
    for i, line_ending in enumerate(["\n", "\r\n", "\r"]):
        rows = edge_case_notes(200, seed=i)
        rows += [
            (-1, "7,looks like,a row\n" * 200, "longer than three blocks"),
            *rows[:3],
        ]
        (tmp_path / f"notes [{i}] 50%+.csv").write_bytes(as_csv(rows, line_ending))
        expected.update(rows)
    assert (
        Counter(map(tuple, read_csv_table(spark, str(tmp_path), NOTES).collect()))
        == expected
    )


def test_each_task_processes_less_than_a_third_of_multiline_file(
    spark, tmp_path, every_file_is_large
):
    (tmp_path / "notes.csv").write_bytes(
        content := as_csv(edge_case_notes(1500, seed=3))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}), traffic(
        spark
    ) as metrics:
        assert read_csv_table(spark, str(tmp_path), NOTES).count() == 1500
    assert 0 < max(metrics.task_rows) < content.count(b"\n") / 3
    assert not any("Python" in step or "Arrow" in step for step in metrics.steps)


def test_file_with_single_line_records_is_split_without_shuffle(
    spark, tmp_path, every_file_is_large
):
    rows = [
        (number, note.replace("\n", ";"), "desk")
        for number, note, _ in edge_case_notes(500, seed=4)
    ]
    (tmp_path / "notes.csv").write_bytes(as_csv(rows))
    df = read_csv_table(spark, str(tmp_path), NOTES)
    assert df.rdd.getNumPartitions() > 5 and "Exchange" not in explain_plan(df)
    assert sorted(df.collect()) == rows


def test_small_and_unsplittable_files_are_not_prescanned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 1000)
    (tmp_path / "small.csv").write_bytes(as_csv(edge_case_notes(5, seed=5)))
    (tmp_path / "large.csv.gz").write_bytes(
        gzip.compress(as_csv(edge_case_notes(500, seed=6)))
    )
    with traffic(spark) as metrics:
        df = read_csv_table(spark, str(tmp_path), NOTES)
    assert (metrics.rows_read, df.count()) == (0, 505)


def test_split_and_whole_file_reads_return_same_rows_and_errors(
    spark, tmp_path, every_file_is_large, monkeypatch
):
    # Deliberately malformed test data.
    files = {
        "stray quotes.csv": b'number,note,author\n1,5\'11" tall,a\n2,"x\ny",b\n3,"shut"off,c\n4,d,e"\n5,f,g',
        "late header.csv": b'\n\n"two\nlines",AUTHOR,note,number\n\nx,a,"b\n\nc",1\n\n,"",NA,2\n',
        "marked.csv": b'\xef\xbb\xbf"note",number,author\r\n"a\r\nb\nc",1,d\r\n\r\n',
        "returns.csv": b'number,note,author\n1,"a\r\nb\rc",d\n',
        "faults.csv": b'number,note,author\nmany,"a\nb",c\n1,"a\nb"\n2,"a\nb",c,d\n',
        "cut off.csv": b'number,note,author\n1,a,b\n2,c,"d\ne',
        "spaces.csv": b"number,note,author\n  \n1,a,b\n",
        "header only.csv": b'number,note,author,"a\nb"\n',
        "packed.csv.bz2": bz2.compress(as_csv(edge_case_notes(20, seed=7))),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    split_rows = sorted(map(str, scan_csv(spark, str(tmp_path), NOTES).collect()))
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 1 << 20)
    assert (
        split_rows == sorted(map(str, scan_csv(spark, str(tmp_path), NOTES).collect()))
        and len(split_rows) == 36
    )
