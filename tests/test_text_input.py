"""Plain text files in place of line tables, and runs that tolerate no bad lines."""

from __future__ import annotations

import os

import pytest
from conftest import lines_df

from tallyline.__main__ import main
from tallyline.jobs import links, posts, streaming, titles
from tallyline.sources.strict import BAD_LINES, BadLineError
from tallyline.sources.text import read_line_files


def write(folder: str, name: str, content: bytes) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as out:
        out.write(content)


def test_line_ids_count_the_bytes_before_each_line(spark, scratch):
    write(f"{scratch}/t", "a.txt", "één\r\n\r\nb\rc\n".encode())
    write(f"{scratch}/t", "b.txt", b"\r\r\nd\n\n")
    write(f"{scratch}/t", "c.txt", b"")
    write(f"{scratch}/t", "d.txt", b"last")
    got = [tuple(r) for r in read_line_files(spark, f"{scratch}/t").orderBy("line_id").collect()]
    assert got == [(0, "één"), (7, ""), (9, "b"), (11, "c"), (13, ""), (14, ""), (16, "d"), (18, ""), (19, "last")]


def test_line_ids_do_not_depend_on_the_splits(spark, scratch):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(2000)]
    write(scratch, "t.txt", "".join(f"{line}\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = [tuple(r) for r in read_line_files(spark, f"{scratch}/t.txt").orderBy("line_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected, start = [], 0
    for line in lines:
        expected.append((start, line))
        start += len(line) + 1
    assert got == expected


def test_jobs_read_text_files(spark, scratch, capsys):
    write(scratch, "title_lines.txt", b"The_red_fox\nred_Fox\nred-hen\n")
    write(scratch, "stopwords.txt", b"the\n")
    assert main(["top_titles", scratch, "--set", "n=1"]) == 0
    assert "|red |3" in capsys.readouterr().out
    write(scratch, "more.list", b"red\nthe\n")
    counts = titles.title_count(spark, scratch, stopwords=f"{scratch}/more.list")
    assert {tuple(r) for r in counts.collect()} == {("fox", 2), ("hen", 1)}


def test_strict_runs_stop_at_the_first_bad_line(spark, scratch):
    lines_df(spark, ["1: 2", "x: 1", "", "2: 1"]).write.parquet(f"{scratch}/link_lines.parquet")
    lines_df(spark, ["1,5,,,,a", "2,6,,5"]).write.parquet(f"{scratch}/post_lines.parquet")
    assert links.in_degree(spark, scratch).count() == 2
    spark.conf.set(BAD_LINES, "fail")
    try:
        with pytest.raises(BadLineError, match="link_lines: line_id 10 .*'x: 1'"):
            links.orphan_pages(spark, scratch, report_dir=f"{scratch}/report")
        assert not os.path.exists(f"{scratch}/report")
        with pytest.raises(BadLineError):
            streaming.streaming_in_degree(spark, scratch, f"{scratch}/run")
        assert not os.path.exists(f"{scratch}/run")
        assert posts.question_answers(spark, scratch).count() == 1
    finally:
        spark.conf.unset(BAD_LINES)
