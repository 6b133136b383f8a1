"""Text readers and table streams: exact round trips through files the tests write."""

from __future__ import annotations

import os

from tallyline.sources.tables import read_table
from tallyline.sources.text import read_key_values, read_lines, read_list
from tallyline.streaming.analyses import StreamRun, in_degree
from tallyline.streaming.sources import table_stream


def write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_read_lines_and_lists_keep_items_exactly(spark, scratch):
    write_text(f"{scratch}/stop.txt", "the\nList\nthe \n\nof\nof\n")
    assert [r.text for r in read_lines(spark, f"{scratch}/stop.txt").collect()] == ["the", "List", "the ", "", "of", "of"]
    write_text(f"{scratch}/league.txt", "5\n 7\nx\n99\n")
    assert sorted(r.page for r in read_list(spark, f"{scratch}/league.txt", "bigint", "page").collect()) == [5, 7, 99]


def test_key_values_split_at_the_first_tab(spark, scratch):
    write_text(f"{scratch}/kv.txt", "a\t1\n\t2\nb\tc\td\nnotab\n")
    got = [(r.key, r.value) for r in read_key_values(spark, f"{scratch}/kv.txt").collect()]
    assert got == [("a", "1"), ("", "2"), ("b", "c\td"), ("notab", "")]


def test_table_stream_reads_a_table_file_or_folder(spark, sf0001, scratch):
    expected = read_table(spark, sf0001, "link_lines").count()
    first = in_degree(table_stream(spark, sf0001, "link_lines"), StreamRun(f"{scratch}/c1", f"{scratch}/t1"))
    folder = f"{scratch}/data"
    os.makedirs(folder)
    read_table(spark, sf0001, "link_lines").repartition(3).write.parquet(f"{folder}/link_lines.parquet")
    second = in_degree(table_stream(spark, folder, "link_lines"), StreamRun(f"{scratch}/c2", f"{scratch}/t2"))
    assert expected > 0
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
