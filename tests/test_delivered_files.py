"""Reading delivered text files into numbered lines, across many small splits."""

from __future__ import annotations

from flightdeck.sources.delivered_files import read_delivered_files


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    # Made-up file contents: a header, data lines, a blank line and a BOM.
    files = {
        "ontime_a.csv": ["﻿\"A\",\"B\",", "1,x,", "2,\"y, z\",", "", "3,w,"],
        "ontime_b.csv": ["\"A\",\"B\","] + [f"{i},v{i}," for i in range(1, 300)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = sorted((r["file_name"], r["line_no"], r["line"])
                     for r in read_delivered_files(spark, str(tmp_path / "*.csv")).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    # The text source drops a UTF-8 byte order mark, as line cleaning would.
    want = sorted((name, i + 1, line.removeprefix("\ufeff"))
                  for name, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_equal_names_in_two_folders_stay_apart(spark, tmp_path):
    # Made-up files that list their columns in different orders.
    for folder, lines in {"a": ["x,y", "1,2"], "b": ["y,x", "2,1"], "c": ["only"]}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / ("other.csv" if folder == "c" else "same.csv")).write_text("\n".join(lines))
    rows = read_delivered_files(spark, str(tmp_path / "*" / "*.csv")).collect()
    files = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        files.setdefault(r["file_name"], []).append(r["line"])
    assert files.pop("other.csv") == ["only"]
    assert {name[-10:]: lines for name, lines in files.items()} == {"a/same.csv": ["x,y", "1,2"], "b/same.csv": ["y,x", "2,1"]}


def test_cleaning_files_on_disk_equals_cleaning_the_line_table(spark, tmp_path, sf01):
    import os

    from flightdeck.operators import cleaning as C
    from flightdeck.operators.raw_files import RawFiles
    from flightdeck.sources.tables import read_table

    from .conftest import rows_of

    lines = read_table(spark, sf01, "raw_csv_lines")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        text = "\n".join(line for _, line in sorted(rows)) + "\n"
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    from_disk = read_delivered_files(spark, os.path.join(str(tmp_path), "*.csv"))
    a = C.dedup_flights(C.typed_flights(RawFiles(from_disk).raw_rows()))
    b = C.dedup_flights(C.typed_flights(RawFiles(lines).raw_rows()))
    assert rows_of(a) == rows_of(b)
