from urllib.parse import unquote

import pytest

from spendcast.plans.export_reports import locate_rejected_lines
from spendcast.sources.csv_export import BOM, accepted_rows, parse_lines, read_export_files
from spendcast.schema import CSV_HEADER

# Made-up export lines for the test, with the usual defects of real exports.
LINES = [
    ("f1.csv", 1, "﻿" + CSV_HEADER),
    ("f1.csv", 2, "ana@x.com,USA,31.25,12.4,36.9,415,512.40"),
    ("f1.csv", 3, "ben@x.com,INDIA,2.9125e+01,1.1E1,41,77,318\r"),
    ("f1.csv", 4, " cem@x.com , uk , 27.3 , 13.1 , 35.2 , 655 , 471.90 "),
    ("f1.csv", 5, CSV_HEADER),
    ("f1.csv", 6, "dee@x.com,UK,n/a,11.7,36.4,502,433.10"),
    ("f1.csv", 7, "eva@x.com,UK,33.8,NULL,37.7,288,690.20"),
    ("f1.csv", 8, "fay@x.com,UK,30.1,1,5,36.6,731,555.00"),
    ("f1.csv", 9, "gus@x.com,UK,32.9,-,39.3,164"),
    ("f1.csv", 10, "hal@x.com,UK,34.4,9.6,38.8,290.5,612.70"),
    ("f1.csv", 11, "ida@x.com,UK,28.7,8.2,37.1,99999999999,587.30"),
    ("f1.csv", 12, ""),
    ("f1.csv", 14, "kim@x.com,UK,30.5,9.9,38.1,212,499.50\r\r"),
    ("f1.csv", 13, "j@x.com,,+1.5,.5,7.,-3,0"),
    ("f2.csv", 1, CSV_HEADER + "\r"),
    ("f2.csv", 2, "﻿k@x.com,USA,1,2,3,4,5"),
    ("f2.csv", 3, "ana@x.com,USA,31.25,12.4,36.9,415,512.40"),
]


def test_parse_accepts_and_rejects_lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    status = {(r.file_name, r.line_no): (r.status, r.reason) for r in parse_lines(df).collect()}
    assert status[("f1.csv", 1)][0] == "skipped"
    assert status[("f1.csv", 5)][0] == "skipped"
    assert status[("f1.csv", 12)][0] == "skipped"
    assert status[("f2.csv", 1)][0] == "skipped"
    for n in (2, 3, 4, 13):
        assert status[("f1.csv", n)] == ("accepted", None)
    assert status[("f1.csv", 6)] == ("rejected", "bad_number")
    assert status[("f1.csv", 7)] == ("rejected", "bad_number")
    assert status[("f1.csv", 8)] == ("rejected", "field_count")
    assert status[("f1.csv", 9)] == ("rejected", "field_count")
    assert status[("f1.csv", 10)] == ("rejected", "bad_integer")
    assert status[("f1.csv", 11)] == ("rejected", "bad_integer")
    # Only one carriage return belongs to the line end.
    assert status[("f1.csv", 14)] == ("rejected", "bad_number")
    # A byte-order mark only counts on the first line of a file.
    assert status[("f2.csv", 2)] == ("accepted", None)
    rows = {(r.file_name, r.line_no): r for r in accepted_rows(df).collect()}
    assert rows[("f1.csv", 3)].avg_session_length == 29.125
    assert rows[("f1.csv", 3)].time_on_app == 11.0
    assert rows[("f1.csv", 4)].email == "cem@x.com" and rows[("f1.csv", 4)].address == "uk"
    assert rows[("f1.csv", 13)].address == "" and rows[("f1.csv", 13)].length_of_membership == -3
    assert rows[("f2.csv", 2)].email == "﻿k@x.com"
    assert rows[("f2.csv", 3)].email == "ana@x.com"


def test_read_export_files_numbers_lines(spark, tmp_dir):
    with open(f"{tmp_dir}/a.csv", "w", newline="") as f:
        f.write(CSV_HEADER + "\r\nx@y.z,USA,1,2,3,4,5\r\n\r\n")
    lines = read_export_files(spark, tmp_dir)
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(1, CSV_HEADER + "\r"), (2, "x@y.z,USA,1,2,3,4,5\r"), (3, "\r")]
    assert [r.email for r in accepted_rows(lines).collect()] == ["x@y.z"]


# Made-up files for the test: byte-order marks, lone carriage returns, lines longer than a part, no
# line feed at the end, and nothing at all.
FILES = {
    "marked.csv": BOM + "né,1\r\n" + "".join(f"row {i}{'x' * (i % 40)}\n" for i in range(200)),
    "open end.csv": "\n\n" + BOM + "a\rb\n" + "long " * 100 + "\nlast",
    "marked open end.csv": BOM + BOM + "only",
    "mark.csv": BOM + "\n",
    "feeds.csv": "\n" * 150,
    "empty.csv": "",
}


@pytest.mark.parametrize("part_bytes", [7, 64, 1 << 20])
def test_line_numbers_do_not_depend_on_how_files_are_divided(spark, tmp_dir, part_bytes):
    for name, text in FILES.items():
        with open(f"{tmp_dir}/{name}", "w", newline="", encoding="utf-8") as f:
            f.write(text)
    sizes = {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.openCostInBytes": 1}
    old = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        lines = read_export_files(spark, tmp_dir)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    got = sorted((unquote(r.file_name.rsplit("/", 1)[1]), r.line_no, r.line) for r in lines.collect())
    want = []
    for name, text in FILES.items():
        pieces = text.split("\n")
        pieces = pieces if pieces[-1] else pieces[:-1]
        want += [(name, i, line) for i, line in enumerate(pieces, 1)]
    assert got == sorted(want)


def test_rejected_lines_are_located_in_their_file(spark, tmp_dir):
    # Made-up export file: the first line is marked and bad, and a good line comes between.
    with open(f"{tmp_dir}/a.csv", "w", newline="", encoding="utf-8") as f:
        f.write(BOM + "bad\r\n" + CSV_HEADER + "\n\na@x.com,UK,1,2,3,4,5\nb@x.com,UK,1,2,3,4.5,5\n")
    found = locate_rejected_lines(spark, tmp_dir).orderBy("line_no").collect()
    assert [(r.line_no, r.line, r.reason) for r in found] == [
        (1, BOM + "bad\r", "field_count"), (5, "b@x.com,UK,1,2,3,4.5,5", "bad_integer")]


def test_read_csv_with_declared_schema_sets_bad_lines_aside(spark, tmp_dir):
    from spendcast.sources.tables import read_csv

    # Made-up export file for the test: a padded line, a scientific number, a bad number.
    with open(f"{tmp_dir}/a.csv", "w", newline="") as f:
        f.write(CSV_HEADER + "\r\n" + " a@x.com , USA , 31.2 , 12.4 , 36.9 , 415 , 512.4 \r\n"
                "b@x.com,UK,2.9125e+01,1,2,77,318\r\n" "c@x.com,UK,n/a,1,2,77,318\r\n\r\n")
    rows = read_csv(spark, tmp_dir, quarantine=True).collect()
    assert len(rows) == 3
    by_email = {r.email: r for r in rows if r._corrupt_record is None}
    assert by_email["a@x.com"].address == "USA" and by_email["a@x.com"].length_of_membership == 415
    assert by_email["b@x.com"].avg_session_length == 29.125
    assert [r._corrupt_record for r in rows if r._corrupt_record] == ["c@x.com,UK,n/a,1,2,77,318"]
    with pytest.raises(Exception):
        read_csv(spark, tmp_dir).collect()
    inferred = read_csv(spark, f"{tmp_dir}/a.csv", schema=None)
    assert "Email" in inferred.columns
