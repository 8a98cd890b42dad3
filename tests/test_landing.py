"""Scanning a landing folder of CSV files (made up for the test) into landed
lines, and reading saved feed responses with the fixed feed schema."""

import csv
import os
import random

import pytest

from tremorspark.sources import landing


def test_scan_landing_csv(spark, tmp_path):
    root = tmp_path / "landing" / "2025-10"
    root.mkdir(parents=True)
    (root / "JAPAN_EMSC_cleaned_00_00001.csv").write_text(
        "﻿date_time_UTC,Month,latitude_deg,region,data_source\n"
        '2025-09-15 12:00:00,September,35.1,"KUROSHIO ISLANDS, JAPAN",EMSC\n'
        '2025-09-16 12:00:00,,35.2," padded ""quoted"" ",\n', encoding="utf-8")
    (root / "api_dump_00_00002.csv").write_text(
        "Datetime,time,lat\r\n01/02/2025 23:35:04,,30.5\r\n", encoding="utf-8")
    (root / "notes.txt").write_text("not a csv\n", encoding="utf-8")
    df = landing.scan_landing_csv(spark, [str(tmp_path / "landing"), str(root)])
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], tuple(r["header"]), tuple(r["cells"]))
                 for r in df.collect())
    assert got == [
        ("JAPAN_EMSC_cleaned_00_00001.csv", 2,
         ("date_time_UTC", "Month", "latitude_deg", "region", "data_source"),
         ("2025-09-15 12:00:00", "September", "35.1", "KUROSHIO ISLANDS, JAPAN", "EMSC")),
        ("JAPAN_EMSC_cleaned_00_00001.csv", 3,
         ("date_time_UTC", "Month", "latitude_deg", "region", "data_source"),
         ("2025-09-16 12:00:00", None, "35.2", ' padded "quoted" ', None)),
        ("api_dump_00_00002.csv", 2, ("Datetime", "time", "lat"),
         ("01/02/2025 23:35:04", None, "30.5")),
    ]
    assert all(r["landed_at"] is not None for r in df.collect())


def test_distinct_roots():
    assert landing.distinct_roots(["/a/b", "/a", "/a/", "/c/d", "/c/de"]) == ["/a", "/c/d", "/c/de"]


def test_read_feed_csv(spark, tmp_path):
    header = ("time,latitude,longitude,depth,mag,magType,nst,gap,dmin,rms,net,id,updated,place,type,"
              "horizontalError,depthError,magError,magNst,status,locationSource,magSource")
    line = ('2025-10-07T03:08:14.134Z,30.5964,124.7311,75.729,4.1,mb,63,210,6.226,0.49,xq,xq1,'
            '2025-10-07T04:04:51.306Z,"107 km N of Ōsugi, Japan",earthquake,12.62,11.954,0.065,13,'
            'automatic,xq,xq')
    (tmp_path / "feed.csv").write_text(header + "\n" + line + "\n", encoding="utf-8")
    rows = landing.read_feed_csv(spark, str(tmp_path / "feed.csv")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["mag"], r["place"], r["status"], r["nst"]) == (4.1, "107 km N of Ōsugi, Japan", "automatic", 63.0)
    assert r["fetched_at"] is not None


def _rows(found):
    return sorted((os.path.basename(r["file_path"]), r["line_no"], tuple(r["header"]), tuple(r["cells"])) for r in found.collect())


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_a_file_read_in_many_splits_gives_the_rows_of_a_plain_reader(spark, tmp_path, small_splits, line_break):
    pick = random.Random(11)
    pieces = ["a", "1.5", ",", '"', line_break, " ", "é", '"",', "x" * 40]
    expected = []
    for name in ("one.csv", "two.csv"):
        rows = [["".join(pick.choice(pieces) for _ in range(pick.randint(0, 6))) for _ in range(3)] for _ in range(150)]
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=line_break).writerows([["p", "q", "r"], *rows])
        line = 2
        for row in rows:
            expected.append((name, line, ("p", "q", "r"), tuple(row)))
            line += 1 + sum(cell.count("\n") for cell in row)
    assert landing._lines(spark, str(tmp_path), "*.csv", True).select("split").distinct().count() > 20
    assert _rows(landing.scan_landing_csv(spark, str(tmp_path))) == sorted(expected)


def test_very_long_values_missing_words_and_stray_quotes(spark, tmp_path):
    long_text = 'so ""said"", it\n' * 70_000  # over 1 MB
    (tmp_path / "long.csv").write_text(f'a,b\n"{long_text}",N/A\n\n5" pipe,"NaN"\nNaN,"open\nlast,row,more\n', encoding="utf-8")
    (tmp_path / "header.csv").write_text("a,b\n", encoding="utf-8")
    (tmp_path / "empty.csv").write_text("", encoding="utf-8")
    found = _rows(landing.scan_landing_csv(spark, str(tmp_path)))
    assert [(line, cells) for _, line, _, cells in found] == [
        (2, (long_text.replace('""', '"'), None)), (70_004, ('5" pipe', "NaN")), (70_005, (None, '"open')), (70_006, ("last", "row"))]


def test_files_are_scanned_once(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text('time,mag\n2025-01-01,"4.1"\n2025-01-02,\n')
    found = landing.scan_landing_csv(spark, str(tmp_path))
    assert sorted(r["cells"][0] for r in found.collect()) == ["2025-01-01", "2025-01-02"]
    found.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan text") == 1
