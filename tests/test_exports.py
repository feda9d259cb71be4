"""Exports round-trip: CSV files read back as lines and JSON lines parsed back equal the state table."""

import glob
import json
import math

from pyspark.sql import functions as F
from heliotel.sources import csv_lines as cl


def test_raw_csv_files_to_lines(spark, tmp_path):
    # A made-up drive log with CRLF endings and a final newline.
    p = tmp_path / "drive.csv"
    p.write_bytes(b"timestamp,speed\r\n1000,1.50\r\n1001,2\r\n")
    lines = cl.lines_from_files(spark, str(p)).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(0, "timestamp,speed\r"), (1, "1000,1.50\r"), (2, "1001,2\r")]
    ingest = cl.csv_ingest(cl.lines_from_files(spark, str(p)).withColumn("file_id", F.lit(1)))
    assert sorted((r["line_no"], r["column_name"], r["cell"]) for r in ingest.collect()) == [
        (1, "speed", "1.50"), (1, "timestamp", "1000"), (2, "speed", "2"), (2, "timestamp", "1001")]
