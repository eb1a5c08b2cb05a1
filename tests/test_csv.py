"""CSV files with fields that span lines, read in one task a file and in many."""

import csv

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tests.oracle import normalise
from vidstack.sources.files import scan_csv

SCHEMA = StructType([StructField("id", LongType()), StructField("text", StringType()), StructField("x", DoubleType())])


@pytest.mark.parametrize("block", ["60", "1000000"])
def test_files_are_split_between_records(spark, tmp_path, block):
    # Made-up rows: fields over many lines, doubled quotes, commas, blanks at the ends, missing cells.
    texts = ["plain", 'with "quotes", and\nlines', "\n\n", "", "NA", " é \r\n x ", '"', "long\n" * 60, 'a,"b\n",c\n']
    for name in ("a", "b"):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            rows = csv.writer(file, lineterminator="\n")
            rows.writerow(["id", "text\n" * 20, "x"])
            rows.writerows([i, texts[i * 7 % len(texts)], i / 4 if i % 3 else ""] for i in range(40))
    (tmp_path / "c.csv").write_text("id,text,x\n")
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        split, whole = ([tuple(row) for row in scan_csv(spark, str(tmp_path), SCHEMA, whole_files=way).collect()] for way in (False, True))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(whole) == 80
    assert sorted(normalise(split), key=repr) == sorted(normalise(whole), key=repr)
