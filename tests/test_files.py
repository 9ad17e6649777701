"""Readers of delivered files and writers of results, by round trips through
fresh folders."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tessera.sources import sales_csv, sales_json


def fresh() -> str:
    return tempfile.mkdtemp(prefix="tessera-files-")


def test_sales_csv_with_bom_and_crlf(spark):
    d = fresh()
    with open(os.path.join(d, "sales.csv"), "wb") as f:
        f.write("\ufeffmonth,region,amount,category\r\n2024-01,서울,1500,식품\r\n"
                "2024-02,,\"1,250\",\r\n".encode("utf-8"))
    rows = sales_csv.scan_csv_bom(spark, d).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [("2024-01", "서울", "1500", "식품"),
                                        ("2024-02", None, "1,250", None)]


def test_sales_lines_split_outside_quotes(spark):
    lines = [("f", 1, "\ufeffmonth,region,amount,category\r"),
             ("f", 2, "2024-04,한빛,\"1,250\",화장품\r"), ("f", 3, ""),
             ("f", 4, " 2024-05 ,\t누리,12\r"), ("f", 5, "\r")]
    df = spark.createDataFrame(lines, "file string, line long, text string")
    rows = sales_csv.sales_rows_from_lines(df).orderBy("row").collect()
    assert [(r.row, r.line) for r in rows] == [(1, 2), (2, 4)]
    assert rows[0].amount == "1,250" and rows[0].category == "화장품"
    assert rows[1].month == " 2024-05 " and rows[1].region == "\t누리"
    assert rows[1].category is None


def test_json_array_and_assignment_files(spark):
    d = fresh()
    recs = [{"region": "가람", "category": "완구", "amount": 35490, "month": "2024-11"},
            {"region": "", "amount": "1,234", "month": "2024-12", "note": "x" * 50},
            {"region": "별하", "category": None, "amount": 12.5, "month": "2024-10"}]
    with open(os.path.join(d, "a.json"), "w") as f:
        json.dump(recs, f, ensure_ascii=False)
    with open(os.path.join(d, "b.json"), "w") as f:
        f.write("sales = " + json.dumps(recs[:1]))
    with open(os.path.join(d, "c.json"), "w") as f:
        f.write(json.dumps(recs)[:40])
    arr = sales_json.scan_json_array(spark, d).orderBy("position").collect()
    assert [r.position for r in arr] == [1, 2, 3]
    assert arr[0].amount == 35490.0 and arr[1].amount is None and arr[2].amount == 12.5
    assert arr[1].category is None and arr[1].region == ""
    assign = sales_json.scan_json_assignment(spark, d).collect()
    assert len(assign) == 1 and assign[0].region == "가람"
    files = sales_json.read_json_files(spark, d)
    bad = [r.file for r in sales_json.unparsable_files(files).collect()]
    assert len(bad) == 1 and bad[0].endswith("c.json")
