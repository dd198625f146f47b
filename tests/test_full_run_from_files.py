"""The full run from raw files, on small files made up for the tests."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from commerce_lake.sources.payments import HEADER, read_payment_files

DAY = "2023-05-02 10:00:00.000000"
FILES = {
    "shop_orders": [f'1,"c1"," Shipped ",{DAY},{DAY},{DAY},,{DAY},{DAY}', f'1,"c1","delivered",{DAY},{DAY},{DAY},{DAY},{DAY},{DAY}',
                    f'2,,"created",1970-01-01 00:00:00.000000,,,,{DAY},{DAY}'],
    "order_lines": [f'1,1,"p1","s1",{DAY},10.50,2.00,{DAY}', f'1,2,"p1","s1",{DAY},,2.00,{DAY}', f'2,1,"p2","s2",{DAY},-1.00,0.00,{DAY}'],
    "reviews": [f'"r1",1,5,"","two\nlines, ""quoted""",{DAY},', f'"r1",1,5,"","two\nlines, ""quoted""",{DAY},'],
    "buyers": ['"c1","u1","1310"," São  Paulo","sp"'],
    "merchants": ['"s1","01001","Rio","rj"'],
    "products": ['"p1","toys",1,2,3,4,5,6,7', '"p2",,,,,,,,'],
    "category_names": ['"toys","Toys"'],
    "geo_points": ['"1310",-23.5,-46.6,"São Paulo","SP"'],
}
PAYMENTS = [HEADER, "1,1,credit_card,2,12.50", "1,1,credit_card,2,12.50", "2,1,boleto", ""]


def test_records_are_numbered_by_file_when_spark_reads_it_in_parts(spark):
    folder = tempfile.mkdtemp(prefix="payment-files-")
    files = {f"week-{week}.csv": [f"{week},{i}" + "," * (i % 7) for i in range(4000 * week)] for week in (1, 2)} | {"empty.csv": []}
    for name, records in files.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write("".join(f"{record}\n" for record in records))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_payment_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted((name, i, record) for name, records in files.items() for i, record in enumerate(records, 1))
