"""Landing and conversion: payment record parsing, review CSV and generic CSV landing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from commerce_lake.sources import payments
from commerce_lake.sources.lake import CsvSpec, Lake, convert_to_parquet, read_landing, read_zone

HEADER = payments.HEADER
BOM = "\ufeff"

# Made-up payment file records covering each rule of the parser.
RECORDS = [
    ("f1.csv", 1, BOM + HEADER),
    ("f1.csv", 2, "101,1,credit_card,3,10.50"),
    ("f1.csv", 3, "101,1,credit_card,3,10.50"),
    ("f1.csv", 4, '102,1," Boleto ",1,"7,25"'),
    ("f1.csv", 5, "103,1,voucher,1,n/a"),
    ("f1.csv", 6, "104,1,voucher,1"),
    ("f1.csv", 7, "105,1,voucher,1,5.00,extra"),
    ("f1.csv", 8, "   "),
    ("f1.csv", 9, ""),
    ("f1.csv", 10, '106,2,"debit ""card""",2,3'),
    ("f2.csv", 1, "order_id;payment_sequential"),
    ("f2.csv", 2, "101,1,credit_card,3,11.00"),
    ("f2.csv", 3, "107,x,credit_card,1,1.00"),
    ("f2.csv", 4, HEADER),
]


def test_payment_records_split_into_good_bad_and_headers(spark):
    df = spark.createDataFrame(RECORDS, "file string, row_no int, record string")
    bad = {(r.file, r.row_no): r.reason for r in payments.quarantine_bad_records(df).collect()}
    assert bad == {("f1.csv", 5): "bad_value", ("f1.csv", 6): "field_count", ("f1.csv", 7): "field_count",
                   ("f1.csv", 8): "empty", ("f1.csv", 9): "empty", ("f2.csv", 1): "field_count",
                   ("f2.csv", 3): "bad_value"}
    good = {(r.order_id, r.payment_sequential): tuple(r) for r in payments.land_payment_records(df).collect()}
    # The later file wins a clash on (order_id, payment_sequential).
    assert good[(101, 1)] == (101, 1, "credit_card", 3, Decimal("11.00"))
    assert good[(102, 1)] == (102, 1, "boleto", 1, Decimal("7.25"))
    assert good[(106, 2)] == (106, 2, 'debit "card"', 2, Decimal("3.00"))
    assert set(good) == {(101, 1), (102, 1), (106, 2)}
    # Headers, good and quarantined records partition the input.
    kinds = payments.parse_records(df).groupBy("kind").count().collect()
    assert sum(r["count"] for r in kinds) == len(RECORDS)


def test_landing_file_audit(spark):
    df = spark.createDataFrame(RECORDS, "file string, row_no int, record string")
    audit = {r.file: tuple(r)[1:] for r in payments.landing_file_audit(df).collect()}
    assert audit["f1.csv"] == (False, True, 9, 4, 5, 1)
    assert audit["f2.csv"] == (False, False, 3, 1, 2, 0)
    assert {r.file for r in payments.files_without_header(payments.landing_file_audit(df)).collect()} == \
        {"f1.csv", "f2.csv"}


def test_generic_csv_landing_keeps_text_and_fails_on_bad_records(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    src = os.path.join(folder, "orders")
    os.makedirs(src)
    # Made-up rows: a leading-zero code, an accent, a quoted comma and an empty field.
    with open(os.path.join(src, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('code,name,note\n0012,"São, Paulo",\n0300,x,"say ""hi"""\n')
    lake = Lake(os.path.join(folder, "lake"))
    out = convert_to_parquet(spark, {"orders": CsvSpec(src, columns=["code", "name", "note"])}, lake)
    rows = sorted(tuple(r) for r in read_zone(spark, lake, "staged", "orders").collect())
    assert rows == [("0012", "São, Paulo", None), ("0300", "x", 'say "hi"')]
    assert out["orders"].endswith("staged/orders")
    bad = os.path.join(folder, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("code,name\n1,2,3\n")
    try:
        read_landing(spark, bad, ["code", "name"]).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_landing_rejects_a_header_that_does_not_match_the_columns(spark):
    folder = tempfile.mkdtemp(prefix="landing-header-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("code,title\n1,x\n")
    try:
        read_landing(spark, folder, ["code", "name"]).collect()
        raised = False
    except Exception:
        raised = True
    assert raised
    # A header-only file lands as an empty dataset.
    empty = tempfile.mkdtemp(prefix="landing-empty-")
    with open(os.path.join(empty, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("code,name\n")
    assert read_landing(spark, empty, ["code", "name"]).count() == 0
