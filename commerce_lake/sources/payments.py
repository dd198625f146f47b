"""The conversion stage for payment files: raw CSV records to typed payment rows.

Each landed file arrives as records (file, row_no, record). Parsing is done
with built-in regular expressions, inside the JVM:

* a field is either quoted ("...", with doubled quotes inside) or unquoted
  (no comma, no quote);
* a record with exactly five such fields is split by one anchored pattern;
  any other non-empty record, including one that is not well-formed CSV,
  does not have five fields and fails on its field count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lake.operators.cleaning import winner_per_key
from commerce_lake.session import checkpointed

# The header line of every payment file.
HEADER = "order_id,payment_sequential,payment_type,payment_installments,payment_value"
BOM = "\ufeff"

PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments",
                   "payment_value"]

# Possessive, so a field of any length is matched without backtracking into it.
FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
FIVE_FIELDS = rf"^({FIELD}),({FIELD}),({FIELD}),({FIELD}),({FIELD})$"
# The same five fields for DuckDB, whose patterns never backtrack and have no possessive form.
FIVE_FIELDS_SQL = FIVE_FIELDS.replace("++", "+").replace("*+", "*")
INTEGER = r"^-?[0-9]+$"
# White space trimmed from both ends of a field: space, tab, carriage return, line feed.
EDGE_CHARS = " \t\r\n"
AMOUNT = r"^[0-9]+([.,][0-9]{1,2})?$"


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes, undouble inner quotes, then trim the edges (plain string ops)."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.btrim(F.when(field.startswith('"'), inner).otherwise(field), F.lit(EDGE_CHARS))


def is_header(record: Column) -> Column:
    """A record equal to the header after removing one leading byte-order mark."""
    stripped = F.when(record.startswith(BOM), record.substr(F.lit(2), F.length(record))).otherwise(record)
    return stripped == F.lit(HEADER)


def read_payment_files(spark: SparkSession, path: str) -> DataFrame:
    """The records of landed payment files as (file, row_no, record), one per line, numbered from 1 in each file.

    Files lie below `path`, each by itself or in a folder `file=<name>`. Spark may read a large file in
    several parts; their line counts tell where each part starts, so no task reads a whole file.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file") if "file" in lines.columns else F.col("_metadata.file_name")
    lines = checkpointed(lines.select(
        name.cast("string").alias("file"), F.col("_metadata.file_path").alias("part_of"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("record")))
    before = Window.partitionBy("part_of").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("part_of", "start").agg(F.min("line").alias("first"), F.count("*").alias("lines"))
             .select("part_of", "start", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before")))
    row_no = (F.col("line") - F.col("first") + F.col("before") + 1).cast("int")
    return lines.join(parts, ["part_of", "start"]).select("file", row_no.alias("row_no"), "record")


def parse_records(records: DataFrame) -> DataFrame:
    """Classify every record and parse the good ones.

    Adds `kind` ('header', 'good' or 'bad'), `reason` for bad records, and the
    typed payment columns for good ones.
    """
    rec = F.col("record")
    five = rec.rlike(FIVE_FIELDS)
    raw = {f"_r{i}": F.when(five, F.regexp_extract(rec, FIVE_FIELDS, i)) for i in range(1, 6)}
    df = records.select("file", "row_no", "record").withColumns(raw)
    df = df.withColumns({f"_v{i}": _unquote(F.col(f"_r{i}")) for i in range(1, 6)})
    v1, v2, v3, v4, v5 = (F.col(f"_v{i}") for i in range(1, 6))
    typed = {
        "order_id": F.when(v1.rlike(INTEGER), v1.try_cast("bigint")),
        "payment_sequential": F.when(v2.rlike(INTEGER), v2.try_cast("int")),
        "payment_type": F.lower(v3),
        "payment_installments": F.when(v4.rlike(INTEGER), v4.try_cast("int")),
        "payment_value": F.when(v5.rlike(AMOUNT),
                                F.replace(v5, F.lit(","), F.lit(".")).try_cast("decimal(12,2)")),
    }
    df = df.withColumns(typed)
    values_ok = (F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull()
                 & F.col("payment_installments").isNotNull() & F.col("payment_value").isNotNull())
    reason = (F.when(rec.rlike(r"^[ \t\r\n]*$"), "empty")
              .when(~five, "field_count")
              .when(~values_ok, "bad_value"))
    kind = F.when(is_header(rec), "header").when(reason.isNull(), "good").otherwise("bad")
    return (df.withColumn("kind", kind)
            .withColumn("reason", F.when(F.col("kind") == "bad", reason))
            .drop(*[f"_r{i}" for i in range(1, 6)], *[f"_v{i}" for i in range(1, 6)]))


def payments_from_parsed(parsed: DataFrame) -> DataFrame:
    """Typed payments from parsed records: one row per (order_id, payment_sequential).

    Repeated good records collapse; when good rows of one key differ, the one
    from the greater file, then the greater row number, wins. Good records
    rank above all others in the per-key pick and non-good winners are
    dropped afterwards: a filter on the parse result before the aggregate
    would be pushed under the projection and parse every record twice.
    """
    ranked = parsed.withColumn("_good", F.col("kind") == "good")
    order = [F.col("_good"), F.col("file"), F.col("row_no")]
    picked = winner_per_key(ranked.select(*PAYMENT_COLUMNS, "file", "row_no", "_good"),
                            ["order_id", "payment_sequential"], order, pick="max")
    return picked.where(F.col("_good")).select(*PAYMENT_COLUMNS)


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """Every rejected non-header record with the first rule it broke."""
    return parsed.where(F.col("kind") == "bad").select("file", "row_no", "record", "reason")


def audit_from_parsed(parsed: DataFrame) -> DataFrame:
    """Header check and record counts per landed payment file.

    A repeat is a good record whose text equals the record one row earlier in
    the same file. It is found with an equi-join on (file, row_no - 1), which
    spreads over all tasks however large one file is.
    """
    rec = F.col("record")
    first = (parsed.where(F.col("row_no") == 1)
             .select("file", (rec == F.lit(HEADER)).alias("header_ok"),
                     rec.startswith(BOM).alias("has_bom")))
    prev = parsed.select("file", (F.col("row_no") + 1).alias("row_no"), F.col("record").alias("_prev"))
    good = parsed.where(F.col("kind") == "good").select("file", "row_no", "record")
    repeats = (good.join(prev, ["file", "row_no"], "inner")
               .where(F.col("record") == F.col("_prev"))
               .groupBy("file").agg(F.count(F.lit(1)).alias("n_repeats")))
    counts = (parsed.groupBy("file")
              .agg(F.count_if(F.col("kind") != "header").cast("bigint").alias("n_records"),
                   F.count_if(F.col("kind") == "bad").cast("bigint").alias("n_bad")))
    return (counts.join(first, "file", "left").join(repeats, "file", "left")
            .select("file",
                    F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
                    F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
                    "n_records", (F.col("n_records") - F.col("n_bad")).alias("n_good"), "n_bad",
                    F.coalesce(F.col("n_repeats"), F.lit(0)).cast("bigint").alias("n_repeats")))


def land_payment_records(records: DataFrame) -> DataFrame:
    """Typed payments: one row per (order_id, payment_sequential)."""
    return payments_from_parsed(parse_records(records))


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Every rejected non-header record with the first rule it broke."""
    return quarantine_from_parsed(parse_records(records))


def landing_file_audit(records: DataFrame) -> DataFrame:
    """Header check and record counts per landed payment file."""
    return audit_from_parsed(parse_records(records))


def files_without_header(audit: DataFrame) -> DataFrame:
    """Files whose first record is not the exact header line."""
    return audit.where(~F.col("header_ok")).select("file", "has_bom")


# Reference SQL (DuckDB) over the raw payment_records view.
PARSED_PAYMENTS_SQL = f"""WITH r AS (
  SELECT file, row_no, record,
    regexp_full_match(record, '{FIVE_FIELDS_SQL}') AS five,
    (CASE WHEN starts_with(record, chr(65279)) THEN substr(record, 2) ELSE record END) = '{HEADER}' AS is_header
  FROM payment_records),
f AS (
  SELECT *, {', '.join(f"CASE WHEN five THEN regexp_extract(record, '{FIVE_FIELDS_SQL}', {i}) END AS r{i}" for i in range(1, 6))}
  FROM r),
u AS (
  SELECT *, {', '.join(f"regexp_replace(CASE WHEN starts_with(r{i}, '\"') THEN replace(substr(r{i}, 2, length(r{i}) - 2), '\"\"', '\"') ELSE r{i} END, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS v{i}" for i in range(1, 6))}
  FROM f),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(v1, '{INTEGER}') THEN TRY_CAST(v1 AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(v2, '{INTEGER}') THEN TRY_CAST(v2 AS INTEGER) END AS payment_sequential,
    lower(v3) AS payment_type,
    CASE WHEN regexp_full_match(v4, '{INTEGER}') THEN TRY_CAST(v4 AS INTEGER) END AS payment_installments,
    CASE WHEN regexp_full_match(v5, '{AMOUNT}') THEN TRY_CAST(replace(v5, ',', '.') AS DECIMAL(12,2)) END AS payment_value
  FROM u)
SELECT *,
  CASE WHEN is_header THEN 'header'
       WHEN regexp_full_match(record, '[ \\t\\r\\n]*') OR NOT five OR order_id IS NULL OR payment_sequential IS NULL
            OR payment_installments IS NULL OR payment_value IS NULL THEN 'bad'
       ELSE 'good' END AS kind,
  CASE WHEN is_header THEN NULL
       WHEN regexp_full_match(record, '[ \\t\\r\\n]*') THEN 'empty'
       WHEN NOT five THEN 'field_count'
       WHEN order_id IS NULL OR payment_sequential IS NULL OR payment_installments IS NULL
            OR payment_value IS NULL THEN 'bad_value' END AS reason
FROM t"""

LAND_PAYMENT_RECORDS_SQL = f"""SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY file DESC, row_no DESC) AS rn
      FROM ({PARSED_PAYMENTS_SQL}) p WHERE kind = 'good') x
WHERE rn = 1"""

QUARANTINE_BAD_RECORDS_SQL = f"""SELECT file, row_no, record, reason FROM ({PARSED_PAYMENTS_SQL}) p WHERE kind = 'bad'"""

LANDING_FILE_AUDIT_SQL = f"""WITH p AS ({PARSED_PAYMENTS_SQL}),
c AS (SELECT file, count(*) FILTER (WHERE kind <> 'header') AS n_records,
             count(*) FILTER (WHERE kind = 'bad') AS n_bad FROM p GROUP BY file),
h AS (SELECT file, record = '{HEADER}' AS header_ok, starts_with(record, chr(65279)) AS has_bom
      FROM payment_records WHERE row_no = 1),
rp AS (SELECT g.file, count(*) AS n_repeats FROM p g JOIN payment_records q
         ON g.file = q.file AND q.row_no = g.row_no - 1 AND g.record = q.record
       WHERE g.kind = 'good' GROUP BY g.file)
SELECT c.file, coalesce(h.header_ok, false) AS header_ok, coalesce(h.has_bom, false) AS has_bom,
  c.n_records, c.n_records - c.n_bad AS n_good, c.n_bad, coalesce(rp.n_repeats, 0) AS n_repeats
FROM c LEFT JOIN h ON c.file = h.file LEFT JOIN rp ON c.file = rp.file"""
