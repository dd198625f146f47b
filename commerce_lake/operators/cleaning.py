"""Generic treatment operators: time slices, typing, text, NULLs and duplicates.

These are the building blocks of the treatment stage. Each returns a new
DataFrame and triggers no action.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.text import collapse_whitespace


def time_slice(df: DataFrame, ts_col: str, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """Rows whose `ts_col` lies in the half-open range [start, end).

    A bound of None leaves that side open. A NULL timestamp is dropped as soon
    as either bound is set. The predicate compares the bare column with a
    typed literal, so Parquet row-group statistics can skip data.
    """
    if start is not None and end is not None and start > end:
        raise ValueError(f"time_slice: start {start!r} is after end {end!r}")
    ts_type = df.schema[ts_col].dataType.simpleString()
    cond = None
    if start is not None:
        cond = F.col(ts_col) >= F.lit(start).cast(ts_type)
    if end is not None:
        upper = F.col(ts_col) < F.lit(end).cast(ts_type)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def cast_columns(df: DataFrame, types: Mapping[str, str],
                 formats: Mapping[str, str] | None = None,
                 rename: Mapping[str, str] | None = None, strict: bool = False) -> DataFrame:
    """Type raw text columns; a value that does not fit becomes NULL, or with `strict` fails the job.

    A decimal with more places than its type has doesn't fit, as it would be rounded.
    `formats` gives a datetime pattern for timestamp columns that are not ISO
    text. Unlisted columns pass through unchanged. Renaming happens last.
    """
    formats = formats or {}
    out = {}
    for name, type_name in types.items():
        c = F.col(name)
        if name in formats and type_name in ("timestamp_ntz", "date"):
            fmt = F.lit(formats[name])
            # Parse the wall clock without any time zone; the guard keeps text that
            # does not match the pattern NULL instead of failing the query.
            wall = F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))
            out[name] = F.to_date(wall) if type_name == "date" else wall
        elif name in formats and type_name.startswith("timestamp"):
            out[name] = F.try_to_timestamp(c, F.lit(formats[name])).cast(type_name)
        else:
            out[name] = c.try_cast(type_name)
            if type_name.startswith("decimal"):
                out[name] = F.when(out[name] == c.try_cast("decimal(38,18)"), out[name])
        if strict:
            error = F.concat(F.lit(f"{name}: '"), c, F.lit(f"' is no {type_name}"))
            out[name] = F.when(c.isNull() | out[name].isNotNull(), out[name]).otherwise(F.raise_error(error).cast(type_name))
    df = df.withColumns(out)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return df


def normalize_text(df: DataFrame, columns: Sequence[str], case: str | None = None) -> DataFrame:
    """Collapse white space runs to one space, trim, map '' to NULL, optionally change case."""
    def norm(c: Column) -> Column:
        c = collapse_whitespace(c)
        if case == "upper":
            c = F.upper(c)
        elif case == "lower":
            c = F.lower(c)
        return c
    return df.withColumns({name: norm(F.col(name)) for name in columns})


def handle_nulls(df: DataFrame, required: Sequence[str] = (),
                 defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Drop rows missing a required value, then fill defaults cast to each column's type."""
    if required:
        df = df.dropna(subset=list(required))
    if defaults:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        df = df.withColumns({
            name: F.coalesce(F.col(name), F.lit(value).cast(types[name]))
            for name, value in defaults.items()
        })
    return df


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None,
                latest_by: str | None = None) -> DataFrame:
    """Remove exact duplicates, or keep one row per key.

    With keys, the kept row has the greatest `latest_by`, then the smallest
    remaining columns, NULLs last throughout, so the result never depends on
    partitioning or input order. Both picks are aggregates that combine
    map-side, so a key holding a large share of the rows never lands whole
    in one task.
    """
    if not keys:
        return df.dropDuplicates()
    cols = df.columns
    rest = [c for c in cols if c not in keys and c != latest_by]
    if latest_by is not None:
        # Greatest latest_by per key; a non-NULL value beats NULL.
        newest = F.struct(F.col(latest_by).isNotNull().alias("known"), F.col(latest_by).alias("value"))
        best = df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.max(newest).alias("_best"))
        same_key = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
        df = df.join(best, same_key, "inner").where(F.col("_best").eqNullSafe(newest)).select(*cols)
    # Smallest remaining columns, NULLs last: each column contributes (is NULL, value) to a min.
    fields = []
    for c in rest:
        fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    if not fields:
        return df.dropDuplicates()
    picked = df.groupBy(*keys, *([latest_by] if latest_by else [])).agg(F.min(F.struct(*fields)).alias("_w"))
    return picked.select(*[F.col(f"_w.{c}").alias(c) if c in rest else F.col(c) for c in cols])


def winner_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   pick: str = "max") -> DataFrame:
    """One row per key: the row whose `order` struct is greatest (or least).

    Implemented as an aggregate over a struct of (order terms, every column), so
    Spark combines rows map-side before the shuffle: a key that holds a large
    share of the rows is reduced in every map task instead of landing whole in
    one reducer. Trailing columns break any remaining tie, so the winner never
    depends on partitioning.
    """
    payload = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in payload])
    agg = F.max(packed) if pick == "max" else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_w"))
              .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload]))


@dataclass
class CleaningRules:
    """Rules of the treatment stage for one dataset."""

    text: Sequence[str] = ()
    text_case: str | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    rename: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    keys: Sequence[str] | None = None
    latest_by: str | None = None


def clean_table(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """The treatment stage for one dataset: normalise, cast, handle NULLs, deduplicate.

    Because casting comes before the NULL rules, a required value that does not
    parse drops its row.
    """
    return (df.transform(normalize_text, list(rules.text), rules.text_case)
              .transform(cast_columns, rules.types, rules.formats, rules.rename)
              .transform(handle_nulls, list(rules.required), rules.defaults)
              .transform(deduplicate, rules.keys, rules.latest_by))
