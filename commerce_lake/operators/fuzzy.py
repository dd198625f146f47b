"""Fuzzy grouping of city spellings within a state, beyond case and accents.

Comparing every pair of spellings would grow quadratically, so matching is
done against one canonical spelling per block instead:

1. every raw city is normalised (white space, case, accents) and reduced to
   a letters-only key, so "d'oeste", "d oeste" and "doeste" coincide;
2. spellings are blocked by (state, Soundex of the key); the canonical
   spelling of a block is its most frequent key;
3. a spelling joins its block's canonical when their Levenshtein distance is
   within a length-scaled threshold, and otherwise stands as its own city.

Each spelling meets exactly one canonical, so the work is linear in the
number of distinct spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions.text import normalise_city, normalise_state

# One edit is allowed per this many letters of the shorter spelling, and at least one.
LETTERS_PER_EDIT = 6


def city_spellings(*places: DataFrame) -> DataFrame:
    """Distinct (state, normalised city) spellings with their row counts and letters-only key."""
    union = None
    for df in places:
        part = df.select("city", "state")
        union = part if union is None else union.unionByName(part)
    norm = union.select(normalise_state(F.col("state")).alias("state"),
                        normalise_city(F.col("city")).alias("spelling"))
    return (norm.where(F.col("spelling").isNotNull())
            .groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("key", F.regexp_replace("spelling", r"[^\p{L}]", "")))


def city_name_fuzzy_match(*places: DataFrame) -> DataFrame:
    """One row per (state, spelling): the canonical city it belongs to and the edit distance."""
    return match_spellings(city_spellings(*places))


def match_spellings(spellings: DataFrame) -> DataFrame:
    """Fuzzy matching over the output of `city_spellings`; see the module notes."""
    s = spellings.where(F.length("key") > 0)
    keys = (s.groupBy("state", "key").agg(F.sum("n_rows").alias("key_rows"))
            .withColumn("block", F.soundex("key")))
    # Window partitions are blocks of distinct keys, not rows.
    w = Window.partitionBy("state", "block").orderBy(F.col("key_rows").desc(), F.col("key").asc())
    canon = (keys.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
             .select("state", "block", F.col("key").alias("canonical_key")))
    matched = keys.join(canon, ["state", "block"], "inner")
    dist = F.levenshtein("key", "canonical_key")
    limit = F.greatest(F.lit(1), F.floor(F.least(F.length("key"), F.length("canonical_key"))
                                         / LETTERS_PER_EDIT))
    grouped = matched.withColumn("distance", dist).withColumn(
        "city_key", F.when(F.col("distance") <= limit, F.col("canonical_key")).otherwise(F.col("key")))
    # The name shown for a city is its most frequent spelling among its keys.
    best = Window.partitionBy("state", "city_key").orderBy(F.col("n_rows").desc(), F.col("spelling").asc())
    spelled = (s.join(grouped.select("state", "key", "city_key", "distance"), ["state", "key"], "inner")
               .withColumn("city", F.first("spelling").over(best)))
    return spelled.select("state", "city", "spelling", "n_rows",
                          F.when(F.col("city_key") == F.col("key"), F.lit(0))
                          .otherwise(F.col("distance")).cast("int").alias("edit_distance"))
