"""Review reports: text statistics, word frequencies, response times and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.time import day_diff, hours_between, month_key

# Words are maximal runs of Unicode letters; anything else separates them.
WORD = r"\p{L}+"

# Delay buckets are clamped to this many days on either side of the promise.
DELAY_CLAMP = 20


def sentiment(score: F.Column) -> F.Column:
    """positive for 4 and 5, neutral for 3, negative for 1 and 2."""
    return (F.when(score >= 4, "positive").when(score == 3, "neutral")
            .when(score.isin(1, 2), "negative"))


def review_text_stats(reviews: DataFrame) -> DataFrame:
    """Per score: how many reviews carry a message, its mean word count and longest length."""
    msg = F.col("message")
    words = F.size(F.split(msg, " "))
    return reviews.groupBy("score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(msg).alias("n_with_message"),
        F.avg(F.when(msg.isNotNull(), words)).alias("avg_words"),
        F.max(F.char_length(msg)).cast("int").alias("max_chars"))


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Word frequencies in review messages per sentiment; case never matters, accents do.

    Messages are split into words with one built-in regular expression and
    exploded; counting combines map-side, so frequent words are reduced in
    every task before the shuffle.
    """
    return (reviews.where(F.col("message").isNotNull() & F.col("score").isNotNull())
            .select(sentiment(F.col("score")).alias("sentiment"),
                    F.explode(F.regexp_extract_all(F.lower(F.col("message")), F.lit(WORD), 0)).alias("word"))
            .where(F.col("sentiment").isNotNull())
            .groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("n")))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """How fast reviews are answered, per month of review creation."""
    hours = hours_between(F.col("created_at"), F.col("answered_at"))
    return (reviews.where(F.col("answered_at").isNotNull())
            .groupBy(month_key(F.col("created_at")).alias("created_month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(hours).alias("avg_hours"),
                 F.avg(F.when(hours <= 48, 1.0).otherwise(0.0)).alias("share_within_48h")))


def shared_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    return (reviews.groupBy("review_id").agg(F.count_distinct("order_id").alias("n_orders"))
            .where(F.col("n_orders") >= 2))


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review scores by days of delivery delay against the promise, clamped to +/- 20."""
    delivered = (orders.where((F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull())
                 .select("order_id", day_diff(F.col("estimated_at"), F.col("delivered_at")).alias("delay")))
    scored = reviews.where(F.col("score").isNotNull()).select("order_id", "score")
    d = F.col("delay")
    # A CASE, unlike least / greatest, keeps a NULL delay NULL.
    bucket = F.when(d > DELAY_CLAMP, DELAY_CLAMP).when(d < -DELAY_CLAMP, -DELAY_CLAMP).otherwise(d).cast("int")
    return (scored.join(delivered, "order_id", "inner")
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score"),
                 F.avg(F.when(F.col("score") <= 2, 1.0).otherwise(0.0)).alias("share_low")))


def category_review_scores(reviews: DataFrame, sold: DataFrame) -> DataFrame:
    """Review scores per English category of the reviewed order's sold lines.

    An order's review counts once for every category among its lines. The
    (order, category) pairs are made distinct before the join, so an order
    with many lines of one category does not weigh its review more.
    """
    cats = (sold.where(F.col("category_en").isNotNull())
            .select("order_id", "category_en").distinct())
    scored = reviews.where(F.col("score").isNotNull()).select("order_id", "score")
    return (scored.join(cats, "order_id", "inner")
            .groupBy("category_en")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score"),
                 F.avg(F.when(F.col("score") <= 2, 1.0).otherwise(0.0)).alias("share_low")))


def review_topics_by_category(reviews: DataFrame, sold: DataFrame) -> DataFrame:
    """Word frequencies in negative reviews (score 1 or 2) per English category of the order's lines.

    Words follow `review_word_counts`. An order's review counts once for every
    category among its lines; (order, category) pairs are made distinct first.
    """
    cats = (sold.where(F.col("category_en").isNotNull())
            .select("order_id", "category_en").distinct())
    words = (reviews.where(F.col("message").isNotNull() & F.col("score").isin(1, 2))
             .select("order_id",
                     F.explode(F.regexp_extract_all(F.lower(F.col("message")), F.lit(WORD), 0)).alias("word")))
    return (words.join(cats, "order_id", "inner")
            .groupBy("category_en", "word").agg(F.count(F.lit(1)).alias("n")))


def _sql():
    from commerce_lake.operators.treatment import CLEAN_ORDERS_SQL as o, CLEAN_REVIEWS_SQL as r
    text = f"""SELECT score, count(*) AS n_reviews, count(message) AS n_with_message,
  avg(CASE WHEN message IS NOT NULL THEN len(string_split(message, ' ')) END) AS avg_words,
  CAST(max(length(message)) AS INTEGER) AS max_chars
FROM ({r}) r GROUP BY score"""
    words = f"""SELECT sentiment, word, count(*) AS n FROM (
  SELECT CASE WHEN score >= 4 THEN 'positive' WHEN score = 3 THEN 'neutral' WHEN score IN (1, 2) THEN 'negative' END AS sentiment,
    unnest(regexp_extract_all(lower(message), '\\p{{L}}+')) AS word
  FROM ({r}) r WHERE message IS NOT NULL AND score IS NOT NULL) w
WHERE sentiment IS NOT NULL GROUP BY 1, 2"""
    hours = "(epoch_us(answered_at) - epoch_us(created_at)) / 3600000000.0"
    response = f"""SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS created_month, count(*) AS n,
  avg({hours}) AS avg_hours, avg(CASE WHEN {hours} <= 48 THEN 1.0 ELSE 0.0 END) AS share_within_48h
FROM ({r}) r WHERE answered_at IS NOT NULL GROUP BY 1"""
    shared = f"""SELECT review_id, count(DISTINCT order_id) AS n_orders FROM ({r}) r
GROUP BY review_id HAVING count(DISTINCT order_id) >= 2"""
    dd = "date_diff('day', CAST(o.estimated_at AS DATE), CAST(o.delivered_at AS DATE))"
    delay = f"""SELECT CAST(CASE WHEN {dd} > 20 THEN 20 WHEN {dd} < -20 THEN -20 ELSE {dd} END AS INTEGER) AS bucket,
  count(*) AS n_reviews, avg(r.score) AS avg_score, avg(CASE WHEN r.score <= 2 THEN 1.0 ELSE 0.0 END) AS share_low
FROM ({r}) r JOIN ({o}) o ON r.order_id = o.order_id
WHERE r.score IS NOT NULL AND o.order_status = 'delivered' AND o.delivered_at IS NOT NULL GROUP BY 1"""
    from commerce_lake.operators.joins import SOLD_LINES_SQL
    categories = f"""SELECT c.category_en, count(*) AS n_reviews, avg(r.score) AS avg_score,
  avg(CASE WHEN r.score <= 2 THEN 1.0 ELSE 0.0 END) AS share_low
FROM ({r}) r
JOIN (SELECT DISTINCT order_id, category_en FROM ({SOLD_LINES_SQL}) s WHERE category_en IS NOT NULL) c
  ON r.order_id = c.order_id
WHERE r.score IS NOT NULL GROUP BY c.category_en"""
    topics = f"""SELECT c.category_en, w.word, count(*) AS n FROM (
  SELECT order_id, unnest(regexp_extract_all(lower(message), '\\p{{L}}+')) AS word
  FROM ({r}) r WHERE message IS NOT NULL AND score IN (1, 2)) w
JOIN (SELECT DISTINCT order_id, category_en FROM ({SOLD_LINES_SQL}) s WHERE category_en IS NOT NULL) c
  ON w.order_id = c.order_id
GROUP BY 1, 2"""
    return text, words, response, shared, delay, categories, topics


(REVIEW_TEXT_STATS_SQL, REVIEW_WORD_COUNTS_SQL, REVIEW_RESPONSE_TIME_SQL, SHARED_REVIEW_IDS_SQL,
 REVIEW_SCORE_BY_DELAY_SQL, CATEGORY_REVIEW_SCORES_SQL, REVIEW_TOPICS_BY_CATEGORY_SQL) = _sql()
