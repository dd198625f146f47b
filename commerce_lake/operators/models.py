"""Models trained with Spark ML: buyer segments, review sentiment and delivery time.

Training and scoring run on the executors through Spark ML estimators. Only
model parameters (a handful of centres, coefficients, trees) and one-row
metric summaries reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.session import checkpointed

log = logging.getLogger(__name__)

# Number of buyer segments.
SEGMENTS = 5
SEED = 42
# Means that differ by no more than this are the same; sums of doubles depend on their order.
STILL = 1e-12


def rfm_features(rfm: DataFrame) -> DataFrame:
    """Log-scaled recency, frequency and monetary value, standardised over all buyers.

    Means and population standard deviations are one global aggregate (a
    single row); a zero deviation leaves the feature centred only. Monetary
    value can be negative (refund lines carry negative prices), and so can recency
    (orders dated after the reference day); both count as zero then, since the
    logarithm is undefined below -1.
    """
    raw = rfm.select(
        "buyer_uid",
        F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))).alias("f1"),
        F.log(F.col("frequency").cast("double")).alias("f2"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f3"))
    # The features feed the statistics and the standardisation; compute them once.
    raw = checkpointed(raw)
    stats = raw.agg(*[F.avg(c).alias(f"m{c}") for c in ("f1", "f2", "f3")],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in ("f1", "f2", "f3")]).first()
    cols = []
    for c in ("f1", "f2", "f3"):
        mean, sd = stats[f"m{c}"] or 0.0, stats[f"s{c}"] or 0.0
        z = F.col(c) - F.lit(mean)
        cols.append((z / F.lit(sd) if sd > 0 else z).alias(c.replace("f", "z")))
    return raw.select("buyer_uid", *cols)


def _nearest(centres: list[tuple[float, float, float]]) -> F.Column:
    """Index of the nearest centre, as one expression over the (few) centre literals."""
    dists = [sum((F.col(f"z{j + 1}") - F.lit(c[j])) ** 2 for j in range(3)) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def buyer_segments(rfm: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """`k` buyer segments by k-means on standardised RFM features.

    Spark ML's k-means (k-means|| initialisation) finds the centres. Further
    steps then make the laws exact: every buyer sits with its nearest centre, every
    centre is the mean of its members, and every segment has some. A segment that
    runs empty starts again at a buyer who is far from its own centre. There are
    fewer segments only where buyers have fewer than `k` different features.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    z = rfm_features(rfm)
    vec = VectorAssembler(inputCols=["z1", "z2", "z3"], outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centres = stable_centres(z, [tuple(float(x) for x in c) for c in model.clusterCenters()], k)
    assigned = z.withColumn("segment", _nearest(centres))
    rows = [(i, *c) for i, c in enumerate(centres)]
    table = assigned.sparkSession.createDataFrame(rows, "segment int, c1 double, c2 double, c3 double")
    return (assigned.join(F.broadcast(table), "segment", "inner")
            .select("buyer_uid", F.col("segment").cast("int"), "c1", "c2", "c3"))


def stable_centres(z: DataFrame, centres: list[tuple[float, float, float]], k: int) -> list[tuple[float, float, float]]:
    """Moves centres to the mean of the rows nearest to them until none moves and `k` have rows.

    Each step lowers the summed squared distance, so it comes to an end. One row per
    segment reaches the driver.
    """
    point = F.struct("z1", "z2", "z3")
    while True:
        away = F.element_at(F.array(*[sum((F.col(f"z{j + 1}") - F.lit(c[j])) ** 2 for j in range(3)) for c in centres]),
                            F.col("segment") + 1)
        held = (z.withColumn("segment", _nearest(centres)).withColumn("away", away).groupBy("segment")
                .agg(F.avg("z1"), F.avg("z2"), F.avg("z3"), F.max("away").alias("away"), F.max_by(point, "away").alias("farthest"))
                .orderBy("segment").collect())
        means = [tuple(float(v) for v in row[1:4]) for row in held]
        far = sorted((row for row in held if row["away"] > STILL), key=lambda row: -row["away"])
        new = means + [tuple(row["farthest"]) for row in far[:k - len(means)]]
        if len(new) == len(centres) and all(abs(a - b) <= STILL for c, d in zip(new, centres) for a, b in zip(c, d)):
            return new
        centres = new


@dataclass
class Evaluation:
    """Held-out quality of a fitted model, and where the model was saved."""

    model_path: str
    metrics: dict[str, float]


def _save(model, path: str) -> None:
    model.write().overwrite().save(path)


def review_training_rows(reviews: DataFrame) -> DataFrame:
    """Reviews with text and a score; label 1.0 when the score is 4 or 5.

    Test rows are the reviews whose id ends in hex digit 0, 1 or 2.
    """
    return (reviews.where(F.col("message").isNotNull() & F.col("score").isNotNull())
            .select("review_id", "order_id", "message",
                    (F.col("score") >= 4).cast("double").alias("label"),
                    F.col("review_id").rlike("[012]$").alias("is_test")))


def review_classifier(reviews: DataFrame, model_path: str) -> tuple[DataFrame, Evaluation]:
    """Learn satisfaction from message text alone; score the held-out reviews.

    Words are runs of Unicode letters, lower-cased; unigrams and bigrams are
    hashed into a fixed-width TF-IDF vector, so the feature space never grows
    with the vocabulary, and a logistic regression is fitted on the training
    rows only.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
    from pyspark.ml.functions import vector_to_array

    rows = checkpointed(review_training_rows(reviews))
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="message", outputCol="words", pattern=r"\p{L}+", gaps=False,
                       toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    _save(model, model_path)
    scored = (model.transform(test)
              .select("review_id", "order_id", "label",
                      vector_to_array("probability")[1].alias("p_positive"),
                      "rawPrediction"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    acc = scored.agg(F.avg(((F.col("p_positive") >= 0.5).cast("double") == F.col("label"))
                           .cast("double"))).first()[0]
    ev = Evaluation(model_path, {"test_auc": float(auc), "test_accuracy": float(acc or 0.0)})
    log.info("review classifier: %s", ev.metrics)
    out = scored.select("review_id", "order_id", "p_positive",
                        (F.col("p_positive") >= 0.5).alias("predicted"))
    return out, ev


def delivery_training_rows(extract: DataFrame, products: DataFrame) -> DataFrame:
    """One row per delivered order: its first line's route, package and timing features.

    `extract` must carry product_id, freight and distance_km. The first line
    of each order is a min aggregate joined back, which combines map-side,
    so an order with very many lines is not gathered into one task.
    """
    first = extract.groupBy("order_id").agg(F.min("line_no").alias("line_no"))
    rows = (extract.where(F.col("delivery_status").isin("on_time", "late"))
            .join(first, ["order_id", "line_no"], "left_semi"))
    p = products.select("product_id", "weight_g", "volume_cm3")
    return (rows.join(p, "product_id", "left")
            .select("order_id", F.col("lead_days").cast("double").alias("label"),
                    "seller_state", "buyer_state", "distance_km",
                    F.col("weight_g").cast("double").alias("weight_g"),
                    F.col("volume_cm3").cast("double").alias("volume_cm3"),
                    F.col("freight").cast("double").alias("freight"),
                    F.month("purchased_at").cast("double").alias("month"),
                    (F.weekday("purchased_at") + 1).cast("double").alias("weekday"),
                    ((F.col("order_id") % 5) == 0).alias("is_test")))


NUMERIC_FEATURES = ["distance_km", "weight_g", "volume_cm3", "freight", "month", "weekday"]


def delivery_regression(rows: DataFrame, model_path: str) -> tuple[DataFrame, Evaluation]:
    """Predict days from purchase to delivery; train on non-test orders only.

    States are indexed (an unseen or NULL state gets its own index) and
    one-hot encoded; a NULL number is imputed with the training median and
    flagged with an indicator, so the trees can tell imputed values apart.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    flags = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES]
    data = checkpointed(rows.select("*", *flags))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    imputed = [f"{c}_filled" for c in NUMERIC_FEATURES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["seller_state", "buyer_state"], outputCols=["s_idx", "b_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["s_idx", "b_idx"], outputCols=["s_vec", "b_vec"], handleInvalid="keep"),
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=["s_vec", "b_vec", *imputed, *[f"{c}_missing" for c in NUMERIC_FEATURES]],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5, stepSize=0.1,
                     seed=SEED, lossType="absolute"),
    ])
    model = pipeline.fit(train)
    _save(model, model_path)
    mean_train = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).select("order_id", "label", F.col("prediction").alias("predicted_days"))
    errs = scored.agg(F.avg(F.abs(F.col("predicted_days") - F.col("label"))).alias("mae"),
                      F.avg(F.abs(F.lit(mean_train) - F.col("label"))).alias("baseline")).first()
    ev = Evaluation(model_path, {"test_mae": float(errs["mae"] or 0.0),
                                 "baseline_mae": float(errs["baseline"] or 0.0)})
    log.info("delivery regression: %s", ev.metrics)
    return scored.select("order_id", "predicted_days"), ev


def metrics_frame(spark, ev: Evaluation) -> DataFrame:
    """The evaluation as a small table, saved next to the model."""
    return spark.createDataFrame([(k, v, ev.model_path) for k, v in ev.metrics.items()],
                                 "metric string, value double, model_path string")

