"""Cross-run analytics over current listings: near duplicates, repost
clusters, band prediction from text and applicant forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import profile
from seatwise.functions.text import casefold, normalize_ws
from seatwise.functions.time import epoch_days
from seatwise.session import checkpoint_root
from seatwise.operators import rowlog, similarity
from seatwise.plans.rowlog_jobs import ORGANIZER_INPUTS, current, sightings


def near_duplicate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current listings whose descriptions are nearly the same text."""
    cur = current(spark, root, ["description"]).select("url", "description").where(F.col("description").isNotNull())
    pairs = similarity.near_duplicates(cur, "url", "description", threshold=0.7)
    return pairs.select(F.col("ka").alias("url_a"), F.col("kb").alias("url_b"), "similarity")


def repost_clusters(spark: SparkSession, root: str) -> DataFrame:
    """URLs of the same opening posted repeatedly, as connected components."""
    cur = current(spark, root, ORGANIZER_INPUTS + ["description"])
    rep = rowlog.repaired(cur.select("url", "run_id", "seq", "title", "organizer", "location", "address",
                                     "programs", "education", "days_off", "description"))
    t = casefold(normalize_ws("title"))
    key1 = F.when(t.isNotNull() & F.col("address").isNotNull(),
                  F.to_json(F.struct(F.lit(1).alias("k"), t.alias("t"), F.col("address").alias("a"))))
    d = normalize_ws("description")
    key2 = F.when(F.col("organizer").isNotNull() & d.isNotNull(),
                  F.to_json(F.struct(F.lit(2).alias("k"), F.col("organizer").alias("o"), d.alias("d"))))
    keys = rep.select(F.col("url").alias("node"), F.explode(F.array(key1, key2)).alias("key")) \
        .where(F.col("key").isNotNull()).select("node", F.sha2("key", 256).alias("group"))
    # Only keys shared by two or more URLs can link anything.
    shared = keys.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("group")
    edges = keys.join(shared, "group")
    comp = similarity.grouped_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").where(F.col("size") >= 2) \
        .select(F.col("node").alias("url"), F.col("component").alias("cluster"), "size")


def _text_features(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                              ("title", "organizer", "location", "education", "programs", "days_off",
                               "description", "skills")])
    return df.withColumn("text", F.lower(text))


def band_from_text(spark: SparkSession, root: str, num_features: int = 1 << 14) -> DataFrame:
    """Predict each current listing's competition band from what a listing
    shows besides its applicant count: its text fields, seats, workdays and
    education levels.

    Listings with a known band and a deterministic 80% of URLs train a
    multinomial logistic regression on TF-IDF text plus numeric features; the
    regularisation is chosen by log-loss on a validation part of the training
    rows.  Every current listing is scored, including those whose counts are
    missing.  Output: the band, the predicted band, its probability, the
    probability of every band, and whether the row was held out."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    cur = _text_features(current(spark, root, ORGANIZER_INPUTS + ["description", "skills", "workdays"]))
    cur = cur.withColumns({
        "split": F.when(F.pmod(F.xxhash64("url"), F.lit(10)) < 8, "train").otherwise("test"),
        "log_seats": F.log1p(F.coalesce(F.col("quota"), F.lit(0)).cast("double")),
        "no_seats": F.col("quota").isNull().cast("double"),
        "days": F.coalesce(F.col("workdays"), F.lit(0)).cast("double"),
        "levels": F.size(F.filter(F.split(F.coalesce("education", F.lit("")), ","),
                                  lambda x: F.trim(x) != "")).cast("double"),
    })
    # Every optimiser step scans its input: keep the listings once in the
    # shared checkpoint folder instead of recomputing them per step.
    checkpoint_root(spark)
    cur = cur.select("url", "band", "split", "text", "log_seats", "no_seats", "days", "levels").checkpoint(eager=True)
    train = cur.where((F.col("split") == "train") & F.col("band").isNotNull())
    indexer = StringIndexer(inputCol="band", outputCol="label").fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    features = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="text_features"),
        VectorAssembler(inputCols=["text_features", "log_seats", "no_seats", "days", "levels"],
                        outputCol="features"),
    ]).fit(train)
    # L1 keeps the few informative words out of thousands of hashed ones.
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.05, 0.5]).addGrid(lr.elasticNetParam, [0.0, 1.0]).build()
    prepared = indexer.transform(features.transform(train)).select("features", "label").checkpoint(eager=True)
    tuned = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, trainRatio=0.8, seed=11, parallelism=4,
                                 evaluator=MulticlassClassificationEvaluator(metricName="logLoss")).fit(prepared)
    pred = tuned.bestModel.transform(features.transform(cur))
    labels = F.array(*[F.lit(x) for x in indexer.labels])
    probs = vector_to_array("probability")
    return pred.select(
        "url", "band",
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_band"),
        F.array_max(probs).alias("confidence"),
        F.map_from_arrays(labels, probs).alias("band_probabilities"),
        "split")


def applicant_forecast(spark: SparkSession, root: str, days_ahead: float = 30.0) -> DataFrame:
    """Forecast each current listing's applicants ``days_ahead`` days after the
    latest run, from the linear trend of its own sightings; listings seen once
    use the median daily growth of their location (or of all listings).

    A listing whose applicants were never known starts at the latest run from an
    estimate: its seats times the median applicants per seat of its location, or
    without seats the location's median applicants (or those of all listings).
    Its ``last_applicants`` stays null."""
    s = sightings(spark, root).where(F.col("applicants").isNotNull())
    t = epoch_days("scraped_at")
    s = s.withColumn("t", t)
    per_url = s.groupBy("url").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("t", "applicants").alias("cov"),
        F.var_pop("t").alias("var"), F.max_by("applicants", F.struct("scraped_at", "run_id")).alias("last"),
        F.max("t").alias("t_last"))
    per_url = per_url.withColumn("slope", F.when((F.col("n") >= 2) & (F.col("var") > 0), F.col("cov") / F.col("var")))
    cur = current(spark, root, ["location"]).select("url", "location", "quota")
    df = cur.join(per_url, "url", "left")
    loc_growth = df.where(F.col("slope").isNotNull()).groupBy("location").agg(
        F.percentile_approx("slope", 0.5).alias("loc_slope"))
    # Two scalars: the overall median growth and the time of the latest sighting.
    g_slope = df.where(F.col("slope").isNotNull()).agg(F.percentile_approx("slope", 0.5)).first()[0]
    t_now = s.agg(F.max("t")).first()[0]
    per_seat = F.percentile_approx(F.when(F.col("quota") > 0, F.col("last") / F.col("quota")), 0.5)
    usual = F.percentile_approx("last", 0.5).cast("double")
    known = df.where(F.col("last").isNotNull())
    loc_usual = known.groupBy("location").agg(per_seat.alias("loc_per_seat"), usual.alias("loc_usual"))
    g_per_seat, g_usual = known.agg(per_seat, usual).first()
    df = df.join(loc_growth, "location", "left").join(loc_usual, "location", "left")
    estimate = F.coalesce(F.when(F.col("quota") > 0, F.col("quota") * F.coalesce("loc_per_seat", F.lit(g_per_seat).cast("double"))),
                          "loc_usual", F.lit(g_usual).cast("double"))
    start = F.coalesce(F.col("last").cast("double"), estimate)
    rate = F.coalesce("slope", "loc_slope", F.lit(g_slope if g_slope is not None else 0.0).cast("double"))
    ahead = F.lit(float(t_now or 0.0) + days_ahead) - F.coalesce("t_last", F.lit(float(t_now or 0.0)))
    forecast = F.greatest(start + rate * ahead, start)
    out = df.select("url", "location", "quota", F.col("last").alias("last_applicants"),
                    rate.alias("per_day"), forecast.alias("forecast_applicants"))
    return out.withColumn("forecast_ratio", F.when(F.col("quota") > 0,
                                                   F.rint(F.col("forecast_applicants") / F.col("quota") * 100) / 100)) \
        .withColumn("forecast_band", F.when(F.col("forecast_ratio") <= 5, profile.BAND_LOW)
                    .when(F.col("forecast_ratio") <= 10, profile.BAND_MEDIUM)
                    .when(F.col("forecast_ratio") <= 20, profile.BAND_HIGH)
                    .when(F.col("forecast_ratio") > 20, profile.BAND_VERY_HIGH))
