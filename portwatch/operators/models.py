"""Learned and fitted views of arrivals: a visa-category classifier, per-port
forecasts and city clusters.

Training runs on Spark ML, whose estimators aggregate over the partitioned
rows; only model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portwatch.functions import as_number, as_whole_number
from portwatch.sources.storage import shared_dir


def visa_features(fact: DataFrame) -> DataFrame:
    """Fact rows with a known visa category and the features used to predict it.

    Age and stay length enter both as scaled numbers and as coarse bands,
    so a linear model can pick up the long stays of study visas.
    """
    stay = F.datediff(F.to_date("dep_date"), F.to_date("arr_date"))
    stay_band = F.when(stay.isNull(), "none").when(stay < 0, "neg").otherwise(
        F.floor(F.log2(stay.cast("double") + 1)).cast("string")
    )
    age_band = F.coalesce(F.floor(F.col("i94_resp_age") / 10).cast("string"), F.lit("?"))
    return fact.where(F.col("i94_visa_cd").isNotNull()).select(
        "cic_id",
        F.col("i94_visa_cd").cast("double").alias("label"),
        (F.coalesce(F.col("i94_resp_age"), F.lit(0.0)) / 100.0).alias("age"),
        F.log1p(F.greatest(F.coalesce(stay, F.lit(0)), F.lit(0)).cast("double")).alias("log_stay"),
        stay_band.alias("stay_band"),
        age_band.alias("age_band"),
        F.coalesce(F.col("gender"), F.lit("?")).alias("gender"),
        F.coalesce(F.col("i94_cit").cast("string"), F.lit("?")).alias("citizenship"),
        F.coalesce(F.col("i94_city_cd"), F.lit("?")).alias("port"),
        F.coalesce(F.col("i94_month").cast("string"), F.lit("?")).alias("month"),
    )


def holdout_split(df: DataFrame, test_share: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split rows into train and test by a seeded hash of the record id, so all versions of a record fall on one side."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("cic_id")), F.lit(1000))
    cut = int(round(test_share * 1000))
    return df.where(h >= cut), df.where(h < cut)


def visa_category_classifier(fact: DataFrame, num_features: int = 1 << 14, seed: int = 7) -> DataFrame:
    """Train a multinomial logistic regression on hashed features and score it on held-out rows.

    Categorical features (gender, citizenship, port, month) are hashed, so no
    dictionary of values is gathered on the driver.  Returns one row per
    metric: held-out accuracy, the accuracy of always predicting the most
    common category, and the row counts.
    """
    shared_dir(fact.sparkSession)
    # Training makes many passes over the rows: compute them once, into the
    # session's checkpoint folder, rather than once per pass.
    rows = visa_features(fact).checkpoint()
    train, test = holdout_split(rows, seed=seed)
    hasher = FeatureHasher(
        inputCols=["age", "log_stay", "stay_band", "age_band", "gender", "citizenship", "port", "month"],
        categoricalCols=["stay_band", "age_band", "gender", "citizenship", "port", "month"],
        outputCol="features",
        numFeatures=num_features,
    )
    lr = LogisticRegression(family="multinomial", maxIter=50, regParam=1e-3, labelCol="label")
    model = Pipeline(stages=[hasher, lr]).fit(train)
    scored = model.transform(test)
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").limit(1)
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == majority.select("label").scalar()).cast("double")).alias("majority_accuracy"),
    ).withColumn("train_rows", train.agg(F.count(F.lit(1))).scalar())
    return summary.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("majority_accuracy").alias("metric"), F.col("majority_accuracy").alias("value")),
        F.struct(F.lit("test_rows").alias("metric"), F.col("test_rows").cast("double").alias("value")),
        F.struct(F.lit("train_rows").alias("metric"), F.col("train_rows").cast("double").alias("value")),
    )).alias("m")).select("m.*")


def monthly_port_history(fact: DataFrame) -> DataFrame:
    """Fact rows per port and file month, with a running month number ``t`` (year * 12 + month)."""
    return (
        fact.where(F.col("i94_city_cd").isNotNull() & F.col("i94_year").isNotNull() & F.col("i94_month").isNotNull())
        .groupBy("i94_city_cd", "i94_year", "i94_month")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .withColumn("t", (F.col("i94_year") * 12 + F.col("i94_month") - 1).cast("double"))
    )


def monthly_arrivals_forecast(fact: DataFrame) -> DataFrame:
    """The coming month's arrivals per port, from a least-squares trend over the port's months.

    The month is the one after the latest file month of all ports.  A port's
    history runs from its first month to that latest one, months without
    arrivals counting as zero; with one month of history the forecast is that
    month's count.  The forecast is not negative.
    """
    hist = monthly_port_history(fact)
    latest = hist.agg(F.max("t").alias("t1"))
    span = hist.groupBy("i94_city_cd").agg(F.min("t").alias("t0")).crossJoin(F.broadcast(latest))
    filled = (
        span.select("i94_city_cd", "t1", F.explode(F.sequence(F.col("t0").cast("int"), F.col("t1").cast("int"))).alias("ti"))
        .join(hist.select("i94_city_cd", F.col("t").cast("int").alias("ti"), "arrivals"), ["i94_city_cd", "ti"], "left")
        .select("i94_city_cd", "t1", F.col("ti").cast("double").alias("t"),
                F.coalesce(F.col("arrivals"), F.lit(0)).cast("double").alias("y"))
    )
    fit = filled.groupBy("i94_city_cd", "t1").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.max_by("y", "t").alias("last"),
    )
    nxt = F.col("t1") + 1
    raw = F.when(F.col("months") >= 2, F.col("intercept") + F.col("slope") * nxt).otherwise(F.col("last"))
    return fit.select(
        "i94_city_cd",
        F.floor(nxt / 12).cast("int").alias("forecast_year"),
        (F.pmod(nxt, F.lit(12.0)) + 1).cast("int").alias("forecast_month"),
        F.col("months").cast("int").alias("history_months"),
        F.col("last").alias("last_arrivals"),
        F.greatest(raw, F.lit(0.0)).alias("forecast_arrivals"),
    )


CLUSTER_FEATURES = ("log_pop", "median_age", "avg_hh_size", "foreign_born_share", "avg_temperature", "per_1000")


def city_features(per_capita: DataFrame, dim_city_demographics: DataFrame) -> DataFrame:
    """One row per (city, state, population) with numeric demographic, climate and arrival features."""
    demo = dim_city_demographics.select(
        F.col("city").alias("d_city"), F.col("state_cd").alias("d_state"),
        as_whole_number("total_pop").alias("d_pop"),
        as_number("median_age").alias("median_age"),
        as_number("avg_hh_size").alias("avg_hh_size"),
        as_number("foreign_born_pop").alias("fb"),
        "avg_temperature",
    )
    joined = per_capita.join(
        demo,
        (per_capita["city"] == demo["d_city"]) & (per_capita["state_cd"] == demo["d_state"])
        & (per_capita["total_pop"] == demo["d_pop"]),
    )
    return joined.groupBy("city", "state_cd", "total_pop").agg(
        F.ln(F.first("total_pop")).alias("log_pop"),
        F.avg("median_age").alias("median_age"),
        F.avg("avg_hh_size").alias("avg_hh_size"),
        F.avg(F.col("fb") / F.col("total_pop")).alias("foreign_born_share"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.first("per_1000").alias("per_1000"),
    )


def city_profile_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of cities on standardised features (missing values take the mean)."""
    imputed = [f"{c}_i" for c in CLUSTER_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(CLUSTER_FEATURES), outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    shared_dir(features.sparkSession)
    rows = features.select(
        "city", "state_cd", "total_pop", *[F.col(c).cast("double") for c in CLUSTER_FEATURES]
    ).checkpoint()
    model = pipeline.fit(rows)
    return model.transform(rows).select(
        "city", "state_cd", "total_pop", F.col("cluster").cast("int"), *CLUSTER_FEATURES
    )
