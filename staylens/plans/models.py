"""Learned views of the listings: location clusters, a price model and a label model.

All three use Spark MLlib estimators, so training and scoring are
distributed: k-means iterates over partitions with per-iteration
aggregates, the regression is solved from distributed summary statistics
and the forest grows trees from distributed histograms. Nothing is
gathered on the driver except model parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Imputer, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import amenity_tokens, integer, money
from staylens.operators.spatial import valid_point
from staylens.plans.common import load_current, stored
from staylens.sources.tables import read_labels

DEFAULT_K = 8
SEED = 42
# Amenity tokens are hashed to this many features: none is left out, and no vocabulary is gathered.
AMENITY_SLOTS = 1 << 14


def located(current: DataFrame) -> DataFrame:
    """Current listings with usable coordinates (present, finite, not exactly 0, 0)."""
    lon, lat = F.col("longitude"), F.col("latitude")
    return current.filter(valid_point(lon, lat) & ~((lon == 0.0) & (lat == 0.0)))


def location_clusters(
    current: DataFrame, k: int = DEFAULT_K, max_iter: int = 100, tol: float = 1e-5, seed: int = SEED
) -> DataFrame:
    """k-means clusters of listing coordinates, iterated until centres move less than ``tol``.

    Returns one row per current listing: id, coordinates, cluster and its
    centre; listings without usable coordinates keep null cluster columns.
    """
    assembler = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features")
    points = assembler.transform(located(current).select("id", "latitude", "longitude"))
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initMode="k-means||").fit(points)
    while model.summary.numIter >= max_iter:  # stopped by the limit, not by its centres
        max_iter *= 4
        model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initMode="k-means||").fit(points)
    centres = model.clusterCenters()
    centre_lon = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("prediction") + 1)
    centre_lat = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("prediction") + 1)
    clustered = model.transform(points).select(
        "id",
        F.col("prediction").cast("int").alias("cluster"),
        centre_lat.alias("centre_latitude"),
        centre_lon.alias("centre_longitude"),
    )
    return current.select("id", "latitude", "longitude").join(clustered, "id", "left")


def listing_location_clusters(spark: SparkSession, base: str, k: int = DEFAULT_K) -> DataFrame:
    """Current listings clustered into k geographic groups by their coordinates."""
    return location_clusters(load_current(spark, base), k)


def _category(c: str) -> F.Column:
    """Categorical text for the model; null and blank become one named level."""
    return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit("(none)")).otherwise(F.col(c)).alias(c)


def price_features(current: DataFrame) -> DataFrame:
    """Model inputs per current listing: categorical text, capacity, location and amenity tokens.

    Missing, NaN or (0, 0) coordinates become null and are imputed later.
    """
    lon, lat = F.col("longitude"), F.col("latitude")
    usable = valid_point(lon, lat) & ~((lon == 0.0) & (lat == 0.0))
    return current.select(
        "id",
        _category("room_type"),
        _category("city"),
        integer("accommodates").cast("double").alias("accommodates"),
        F.when(usable, lat).alias("latitude"),
        F.when(usable, lon).alias("longitude"),
        F.array_distinct(amenity_tokens("amenities")).alias("tokens"),
        money("price").alias("price"),
    )


def price_pipeline() -> Pipeline:
    """Linear model of log price on one-hot room type and city, capacity, location and amenities."""
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["room_type", "city"], outputCols=["room_idx", "city_idx"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["room_idx", "city_idx"], outputCols=["room_vec", "city_vec"], handleInvalid="keep"),
            Imputer(
                inputCols=["accommodates", "latitude", "longitude"],
                outputCols=["accommodates_f", "latitude_f", "longitude_f"],
                strategy="median",
            ),
            HashingTF(inputCol="tokens", outputCol="amenity_vec", binary=True, numFeatures=AMENITY_SLOTS),
            VectorAssembler(
                inputCols=["room_vec", "city_vec", "accommodates_f", "latitude_f", "longitude_f", "amenity_vec"],
                outputCol="features",
                handleInvalid="keep",
            ),
            LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.01, elasticNetParam=0.0),
        ]
    )


def price_model_predictions(current: DataFrame, train_fraction: float = 1.0, seed: int = SEED) -> DataFrame:
    """Fit on listings with a positive price and predict every current listing.

    With ``train_fraction`` below 1 only that share of priced listings
    (chosen by a hash of the id) is used to fit, so the rest can measure
    held-out error. Adds ``in_training`` and ``predicted_price``.
    """
    feats = price_features(current).withColumn(
        "in_training",
        F.col("price").isNotNull()
        & (F.col("price") > 0)
        & ((F.abs(F.xxhash64("id", F.lit(seed))) % 1000) < F.lit(int(train_fraction * 1000))),
    )
    feats = stored(feats, "price-features")  # fitting reads them many times
    train = feats.filter("in_training").withColumn("log_price", F.log("price"))
    model = price_pipeline().fit(train)
    scored = model.transform(feats.withColumn("log_price", F.lit(None).cast("double")))
    return scored.select("id", "price", "in_training", F.exp("prediction").alias("predicted_price"))


def price_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted nightly price for every current listing, next to its listed price."""
    return price_model_predictions(load_current(spark, base)).drop("in_training")


UNKNOWN_LABELS = ("", "unknown")


def clean_labels(labels: DataFrame) -> DataFrame:
    """Usable labels per listing: trimmed, case variants folded to their most frequent spelling.

    Blank, null and 'Unknown' labels are dropped. A listing labelled more
    than once keeps the label given most often (ties by text).
    """
    trimmed = labels.select("listing_id", F.trim("expected").alias("label")).filter(
        F.col("label").isNotNull() & ~F.lower("label").isin(*UNKNOWN_LABELS)
    )
    spelling = (
        trimmed.groupBy(F.lower("label").alias("key"), "label")
        .count()
        .withColumn("_rn", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("count"), "label")))
        .filter("_rn = 1")
        .select("key", F.col("label").alias("canonical"))
    )
    folded = trimmed.join(spelling, F.lower(trimmed["label"]) == spelling["key"]).select("listing_id", "canonical")
    votes = folded.groupBy("listing_id", "canonical").count()
    best = votes.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("listing_id").orderBy(F.desc("count"), "canonical"))
    )
    return best.filter("_rn = 1").select("listing_id", F.col("canonical").alias("label"))


def label_model_predictions(current: DataFrame, labels: DataFrame, num_trees: int = 20, seed: int = SEED) -> DataFrame:
    """Fit a random forest from coordinates to cleaned labels; score every current listing.

    Returns id, coordinates, the known label (null when unlabelled), the
    predicted label and its probability; both are null for a listing
    without usable coordinates.
    """
    known = clean_labels(labels)
    everyone = current.select("id", "longitude", "latitude").join(known, current["id"] == known["listing_id"], "left")
    everyone = stored(everyone.drop("listing_id"), "labelled-listings")  # fitting reads them many times
    data = located(everyone).select("id", "longitude", "latitude", "label")
    assembler = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features")
    indexer = StringIndexer(inputCol="label", outputCol="label_idx")
    train = data.filter(F.col("label").isNotNull())
    index_model = indexer.fit(train)
    # Deep enough for a leaf per label with room to spare; Spark's trees have at most 30 levels.
    depth = min(30, len(index_model.labels).bit_length() + 3)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_idx", numTrees=num_trees, maxDepth=depth, seed=seed
    )
    forest_model = forest.fit(index_model.transform(assembler.transform(train)))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=index_model.labels)
    scored = to_text.transform(forest_model.transform(assembler.transform(data)))
    scored = scored.select(
        "id", "predicted_label", F.array_max(vector_to_array("probability")).alias("probability")
    )
    return everyone.join(scored, "id", "left").select(
        "id", "longitude", "latitude", "label", "predicted_label", "probability"
    )


def neighbourhood_label_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted neighbourhood label for each unlabelled current listing."""
    preds = label_model_predictions(load_current(spark, base), read_labels(spark, base))
    return preds.filter(F.col("label").isNull()).drop("label")
