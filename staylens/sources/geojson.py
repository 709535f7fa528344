"""Reader for a GeoJSON FeatureCollection of neighbourhood MultiPolygons.

A FeatureCollection is one JSON document, so it is read whole by one task
(it is small and does not grow with the listings). Features keep their
position in the file as ``feature_idx``, which decides which feature wins
when features overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORDINATES = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

FEATURE_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("neighbourhood", T.StringType()),
                                    T.StructField("neighbourhood_group", T.StringType()),
                                    T.StructField("note", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", COORDINATES),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of one FeatureCollection file, in file order.

    Columns: feature_idx, neighbourhood, neighbourhood_group, geometry_type,
    coordinates (polygons -> rings -> vertices -> [lon, lat]) and
    feature_note. A malformed document fails the read.
    """
    doc = spark.read.schema(FEATURE_COLLECTION).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return doc.select(F.posexplode("features").alias("feature_idx", "f")).select(
        F.col("feature_idx").cast("bigint").alias("feature_idx"),
        F.col("f.properties.neighbourhood").alias("neighbourhood"),
        F.col("f.properties.neighbourhood_group").alias("neighbourhood_group"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
        F.col("f.properties.note").alias("feature_note"),
    )
