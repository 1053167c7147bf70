"""Flower-measurement jobs: CSV loading, centroids, distances, sampling, k-NN and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators import ml
from tallyflow.operators.relational import centroids, conform, sample_by_key
from tallyflow.plans.common import load
from tallyflow.sources.files import read_csv

FEATURES = ("SepalLengthCm", "SepalWidthCm", "PetalLengthCm", "PetalWidthCm")

FLOWER_SCHEMA = T.StructType(
    [T.StructField("Id", T.LongType())] + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("Species", T.StringType())]
)

# The measurement point used by the distance report: sepal length, sepal
# width, petal length and petal width in centimetres.
PROBE_POINT = (6.6, 3.0, 4.4, 5.0)


def read_flower_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV files with the declared flower schema, columns bound by header name.

    The files are read as text columns named by their header and then cast
    to the declared types by name, so column order in the files does not
    matter, a missing column fails, and an unreadable number becomes NULL.
    """
    text = read_csv(spark, path, header=True, nullValue="", ignoreLeadingWhiteSpace="false",
                    ignoreTrailingWhiteSpace="false")
    return conform(text, FLOWER_SCHEMA, lenient=True)


def flowers(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The flower table, or header CSV files at ``csv_path``."""
    return read_flower_csv(spark, csv_path) if csv_path else load(spark, data_dir, "flowers")


def flower_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measurement vector and size of each labelled species."""
    df = ml.complete_rows(load(spark, data_dir, "flowers"), FEATURES).where(F.col("Species").isNotNull())
    return centroids(df.withColumnRenamed("Species", "species"), "species", FEATURES)


def flower_distances(spark: SparkSession, data_dir: str, point=PROBE_POINT) -> DataFrame:
    """Every complete flower's distance to ``point``."""
    return ml.with_distance(load(spark, data_dir, "flowers"), FEATURES, point).select("Id", "Species", "distance")


def flower_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A repeatable sample of about ``fraction`` of the flowers, chosen by Id."""
    return sample_by_key(load(spark, data_dir, "flowers"), "Id", fraction)


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(F.col("Species").isNotNull()), df.where(F.col("Species").isNull())


def flower_knn_classify(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Species of the nearest labelled flower for every unlabelled one."""
    train, probes = _split(flowers(spark, data_dir, csv_path))
    return ml.knn_classify(train, probes, FEATURES, k=1)


def flower_knn_vote(spark: SparkSession, data_dir: str, k: int = 5, csv_path: str | None = None) -> DataFrame:
    """Majority label of the ``k`` nearest labelled flowers (one training row per distinct Id)."""
    train, probes = _split(flowers(spark, data_dir, csv_path))
    return ml.knn_classify(train.dropDuplicates(["Id"]), probes, FEATURES, k=k)


def flower_kmeans(spark: SparkSession, data_dir: str, k: int = 2, tol: float = 0.001, max_iter: int = 20,
                  csv_path: str | None = None, centroids_path: str | None = None) -> DataFrame:
    """Cluster assignment and final centroid of every flower; centroids also go to ``centroids_path``."""
    pts = flowers(spark, data_dir, csv_path)
    assigned, cents = ml.kmeans(pts, FEATURES, k, tol, max_iter)
    if centroids_path:
        spark.createDataFrame([(j, c) for j, c in enumerate(cents)], "cluster int, centroid array<double>") \
            .write.mode("overwrite").parquet(centroids_path)
    return assigned


def flower_csv_load(spark: SparkSession, csv_path: str) -> DataFrame:
    """Flower rows from header CSV files with the declared schema."""
    return read_flower_csv(spark, csv_path)


# Reference SQL (DuckDB dialect).

_COMPLETE_FLOWERS_SQL = """
WITH f AS (SELECT * FROM flowers WHERE SepalLengthCm IS NOT NULL AND SepalWidthCm IS NOT NULL
                                     AND PetalLengthCm IS NOT NULL AND PetalWidthCm IS NOT NULL)
"""

FLOWER_CENTROIDS_SQL = _COMPLETE_FLOWERS_SQL + """
SELECT Species AS species, count(*) AS n,
       [avg(SepalLengthCm), avg(SepalWidthCm), avg(PetalLengthCm), avg(PetalWidthCm)] AS centroid
FROM f WHERE Species IS NOT NULL GROUP BY Species
"""

FLOWER_DISTANCES_SQL = _COMPLETE_FLOWERS_SQL + """
SELECT Id, Species, sqrt(pow(SepalLengthCm - 6.6, 2) + pow(SepalWidthCm - 3.0, 2) + pow(PetalLengthCm - 4.4, 2)
                         + pow(PetalWidthCm - 5.0, 2)) AS distance FROM f
"""

FLOWER_SAMPLE_SQL = """
SELECT * FROM flowers WHERE CAST(('0x' || substr(md5(CAST(Id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 < 0.1
"""

_FLOWER_PAIRS_SQL = _COMPLETE_FLOWERS_SQL + """,
t AS (SELECT DISTINCT Id, SepalLengthCm AS a, SepalWidthCm AS b, PetalLengthCm AS c, PetalWidthCm AS d, Species FROM f WHERE Species IS NOT NULL),
p AS (SELECT DISTINCT Id, SepalLengthCm AS a, SepalWidthCm AS b, PetalLengthCm AS c, PetalWidthCm AS d FROM f WHERE Species IS NULL),
dd AS (SELECT p.Id AS probe_id, t.Id AS train_id, t.Species AS label,
              sqrt(pow(p.a - t.a, 2) + pow(p.b - t.b, 2) + pow(p.c - t.c, 2) + pow(p.d - t.d, 2)) AS distance
       FROM p, t),
rk AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(distance, 9), train_id) AS r FROM dd)
"""

FLOWER_KNN_CLASSIFY_SQL = _FLOWER_PAIRS_SQL + "SELECT probe_id, label, distance FROM rk WHERE r = 1"

FLOWER_KNN_VOTE_SQL = _FLOWER_PAIRS_SQL + """,
v AS (SELECT probe_id, label, CAST(count(*) AS INTEGER) AS votes FROM rk WHERE r <= 5 GROUP BY 1, 2)
SELECT probe_id, label, votes FROM (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY votes DESC, label) AS q FROM v) WHERE q = 1
"""

FLOWER_CSV_LOAD_SQL = "SELECT Id, SepalLengthCm, SepalWidthCm, PetalLengthCm, PetalWidthCm, Species FROM flowers"
