"""Geographic analysis of rental markets: latest rents, market clusters and high-rent hotspots."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.values import is_finite, month_start, percent_change
from hearthstat.operators.copies import collapse_and_checkpoint
from hearthstat.operators.dense_areas import find_dense_areas
from hearthstat.operators.medians import grouped_median
from hearthstat.operators.parallel import map_concurrently
from hearthstat.operators.staging import checkpoint, fixed_layout, stage
from hearthstat.panel.prices import SERIES
from hearthstat.panel.star import Panel
from hearthstat.regions.enrichment import join_by_zip
from hearthstat.regions.parsing import parse_zip_codes
from hearthstat.series.grid import compute_monthly_levels

_FEATURE_COLUMNS = ("median_rent", "density")
_RESTARTS = 4


def get_latest_rents(
    rents_df: DataFrame, regions_df: DataFrame, zip_geo_df: DataFrame
) -> DataFrame:
    """Return the latest monthly rent, year-over-year change and coordinates per ZIP-level series."""
    last_month = F.max("month_no").over(Window.partitionBy(*SERIES))
    latest_df = (
        compute_monthly_levels(rents_df)
        .withColumn("last_month", last_month)
        .groupBy(*SERIES, "last_month")
        .agg(
            F.expr("max(level) FILTER (WHERE month_no = last_month) AS rent"),
            F.expr(
                "max(level) FILTER (WHERE month_no = last_month - 12) AS rent_year_before"
            ),
        )
    )
    geocoded_df = join_by_zip(
        parse_zip_codes(regions_df), zip_geo_df.select("zip", "lat", "lng")
    )
    return latest_df.join(geocoded_df, "region_id").select(
        *SERIES,
        "zip_code",
        "lat",
        "lng",
        month_start("last_month").alias("month"),
        "rent",
        "rent_year_before",
        percent_change("rent_year_before", "rent").alias("pct_change"),
    )


def cluster_markets(rentals: Panel, k: int, seed: int) -> DataFrame:
    """Cluster regions with k-means on median rent and density, both scaled to unit variance.

    K-means can converge to a poor local optimum, so the best of several restarts is kept. The
    ``features`` column of the result holds each region's scaled feature vector.
    """
    values_df = collapse_and_checkpoint(
        rentals.complete().values_by("region_id", "density")
    )
    staged_regions = stage(
        grouped_median(values_df, ["region_id", "density"], "median_rent")
    )
    [stddevs] = staged_regions.rows.agg(
        *[F.stddev_samp(name) for name in _FEATURE_COLUMNS]
    ).collect()
    scaled_features = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(_FEATURE_COLUMNS, stddevs, strict=True)
    ]
    features_df = staged_regions.rows.select(
        "region_id",
        *_FEATURE_COLUMNS,
        array_to_vector(F.array(*scaled_features)).alias("features"),
    )
    if staged_regions.n_rows == 0:
        return features_df.withColumn("cluster", F.lit(0))
    features_df = checkpoint(
        fixed_layout(features_df, staged_regions.n_rows, ["region_id"])
    )

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=k,
            seed=seed + seed_offset,
            maxIter=300,
            solver="row",
            predictionCol="cluster",
        )
        return kmeans.fit(features_df)

    models = map_concurrently(features_df.sparkSession, fit_kmeans, range(_RESTARTS))
    # Round the cost so that floating-point summation order cannot break ties between restarts.
    return min(models, key=lambda m: float(f"{m.summary.trainingCost:.9g}")).transform(
        features_df
    )


def describe_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, plus the overall silhouette score if it is defined."""
    staged_centroids = stage(
        clustered_df.groupBy("cluster").agg(
            F.expr("count(*) AS n_regions"),
            *[F.avg(name).alias(name) for name in _FEATURE_COLUMNS],
        )
    )
    evaluator = ClusteringEvaluator(predictionCol="cluster")
    silhouette = (
        evaluator.evaluate(clustered_df) if staged_centroids.n_rows > 1 else None
    )
    return staged_centroids.rows.withColumn(
        "silhouette", F.lit(silhouette).cast("double")
    )


def find_hotspots(
    rentals: Panel, zip_geo_df: DataFrame, radius_km: float, min_points: int
) -> DataFrame:
    """Cluster the more expensive half of the geocoded ZIP codes into contiguous areas."""
    values_df = collapse_and_checkpoint(
        rentals.where_region("zip_code IS NOT NULL").values_by("zip_code")
    )
    medians_df = grouped_median(values_df, ["zip_code"], "median_rent")
    coordinates_df = zip_geo_df.where(is_finite("lat") & is_finite("lng")).select(
        "zip", "lat", "lng"
    )
    zip_rents_df = checkpoint(
        join_by_zip(medians_df, coordinates_df, "inner").drop("zip")
    )
    # There are at most 100,000 five-digit ZIP codes, so the built-in median fits in memory.
    [(overall_median,)] = zip_rents_df.agg(F.median("median_rent")).collect()
    high_rent_df = zip_rents_df.where(F.col("median_rent") >= F.lit(overall_median))
    return find_dense_areas(high_rent_df, "zip_code", radius_km, min_points).selectExpr(
        "zip_code", "median_rent", "n_neighbours", "role", "area AS hotspot"
    )
