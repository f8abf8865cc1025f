"""Rental listing checks: null counts and price moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.moments import moments
from tessera.operators.quality import missing_counts
from tessera.session import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def price_check(listings: DataFrame, column: str = "price") -> DataFrame:
    """One row: all rows, rows missing a price, moments of present prices, and
    ``passed``, true exactly when no price is missing."""
    p = F.col(column)
    return (listings.agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_if(p.isNull()).alias("n_null_price"),
                         F.avg(p).alias("mean"),
                         F.var_pop(p).alias("variance"))
                    .withColumn("passed", F.col("n_null_price") == 0))


def listing_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check listing prices: the no-null rule plus mean and variance."""
    return price_check(_listings(spark, data_dir))


def assert_price_check(result: DataFrame) -> None:
    """Fail the run when the check did not pass."""
    row = result.first()
    if not row["passed"]:
        raise ValueError(f"{row['n_null_price']} listings have no price")


LISTING_PRICE_CHECK_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE price IS NULL) AS n_null_price,
       avg(price) AS mean, var_pop(price) AS variance,
       count(*) FILTER (WHERE price IS NULL) = 0 AS passed
FROM listings
"""


def listing_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) per listings column."""
    return missing_counts(_listings(spark, data_dir))


LISTING_NULL_COUNTS_SQL = """
SELECT 'listing_id' AS column_name, count(*) FILTER (WHERE listing_id IS NULL) AS n_missing FROM listings
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM listings
UNION ALL SELECT 'host_id', count(*) FILTER (WHERE host_id IS NULL) FROM listings
UNION ALL SELECT 'host_name', count(*) FILTER (WHERE host_name IS NULL) FROM listings
UNION ALL SELECT 'neighbourhood_group', count(*) FILTER (WHERE neighbourhood_group IS NULL) FROM listings
UNION ALL SELECT 'neighbourhood', count(*) FILTER (WHERE neighbourhood IS NULL) FROM listings
UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) FROM listings
UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) FROM listings
UNION ALL SELECT 'room_type', count(*) FILTER (WHERE room_type IS NULL) FROM listings
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM listings
UNION ALL SELECT 'minimum_nights', count(*) FILTER (WHERE minimum_nights IS NULL) FROM listings
UNION ALL SELECT 'number_of_reviews', count(*) FILTER (WHERE number_of_reviews IS NULL) FROM listings
UNION ALL SELECT 'last_review', count(*) FILTER (WHERE last_review IS NULL) FROM listings
UNION ALL SELECT 'reviews_per_month', count(*) FILTER (WHERE reviews_per_month IS NULL OR isnan(reviews_per_month)) FROM listings
UNION ALL SELECT 'availability_365', count(*) FILTER (WHERE availability_365 IS NULL) FROM listings
"""


def listing_price_moments_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moments per neighbourhood group and room type."""
    rows = _listings(spark, data_dir).where(F.col("price").isNotNull())
    return moments(rows, "price", ["neighbourhood_group", "room_type"])


LISTING_PRICE_MOMENTS_BY_GROUP_SQL = """
SELECT neighbourhood_group, room_type, count(price) AS n, avg(price) AS mean,
       var_pop(price) AS variance
FROM listings WHERE price IS NOT NULL GROUP BY neighbourhood_group, room_type
"""


def host_concentration(listings: DataFrame) -> DataFrame:
    """``(host_id, n_listings, share)``: listings per host and their share of all rows.

    The total is a scalar subquery, so the per-host counts are never joined
    back to the rows; a host holding many listings is one partial count per
    task.
    """
    total = listings.agg(F.count(F.lit(1))).scalar()
    per_host = listings.groupBy("host_id").agg(F.count(F.lit(1)).alias("n_listings"))
    return per_host.select("host_id", "n_listings",
                           (F.col("n_listings") / total).alias("share"))


def listing_host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per host with each host's share of all listings, largest first."""
    return host_concentration(_listings(spark, data_dir)).orderBy(F.col("n_listings").desc(),
                                                                  F.col("host_id").asc())


LISTING_HOST_CONCENTRATION_SQL = """
SELECT host_id, count(*) AS n_listings, count(*) / (SELECT count(*) FROM listings) AS share
FROM listings GROUP BY host_id ORDER BY n_listings DESC, host_id
"""
