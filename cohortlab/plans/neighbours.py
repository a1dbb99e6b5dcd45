"""Whether neighbouring districts resemble each other: Moran's I of the district rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def neighbour_pairs(postcodes: DataFrame) -> DataFrame:
    """Pairs of different districts that share a postcode, each once (a, b with a < b)."""
    places = postcodes.select("postcode", "district_id").dropna().distinct()
    return (
        places.withColumnRenamed("district_id", "a").join(places.withColumnRenamed("district_id", "b"), "postcode")
        .filter("a < b").select("a", "b").distinct()
    )


def spatial_clustering(values: DataFrame, pairs: DataFrame, bases: tuple[str, ...]) -> DataFrame:
    """Moran's I per basis, what chance leads to, and by how many standard deviations they differ.

    ``values`` has one value per basis and district. Districts without a neighbour
    of the same basis are left out. Every basis has a row; what its districts
    leave undefined is null.
    """
    own = values.select("basis", "district_id", F.col("value").cast("double").alias("value"))
    sides = [own.select("basis", F.col("district_id").alias(x), F.col("value").alias(f"value_{x}")) for x in ("a", "b")]
    linked = pairs.join(sides[0], "a").join(sides[1], ["basis", "b"])
    ends = linked.select("basis", F.explode(F.array(*[F.struct(F.col(x).alias("id"), F.col(f"value_{x}").alias("value")) for x in ("a", "b")])).alias("end"))
    districts = ends.groupBy("basis", "end.id").agg(F.first("end.value").alias("value"), F.count(F.lit(1)).alias("neighbours"))
    means = districts.groupBy("basis").agg(F.avg("value").alias("mean"))
    k = F.col("neighbours")
    off = F.col("value") - F.col("mean")
    by_district = districts.join(means, "basis").groupBy("basis").agg(
        F.count(F.lit(1)).alias("districts"), F.sum(k * k).alias("squares"), F.sum(off * off).alias("spread")
    )
    product = (F.col("value_a") - F.col("mean")) * (F.col("value_b") - F.col("mean"))
    by_pair = linked.join(means, "basis").groupBy("basis").agg(F.count(F.lit(1)).alias("pairs"), F.sum(product).alias("together"))

    names = values.sparkSession.createDataFrame([(b,) for b in bases], "basis string")
    n, p, squares = (F.col(c).cast("double") for c in ("districts", "pairs", "squares"))
    # One fraction of whole numbers, so that a variance of zero is exactly zero.
    variance = F.try_divide(
        (n * n * p - n * squares + 3 * p * p) * (n - 1) * (n - 1) - (n * n - 1) * p * p, (n * n - 1) * p * p * (n - 1) * (n - 1)
    )
    zero = F.lit(0).cast("bigint")
    return (
        names.join(by_district, "basis", "left").join(by_pair, "basis", "left")
        .withColumn("moran_i", F.try_divide(n * F.col("together"), p * F.col("spread")))
        .withColumn("expected", F.try_divide(F.lit(-1.0), n - 1))
        .select(
            "basis", F.coalesce("districts", zero).alias("districts"), F.coalesce("pairs", zero).alias("pairs"), "moran_i", "expected",
            F.when(variance > 0, (F.col("moran_i") - F.col("expected")) / F.sqrt(variance)).alias("z"),
        )
    )
