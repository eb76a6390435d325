"""Which files of the landing zone the panel build reads.

A station folder contributes when it holds at least one product file and at
least one geography file.  Of several candidates the smallest name (binary
order) wins, so the choice never depends on listing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_PREFIX = "produkt_klima_tag"
GEO_PREFIX = "Metadaten_Geographie_"


def discover_station_files(files: DataFrame) -> DataFrame:
    """One row per station folder: chosen product and geography file, usage flag.

    Input columns: ``folder``, ``file_name``.  Loose files (null folder) are
    ignored.  One aggregation; the partial aggregate runs before the shuffle,
    so a folder with a huge delivery archive costs one row per task.
    """
    name = F.col("file_name")
    is_product = name.startswith(PRODUCT_PREFIX)
    is_geo = name.startswith(GEO_PREFIX)
    return (files.where(F.col("folder").isNotNull())
            .groupBy("folder")
            .agg(F.min(F.when(is_product, name)).alias("product_file"),
                 F.min(F.when(is_geo, name)).alias("geo_file"),
                 F.count(F.when(is_product, F.lit(1))).alias("product_files"))
            .withColumn("used", F.col("product_file").isNotNull() & F.col("geo_file").isNotNull()))


def main_files(files: DataFrame) -> DataFrame:
    """Used folders only, with their product and geography file."""
    return (discover_station_files(files).where("used")
            .select("folder", "product_file", "geo_file"))
