"""Wide-format price tables: one CSV file per run, each with price columns for that run's classes.

A DataFrame has a single schema, so the lines, headers included, are rendered as strings and written in
one partitioned write. All fields are numbers or class keys, which never need quoting.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsmith.functions.keys import RUN_KEY, concat_ws_strict
from shelfsmith.session import get_compute_parallelism, setting

_LEADING_COLUMNS = ["cal_week", "class_key", "log_units"]


def write_wide_tables(matrix_df: DataFrame, path: str) -> None:
    """Write each run from ``elasticity.build_price_matrix`` to ``<path>/run=<store>.<division group>``."""
    prices = F.transform(
        "log_prices", lambda price: F.coalesce(price.cast("string"), F.lit(""))
    )
    header = F.concat_ws(",", *map(F.lit, _LEADING_COLUMNS), "price_classes")
    body = F.concat_ws(
        ",",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in _LEADING_COLUMNS
        ),
        prices
    )
    lines = F.when(F.col("row") == 1, F.array(header, body)).otherwise(F.array(body))
    (
        matrix_df.withColumn(
            "row",
            F.row_number().over(
                Window.partitionBy(*RUN_KEY).orderBy("cal_week", "class_key")
            ),
        )
        .select(
            concat_ws_strict(".", *RUN_KEY).alias("run"),
            "row",
            F.posexplode(lines).alias("position", "line"),
        )
        .sortWithinPartitions("run", "row", "position")
        .select("run", "line")
        .write.mode("overwrite")
        .partitionBy("run")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
        .csv(path, sep="\t")
    )


def read_wide_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide tables and unpivot them to one row per line and price column, keeping nulls."""
    # Cap partition discovery parallelism; by default Spark launches one listing task per run directory.
    with setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_compute_parallelism(spark),
    ):
        raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    run_key = F.regexp_extract(
        raw_df.metadataColumn("_metadata")["file_path"], "run=([^/]+)/[^/]+$", 1
    )
    prices = F.arrays_zip(
        F.slice("header", len(_LEADING_COLUMNS) + 1, F.size("header")).alias(
            "price_class"
        ),
        F.slice("fields", len(_LEADING_COLUMNS) + 1, F.size("fields")).alias("cell"),
    )
    return (
        raw_df.select(
            F.split(run_key, "[.]").alias("run"), F.split("value", "\n").alias("lines")
        )
        .withColumn("header", F.split(F.col("lines")[0], ","))
        .withColumn("line", F.explode(F.slice("lines", 2, F.size("lines") - 2)))
        .withColumn("fields", F.split("line", ","))
        .withColumns(
            {
                "store_id": F.col("run")[0].cast("bigint"),
                "div_group": F.col("run")[1],
                "cal_week": F.col("fields")[0].cast("int"),
                "class_key": F.col("fields")[1],
                "log_units": F.nullif(F.col("fields")[2], F.lit("")).cast("double"),
            }
        )
        .select("*", F.inline(prices))
        .withColumn("log_price", F.nullif("cell", F.lit("")).cast("double"))
        .select(
            "store_id",
            "cal_week",
            "class_key",
            "price_class",
            "div_group",
            "log_units",
            "log_price",
        )
    )
