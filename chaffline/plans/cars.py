"""Exploratory analysis of road-test records: previews, filters, aggregates, SQL and chart data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaffline.operators import charts
from chaffline.operators.ranking import top_n_rows
from chaffline.sources.car_records import read_car_records
from chaffline.sources.tables import read_table, write_table
from chaffline.workspace import run_concurrently, new_temp_path

VIEW = "cars"

# Exploration defaults: the low fuel economy threshold, the maximum gear count, metric tons per
# 1,000 lb (an approximation, not the exact 0.4536) and the number of preview rows.
LOW_MPG = 18
MAX_GEARS = 5
TONS_PER_1000_LB = 0.45
PREVIEW_ROWS = 32

# The documented codes of both the engine shape (vs) and the transmission (am).
DOCUMENTED_CODES = (0, 1)


def load_cars(
    spark: SparkSession, folder: str, table: str, output: str | None = None
) -> DataFrame:
    """Load a folder of car record files into a new catalog table, and return its rows.

    ``bad_code`` flags an undocumented ``vs`` or ``am``. Flagged rows keep their original codes.
    """
    has_bad_code = ~F.col("vs").isin(*DOCUMENTED_CODES) | ~F.col("am").isin(
        *DOCUMENTED_CODES
    )
    cars = read_car_records(spark, folder).withColumn(
        "bad_code", has_bad_code.eqNullSafe(True)
    )
    cars.write.saveAsTable(
        table, format="parquet", path=output or new_temp_path(spark, "cars")
    )
    return spark.table(table)


def query_cars(
    spark: SparkSession, data_dir: str, statement: str, **parameters
) -> DataFrame:
    """Run a SQL statement with ``:name`` parameters against the ``cars`` temporary view."""
    read_table(spark, data_dir, "cars").createOrReplaceTempView(VIEW)
    return spark.sql(statement, args=parameters)


def cars_first_rows(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows sorted by every column, a preview independent of file layout."""
    cars = read_table(spark, data_dir, "cars")
    order = [F.asc_nulls_last(name) for name in cars.columns]
    return top_n_rows(cars, order, n).select("position", *cars.columns)


CARS_FIRST_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY car, mpg, cyl, disp, hp, drat, wt, qsec, vs, am, gear, carb)::INT
       AS position, *
FROM cars QUALIFY position <= 32
"""


def cars_mpg_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel economy of every record, including nulls."""
    return read_table(spark, data_dir, "cars").select("mpg")


CARS_MPG_VALUES_SQL = "SELECT mpg FROM cars"


def cars_low_mpg(
    spark: SparkSession, data_dir: str, below: float = LOW_MPG
) -> DataFrame:
    """Return the records whose fuel economy is strictly below a threshold."""
    return read_table(spark, data_dir, "cars").where(F.col("mpg") < below)


CARS_LOW_MPG_SQL = "SELECT * FROM cars WHERE mpg < 18"


def cars_weight_in_tons(
    spark: SparkSession, data_dir: str, factor: float = TONS_PER_1000_LB
) -> DataFrame:
    """Return each record's name and weight, plus the weight converted to metric tons."""
    tons = (F.col("wt") * factor).alias("wt_ton")
    return read_table(spark, data_dir, "cars").select("car", "wt", tons)


CARS_WEIGHT_IN_TONS_SQL = "SELECT car, wt, wt * 0.45::DOUBLE AS wt_ton FROM cars"


def cars_sql_gear_filter(
    spark: SparkSession, data_dir: str, max_gears: int = MAX_GEARS
) -> DataFrame:
    """Select the name and gear count of records with at most ``max_gears`` gears, via Spark SQL."""
    statement = f"SELECT car, gear FROM {VIEW} WHERE gear <= :max_gears"
    return query_cars(spark, data_dir, statement, max_gears=max_gears)


CARS_SQL_GEAR_FILTER_SQL = "SELECT car, gear FROM cars WHERE gear <= 5"


def mean_weight_by_cylinders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean weight per cylinder count; null if all weights in the group are null."""
    return (
        read_table(spark, data_dir, "cars")
        .groupBy("cyl")
        .agg(F.avg("wt").alias("avg_wt"))
    )


MEAN_WEIGHT_BY_CYLINDERS_SQL = "SELECT cyl, avg(wt) AS avg_wt FROM cars GROUP BY cyl"


def cylinder_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cylinder counts by number of non-null weights, breaking ties by fewest cylinders."""
    weight_count = F.count("wt").alias("n_weighed")
    counts = read_table(spark, data_dir, "cars").groupBy("cyl").agg(weight_count)
    rank_window = Window.orderBy(F.desc("n_weighed"), F.asc_nulls_last("cyl"))
    return counts.withColumn("position", F.row_number().over(rank_window))


CYLINDER_POPULARITY_SQL = """
SELECT cyl, count(wt) AS n_weighed,
       row_number() OVER (ORDER BY n_weighed DESC, cyl)::INT AS position
FROM cars GROUP BY cyl
"""


def car_cylinder_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean fuel economy and weight per car and cylinder count via Spark SQL, for charts."""
    statement = f"""
        SELECT car, cyl, AVG(mpg) AS avg_mpg, AVG(wt) AS avg_wt
        FROM {VIEW}
        GROUP BY ALL
    """
    return query_cars(spark, data_dir, statement)


CAR_CYLINDER_MEANS_SQL = """
SELECT car, cyl, sum(mpg) / count(mpg) AS avg_mpg, sum(wt) / count(wt) AS avg_wt
FROM cars GROUP BY ALL
"""


def chart_weight_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bar and line chart data of weight by cylinders, heaviest first. Each car counts once."""
    means = car_cylinder_means(spark, data_dir)
    return charts.category_series(means, "cyl", "avg_wt", "weight")


CHART_WEIGHT_SERIES_SQL = f"""
SELECT cyl, avg(avg_wt) AS weight,
       row_number() OVER (ORDER BY round(weight, 6) DESC, cyl)::INT AS position
FROM ({CAR_CYLINDER_MEANS_SQL}) GROUP BY cyl
"""


def chart_car_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build word cloud data for cars, sized and ranked by fuel economy and coloured by weight."""
    return charts.weighted_terms(
        car_cylinder_means(spark, data_dir), "car", "avg_mpg", "avg_wt"
    )


CHART_CAR_CLOUD_SQL = f"""
SELECT car, avg(avg_mpg) AS size, avg(avg_wt) AS color,
       row_number() OVER (ORDER BY round(size, 6) DESC, car) AS position
FROM ({CAR_CYLINDER_MEANS_SQL}) GROUP BY car
"""


def chart_car_chords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chord chart data linking each car to itself, sized by mpg and coloured by weight."""
    means = car_cylinder_means(spark, data_dir)
    return charts.pair_weights(means, "car", "car", "avg_mpg", "avg_wt")


CHART_CAR_CHORDS_SQL = f"""
SELECT car AS source, car AS target, sum(avg_mpg) AS size, avg(avg_wt) AS color
FROM ({CAR_CYLINDER_MEANS_SQL}) GROUP BY car
"""


def chart_car_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bubble chart data: each car's summed fuel economy and its share of the total."""
    return charts.label_shares(car_cylinder_means(spark, data_dir), "car", "avg_mpg")


CHART_CAR_BUBBLES_SQL = f"""
SELECT car, sum(avg_mpg) AS size, size / nullif(sum(size) OVER (), 0) AS share
FROM ({CAR_CYLINDER_MEANS_SQL}) GROUP BY car
"""

# Maps each result name to its job and the column summed for its control total.
EXPLORATION = {
    "mpg_values": (cars_mpg_values, "mpg"),
    "low_mpg": (cars_low_mpg, "mpg"),
    "weight_by_cyl": (mean_weight_by_cylinders, "avg_wt"),
    "cyl_counts": (cylinder_popularity, "n_weighed"),
    "weight_tons": (cars_weight_in_tons, "wt_ton"),
    "gear_cars": (cars_sql_gear_filter, "gear"),
    "car_means": (car_cylinder_means, "avg_mpg"),
}


def cars_exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each result to ``<output>/<result>`` and return control totals of what was written."""
    output = output or new_temp_path(spark, "car-exploration")

    def write_and_summarise(result: str) -> DataFrame:
        job, measure_col = EXPLORATION[result]
        return write_table(job(spark, data_dir), f"{output}/{result}").agg(
            F.lit(result).alias("result"),
            F.count("*").alias("n_rows"),
            F.sum(measure_col).cast("double").alias("total"),
        )

    totals = dict(run_concurrently(spark, write_and_summarise, EXPLORATION))
    return reduce(DataFrame.unionByName, (totals[result] for result in EXPLORATION))


CARS_EXPLORATION_REPORT_SQL = f"""
SELECT 'mpg_values' AS result, count(*) AS n_rows, sum(mpg) AS total FROM cars
UNION ALL SELECT 'low_mpg', count(*), sum(mpg) FROM ({CARS_LOW_MPG_SQL})
UNION ALL SELECT 'weight_by_cyl', count(*), sum(avg_wt) FROM ({MEAN_WEIGHT_BY_CYLINDERS_SQL})
UNION ALL SELECT 'cyl_counts', count(*), sum(n_weighed) FROM ({CYLINDER_POPULARITY_SQL})
UNION ALL SELECT 'weight_tons', count(*), sum(wt_ton) FROM ({CARS_WEIGHT_IN_TONS_SQL})
UNION ALL SELECT 'gear_cars', count(*), sum(gear) FROM ({CARS_SQL_GEAR_FILTER_SQL})
UNION ALL SELECT 'car_means', count(*), sum(avg_mpg) FROM ({CAR_CYLINDER_MEANS_SQL})
"""
