"""Lake health over time, from an inventory with one row per file and daily listing.

Object stores export these listings, so a lake of any size can be checked without reading its files.
A single scan aggregates the inventory to one row per listing and table; all checks run on that small result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalmart.catalog import DAILY_TABLES
from goalmart.functions.columns import record
from goalmart.functions.utc import SECONDS_PER_HOUR, elapsed
from goalmart.monitoring import alerts
from goalmart.sources.lake import Table
from goalmart.status import worst


def table_states(
    inventory: DataFrame, expected_tables: Sequence[Table] = DAILY_TABLES
) -> DataFrame:
    """Aggregate data file metrics per listing and expected table, including missing tables."""
    table_ids = F.array(
        *(
            record(camada=F.lit(table.layer), tabela=F.lit(table.name))
            for table in expected_tables
        )
    )
    min_row_counts = F.lit([table.minimum_rows for table in expected_tables])
    # All other files map to position 0. They are not checked, but they show that a listing took place.
    position = F.when(
        F.col("file_path").endswith(".parquet"),
        F.array_position(table_ids, F.struct("camada", "tabela")),
    )
    totals = record(
        files=F.count("*"),
        readable=F.count("row_count") == F.count("*"),
        registros=F.try_sum("row_count"),
        tamanho_kb=alerts.kilobytes(F.sum(F.col("size_bytes").cast("double"))),
        newest_file_at=F.max("modified_at"),
    )
    listings = (
        inventory.groupBy("listed_at", position.otherwise(0).alias("place"))
        .agg(totals.alias("totals"))
        .groupBy("listed_at")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "totals"))).alias(
                "by_place"
            )
        )
    )
    return (
        listings.select(
            "listed_at", "by_place", F.posexplode(table_ids).alias("index", "name")
        )
        .withColumn(
            "totals", F.try_element_at("by_place", F.col("index").cast("bigint") + 1)
        )
        .select(
            "listed_at",
            "name.*",
            "totals.*",
            F.get(min_row_counts, "index").alias("minimum_rows"),
            F.isnotnull("totals").alias("present"),
            elapsed("totals.newest_file_at", "listed_at", SECONDS_PER_HOUR).alias(
                "idade_horas"
            ),
        )
    )


def check_layer_health(states: DataFrame) -> DataFrame:
    """Check each table's presence, readability, row count and size, adding its layer's row total and worst status."""
    is_usable = alerts.is_usable()
    raised_alerts = F.col("raised")
    layer_window = Window.partitionBy("listed_at", "camada")
    return (
        states.withColumn("raised", alerts.raised(alerts.table_alerts()))
        .select(
            "listed_at",
            "camada",
            "tabela",
            F.when(is_usable, F.col("registros")).alias("registros"),
            F.when(is_usable, F.col("tamanho_kb")).alias("tamanho_kb"),
            F.when(F.size(raised_alerts) > 0, F.array_join(raised_alerts, ",")).alias(
                "alertas"
            ),
            alerts.table_status(raised_alerts).alias("status"),
        )
        .withColumn(
            "layer_registros", F.try_sum(F.zeroifnull("registros")).over(layer_window)
        )
        .withColumn("layer_status", worst(F.col("status")).over(layer_window))
    )


def check_freshness(
    states: DataFrame, max_age_hours: float = alerts.MAX_AGE_HOURS
) -> DataFrame:
    """Return the age of each existing table at each listing, with an alert if it exceeds `max_age_hours`."""
    ages = states.where("present").select(
        "listed_at", "camada", "tabela", "files", "newest_file_at", "idade_horas"
    )
    return ages.withColumn(
        "alerta", F.when(alerts.is_stale(max_age_hours), alerts.STALE)
    )


def failure_streaks(
    states: DataFrame,
    min_failures: int = 2,
    max_age_hours: float = alerts.MAX_AGE_HOURS,
) -> DataFrame:
    """Find streaks of consecutive listings in which a table was missing, unreadable, empty or stale."""
    failed = (
        ~alerts.is_usable() | (F.col("registros") == 0) | alerts.is_stale(max_age_hours)
    ).eqNullSafe(True)
    table_window = Window.partitionBy("camada", "tabela").orderBy("listed_at")
    return (
        # Gaps and islands: the running count of successful loads is constant within a failure streak.
        states.withColumn("good_loads", F.count_if(~failed).over(table_window))
        .withColumn("is_latest", F.lead("listed_at").over(table_window).isNull())
        .where(failed)
        .groupBy("camada", "tabela", "good_loads")
        .agg(
            F.min("listed_at").alias("first_listed_at"),
            F.max("listed_at").alias("last_listed_at"),
            F.count("*").alias("failures"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .where(F.col("failures") >= min_failures)
        .drop("good_loads")
    )
