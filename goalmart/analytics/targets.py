"""Analyses of municipal targets: revisions, network name standardization and literacy levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmart.functions.columns import any_of, record
from goalmart.functions.parsing import number, standardize_spelling, whole_number
from goalmart.literacy import MUNICIPALITIES, TARGET_COLUMNS, TARGET_MEASURES

NETWORK_NAMES = ("Municipal", "Pública", "Privada")


def revisions(targets: DataFrame) -> DataFrame:
    """Return targets that differ from their previous non-null value, using the maximum within each reporting year."""
    prior_years_window = (
        Window.partitionBy("id_municipio")
        .orderBy("ano")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    year = F.col("ano")

    def build_target_struct(target_year: int) -> Column:
        target = F.col(TARGET_COLUMNS[target_year])
        return record(
            target_year=F.lit(target_year).cast("bigint"),
            ano=year,
            target=target,
            previous_ano=F.max(F.when(target.isNotNull(), year)).over(
                prior_years_window
            ),
            previous_target=F.last(target, ignorenulls=True).over(prior_years_window),
        )

    # Apply the window to the seven target columns in wide format, and unpivot only after the shuffle.
    return (
        targets.groupBy(MUNICIPALITIES.key)
        .agg(*(F.max(name).alias(name) for name in TARGET_COLUMNS.values()))
        .select(
            "id_municipio",
            F.array(*map(build_target_struct, TARGET_COLUMNS)).alias("statements"),
        )
        .select("id_municipio", F.inline("statements"))
        .where("target <> previous_target")
        .withColumn(
            "direction",
            F.when(F.col("target") > F.col("previous_target"), "raised").otherwise(
                "lowered"
            ),
        )
    )


def get_first_and_latest_levels(targets: DataFrame) -> DataFrame:
    """Return each municipality's first and latest non-null literacy level, using each year's lexicographic minimum."""
    year_with_level = F.when(F.isnotnull("level"), F.col("ano"))
    return (
        targets.groupBy(MUNICIPALITIES.key)
        .agg(F.min("nivel_alfabetizacao").alias("level"))
        .groupBy("id_municipio")
        .agg(
            F.min(year_with_level).alias("first_ano"),
            F.min_by("level", year_with_level).alias("first_level"),
            F.max(year_with_level).alias("last_ano"),
            F.max_by("level", year_with_level).alias("last_level"),
            F.count("level").alias("years_known"),
        )
    )


def standardize_targets(bronze_targets: DataFrame) -> DataFrame:
    """Standardize the network name of every Bronze row and flag rows with any missing measure."""
    return bronze_targets.select(
        "id_municipio",
        whole_number(F.col("ano")).alias("ano"),
        F.col("rede").alias("rede_original"),
        standardize_spelling(F.col("rede"), NETWORK_NAMES).alias("rede_padrao"),
        any_of(F.isnull(number(F.col(name))) for name in TARGET_MEASURES).alias(
            "dados_ausentes"
        ),
    )
