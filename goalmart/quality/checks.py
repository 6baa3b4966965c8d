"""Generic data quality checks. Each returns a small report, and the caller decides how to handle failures."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalmart.errors import QualityGateError
from goalmart.functions.columns import column, cached_column_expr, quoted, record, total
from goalmart.functions.decimals import percent, remove_float_error
from goalmart.functions.parsing import number
from goalmart.operators.frames import aggregate_to_rows, create_small_df, union_all
from goalmart.operators.joins import key_presence
from goalmart.operators.lineage import LOADER_VERSION, drop_lineage, non_lineage_columns
from goalmart.status import SKIPPED, warn_if

NULL_LIMIT_PCT = 20

# A column is treated as a percentage if its lowercase name contains one of these substrings.
PERCENTAGE_FRAGMENTS = ("pct", "percentual", "meta", "indicador", "taxa")

# Labels for out-of-range values in the consistency report.
NEGATIVE = "valores negativos"
ABOVE_100 = "acima de 100"


def _map_by_name(values: Mapping[str, Column]) -> Column:
    """Build a name-to-value map column. Exploding it unpivots a wide aggregation into one row per name."""
    return F.create_map(
        *(part for name, value in values.items() for part in (F.lit(name), value))
    )


def distinct_row_counts(rows: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row as `_copies`, ignoring lineage columns and treating nulls as equal."""
    return rows.groupBy(*map(quoted, non_lineage_columns(rows))).agg(
        F.count("*").alias("_copies")
    )


def duplicate_report(rows: DataFrame) -> DataFrame:
    """Return a one-row summary of redundant rows, duplicate groups and the largest group size."""
    copies = F.col("_copies")
    return distinct_row_counts(rows).agg(
        total(copies).alias("registros"),
        total(copies - 1).alias("duplicatas"),
        F.count_if(copies > 1).alias("repeated_kinds"),
        F.zeroifnull(F.max(copies)).alias("most_copies"),
        warn_if(F.max(copies) > 1).alias("status"),
    )


def key_counts(
    rows: DataFrame, key_cols: Sequence[str], count_col: str = "registros"
) -> DataFrame:
    """Count rows per key. A missing key column raises `QualityGateError` so the check cannot pass silently."""
    missing_cols = [name for name in key_cols if name not in rows.columns]
    if missing_cols:
        raise QualityGateError(f"key columns are absent: {', '.join(missing_cols)}")
    return rows.groupBy(*map(column, key_cols)).agg(F.count("*").alias(count_col))


def null_counts(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count nulls (`nulos`) and rows (`registros`) per column (`coluna`) and group in a single pass."""
    non_null_counts = _map_by_name(
        {name: F.count(quoted(name)) for name in rows.columns}
    )
    return (
        rows.groupBy(*group_cols)
        .agg(F.count("*").alias("registros"), non_null_counts.alias("filled"))
        .select(*group_cols, "registros", F.explode("filled"))
        .select(
            *group_cols,
            F.col("key").alias("coluna"),
            (F.col("registros") - F.col("value")).alias("nulos"),
            "registros",
        )
    )


def exceeds_null_limit(null_count: Column, rows: Column, limit_pct: float) -> Column:
    return null_count * 100 > remove_float_error(rows * float(limit_pct))


def null_report(rows: DataFrame, limit_pct: float = NULL_LIMIT_PCT) -> DataFrame:
    """Report non-lineage columns whose null percentage is strictly above `limit_pct`."""
    null_count = F.col("nulos")
    row_count = F.col("registros")
    violations = null_counts(drop_lineage(rows)).where(
        exceeds_null_limit(null_count, row_count, limit_pct)
    )
    return violations.withColumn("pct", percent(null_count, row_count))


def _is_negative(cell: Column) -> Column:
    text = cell.cast("string")
    # Check for a minus sign first to skip parsing for nearly all values.
    return number(F.when(text.contains("-"), text)) < 0


def _is_above_100(cell: Column) -> Column:
    return number(cell.cast("string")) > 100


def out_of_range_conditions(columns: Sequence[str]) -> dict[str, dict[str, Column]]:
    """Build out-of-range predicates keyed by violation type, then column. Values are parsed as numbers."""
    percentage_cols = [
        name
        for name in columns
        if any(fragment in name.lower() for fragment in PERCENTAGE_FRAGMENTS)
    ]
    return {
        NEGATIVE: {name: cached_column_expr(_is_negative, name) for name in columns},
        ABOVE_100: {
            name: cached_column_expr(_is_above_100, name) for name in percentage_cols
        },
    }


def consistency_report(rows: DataFrame) -> DataFrame:
    """Count negative values and percentages above 100 in each non-lineage column."""
    findings = (
        record(
            coluna=F.lit(name),
            problema=F.lit(violation_type),
            quantidade=F.count_if(condition),
        )
        for violation_type, conditions in out_of_range_conditions(
            non_lineage_columns(rows)
        ).items()
        for name, condition in conditions.items()
    )
    return aggregate_to_rows(rows, findings).where("quantidade > 0")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: values in the child column must exist in the parent column."""

    child: str
    child_column: str
    parent: str
    parent_column: str

    def ends(self) -> list[Column]:
        """Return the `de` (child) and `para` (parent) columns that identify this foreign key in reports."""
        return [
            F.lit(f"{self.child}.{self.child_column}").alias("de"),
            F.lit(f"{self.parent}.{self.parent_column}").alias("para"),
        ]

    def orphans(self, tables: Mapping[str, DataFrame | None]) -> DataFrame | None:
        """Return each orphan `key` with its `orphan_rows` count, or None if a table or column is missing."""
        child = tables.get(self.child)
        parent = tables.get(self.parent)
        if child is None or parent is None:
            return None
        if (
            self.child_column not in child.columns
            or self.parent_column not in parent.columns
        ):
            return None
        presence = key_presence(child, self.child_column, parent, self.parent_column)
        return presence.where("right_rows = 0 AND left_rows > 0").select(
            "key", F.col("left_rows").alias("orphan_rows")
        )


def relationship_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    foreign_key: ForeignKey,
    max_examples: int = 5,
) -> DataFrame:
    """Return a one-row summary of orphan key and row counts, with the smallest orphan keys as examples."""
    orphans = foreign_key.orphans(tables)
    if orphans is None:
        schema = "orfaos bigint, orphan_rows bigint, exemplos string, status string"
        return create_small_df(spark, [(None, None, None, SKIPPED)], schema).select(
            *foreign_key.ends(), "*"
        )
    examples = (
        orphans.orderBy("key").limit(max_examples).select(F.col("key").alias("example"))
    )
    examples_text = F.concat_ws(
        "|", F.sort_array(F.collect_list("example")).cast("array<string>")
    )
    has_orphans = F.count("key") > 0
    return union_all([orphans, examples]).agg(
        *foreign_key.ends(),
        F.count("key").alias("orfaos"),
        total("orphan_rows").alias("orphan_rows"),
        F.when(has_orphans, examples_text).alias("exemplos"),
        warn_if(has_orphans).alias("status"),
    )


def range_report(
    rows: DataFrame, bounds: Mapping[str, tuple[float, float]], minimum_rows: int = 0
) -> DataFrame:
    """Check column bounds and the minimum row count, one report row each. Bounds are inclusive and nulls pass."""

    def check_bounds(name: str, lower: float, upper: float) -> Column:
        value = column(name)
        return record(
            check_name=F.lit(name),
            checked=F.count(value),
            too_low=F.count_if(value < lower),
            too_high=F.count_if(value > upper),
            lowest=F.min(value).cast("double"),
            highest=F.max(value).cast("double"),
        )

    row_count = F.count("*").cast("double")
    volume_check = record(
        check_name=F.lit("registros"),
        checked=F.lit(1).cast("bigint"),
        too_low=(row_count < minimum_rows).cast("bigint"),
        too_high=F.lit(0).cast("bigint"),
        lowest=row_count,
        highest=row_count,
    )
    report = aggregate_to_rows(
        rows,
        [
            *(check_bounds(name, *limits) for name, limits in bounds.items()),
            volume_check,
        ],
    )
    return report.withColumn(
        "passed", (F.col("too_low") == 0) & (F.col("too_high") == 0)
    )


def _build_value_findings(
    value_counts: DataFrame, col_name: str, violation_type: str, rows: str
) -> DataFrame:
    return value_counts.select(
        F.lit(col_name).alias("coluna"),
        F.col("key").cast("string").alias("valor"),
        F.lit(violation_type).alias("problem"),
        F.col(rows).alias("registros"),
    )


def find_unexpected_values(
    rows: DataFrame, col_name: str, allowed: Iterable
) -> DataFrame:
    """Return the column's non-null values that are not in `allowed`, with their row counts."""
    value = column(col_name)
    unexpected = (
        rows.where(value.isNotNull() & ~value.isin(list(allowed)))
        .groupBy(value.alias("key"))
        .count()
    )
    return _build_value_findings(unexpected, col_name, "unexpected", "count")


def find_missing_values(
    rows: DataFrame, col_name: str, required: DataFrame
) -> DataFrame:
    """Return the values of `col_name` that appear in `required` but not in `rows`."""
    missing = key_presence(required, col_name, rows, col_name).where("right_rows = 0")
    return _build_value_findings(missing, col_name, "absent", "right_rows")


def lineage_report(rows: DataFrame, has_valid_source_file: Column) -> DataFrame:
    """Return a one-row report on whether every row has a loader version and a valid `_source_file`."""
    version = F.col("_job_version")
    counts = rows.agg(
        F.count("*").alias("registros"),
        F.count_distinct("_source_file").alias("source_files"),
        (F.count("*") - F.count_if(has_valid_source_file)).alias("wrong_file"),
        F.count_if(version.isNull()).alias("null_version"),
        F.count_if(version != LOADER_VERSION).alias("other_version"),
    )
    return counts.withColumn(
        "passed", (F.col("wrong_file") == 0) & (F.col("null_version") == 0)
    )


def invariant_report(rows: DataFrame, **invariants: Column) -> DataFrame:
    """Evaluate the invariants (aggregate conditions) in a single scan and return one pass/fail row for each."""
    results = (
        record(
            check_name=F.lit(name),
            registros=F.count("*"),
            passed=condition.eqNullSafe(True),
        )
        for name, condition in invariants.items()
    )
    return aggregate_to_rows(rows, results)


def holds_ignoring_nulls(condition: Column) -> Column:
    """Build an invariant requiring the condition to be true or null for every row."""
    return F.count_if(~condition) == 0


def is_rank_sequence(col_name: str) -> Column:
    """Build an invariant requiring the column's values to be exactly 1 through the row count."""
    rank, row_count = column(col_name), F.count("*")
    return (row_count == 0) | (
        (F.count_distinct(rank) == row_count)
        & (F.min(rank) == 1)
        & (F.max(rank) == row_count)
    )


@dataclass(frozen=True)
class SchemaRule:
    """Constraints on a table's schema. `types` maps column names to type names such as `double`."""

    required: Sequence[str] = ()
    forbidden: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    unique_names: bool = False

    def holds(self, schema: StructType) -> bool:
        actual = {
            struct_field.name: struct_field.dataType.simpleString()
            for struct_field in schema
        }
        has_duplicate_names = len({name.lower() for name in schema.names}) < len(schema)
        return (
            actual.keys() >= set(self.required)
            and actual.keys().isdisjoint(self.forbidden)
            and actual.items() >= self.types.items()
            and not (self.unique_names and has_duplicate_names)
        )
