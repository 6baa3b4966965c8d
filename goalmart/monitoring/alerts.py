"""Alert rules for tables and the event inbox.

The conditions expect one row per table with the columns `present`, `readable`, `registros`, `minimum_rows`,
`tamanho_kb` and `idade_horas`.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalmart.status import ERROR, warn_if

# Alert type identifiers. Dashboards and paging rules depend on these values.
MISSING_FILE = "arquivo_ausente"
UNREADABLE = "erro_leitura"
LOW_ROW_COUNT = "volume_baixo"
SMALL_FILE = "arquivo_pequeno"
STALE = "arquivo_desatualizado"
HIGH_BACKLOG = "fila_streaming_alta"

MINIMUM_KB = 1.0
MAX_AGE_HOURS = 24
MAX_PENDING_FILES = 100


def kilobytes(size_bytes: Column) -> Column:
    return F.bround(size_bytes / 1024, 1)


def is_usable() -> Column:
    return F.col("present") & F.col("readable")


def is_stale(max_age_hours: float) -> Column:
    return F.col("idade_horas") > max_age_hours


def table_alerts() -> dict[str, Column]:
    """Return the alert conditions on table existence and content, keyed by alert type."""
    present, usable = F.col("present"), is_usable()
    return {
        MISSING_FILE: ~present,
        UNREADABLE: present & ~usable,
        LOW_ROW_COUNT: usable & (F.col("registros") < F.col("minimum_rows")),
        SMALL_FILE: usable & (F.col("tamanho_kb") < MINIMUM_KB),
    }


def raised(alerts: Mapping[str, Column]) -> Column:
    """Return an array of the alert types whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in alerts.items()))
    )


def table_status(raised_alerts: Column) -> Column:
    return F.when(~is_usable(), ERROR).otherwise(warn_if(F.size(raised_alerts) > 0))
