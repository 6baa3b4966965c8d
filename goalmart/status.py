"""Status values shared by manifests, quality reports and health reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
WARNING = "alerta"
ERROR = "erro"
SKIPPED = "ignorado"
STATUSES = (OK, WARNING, ERROR, SKIPPED)


def warn_if(condition: Column) -> Column:
    return F.when(condition, WARNING).otherwise(OK)


def worst(status: Column) -> Column:
    """Return an aggregate expression for the most severe status."""
    return F.max_by(status, F.array_position(F.lit([OK, WARNING, ERROR]), status))
