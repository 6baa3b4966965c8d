"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from goalmart.errors import JobError
from goalmart.operators.frames import gathered
from goalmart.session import default_settings

# Shuffle files are not needed once a step is materialized, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="goalmart-")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    return _get_local_temp_dir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under `spark.checkpoint.dir` that nothing has used before."""
    return f"{_get_scratch_root(spark)}/goalmart-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Manages the intermediate tables of a multi-step job. Only deletes tables that it wrote."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}
        self._input_rows: int | None = None

    def fit_to(self, input_row_count: int) -> None:
        """Limit the number of tasks and output files of subsequent writes based on the job's input row count."""
        self._input_rows = input_row_count

    def store(self, df: DataFrame, prefix: str) -> DataFrame:
        """Like `materialize`, but the table only lives as long as the workspace."""
        path = scratch_path(self._spark, prefix)
        output_df = df if self._input_rows is None else gathered(df, self._input_rows)
        output_df.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. Downstream steps must no longer read them."""
        for table in tables:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                self._paths.pop(table)
            )
            path.getFileSystem(
                self._spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)

    def release_all(self) -> None:
        self.release(*self._paths)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace with shuffle cleanup, so a job's peak disk usage is that of its largest step."""
    job_workspace = Workspace(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        try:
            yield job_workspace
        finally:
            job_workspace.release_all()
