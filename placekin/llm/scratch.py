"""Intermediate tables that survive executor loss and can be deleted early to free storage."""

from pyspark.sql import DataFrame, SparkSession

from placekin.operators.staging import new_staging_path

# Makes Spark delete a query's shuffle files when it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Tracks the intermediate tables that one operator call writes to shared storage."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[DataFrame, str] = {}

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a new table and clean up the shuffle files it no longer needs."""
        path = new_staging_path(self.spark, "scratch")
        conf = self.spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables written by this instance. They must not be read afterwards."""
        for table in tables:
            path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
                self._paths.pop(table)
            )
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the final result and delete all intermediate tables."""
        intermediate_tables = list(self._paths)
        table = self.table(df)
        self.release(*intermediate_tables)
        return table
