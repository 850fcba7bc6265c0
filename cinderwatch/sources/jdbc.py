"""The readings table in a relational database, accessed through Spark's JDBC connector."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.operators.rows import collect_value_ranges
from cinderwatch.sources.database import (
    COLUMNS,
    PRIMARY_KEY,
    ROW_ERROR_SQLSTATE_CLASSES,
    ReadingsDatabase,
    build_table_ddl,
)
from cinderwatch.workspace import truncate_lineage

# SQLSTATE class reported when a statement references a table that does not exist.
_UNKNOWN_OBJECT_SQLSTATE_CLASS = "42"


def _get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str:
    """Return the innermost SQLSTATE in the error's cause chain, or an empty string if there is none."""
    sql_state, cause = "", error.java_exception
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            sql_state = cause.getSQLState() or sql_state
        cause = cause.getCause()
    return sql_state


@dataclass(frozen=True)
class JdbcTable(ReadingsDatabase):
    """A JDBC readings table. `properties` holds Spark JDBC options, such as `user`, `password` and `batchsize`.

    A single rejected row fails the whole Spark write, so each one is isolated by bisection, at one
    Spark job per step. Prefer `DatabaseTable` unless rejections are rare.
    """

    url: str
    name: str
    max_connections: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def store(self, readings: DataFrame) -> DataFrame:
        self._create_if_absent(readings.sparkSession)
        df = readings.select(*COLUMNS)
        return (
            df.limit(0) if self._insert(df) else truncate_lineage(self._absent(df))
        ).select(PRIMARY_KEY)

    def _create_if_absent(self, spark: SparkSession) -> None:
        """Create a missing table with explicit DDL, since Spark's CREATE TABLE cannot declare keys or constraints."""
        try:
            spark.read.jdbc(self.url, self.name, properties=dict(self.properties))
        except Py4JJavaError as error:
            if not _get_sql_state(spark, error).startswith(
                _UNKNOWN_OBJECT_SQLSTATE_CLASS
            ):
                raise
            java = spark.sparkContext._jvm.java
            properties = java.util.Properties()
            properties.update(self.properties)
            with closing(
                java.sql.DriverManager.getConnection(self.url, properties)
            ) as connection:
                connection.createStatement().executeUpdate(
                    f"CREATE TABLE {build_table_ddl(self.name)}"
                )

    def _absent(self, df: DataFrame) -> DataFrame:
        predicates = [
            f"{PRIMARY_KEY} BETWEEN {low} AND {high}"
            for low, high in collect_value_ranges(df, PRIMARY_KEY, PRIMARY_KEY)
        ] or ["0 = 1"]
        reader = df.sparkSession.read
        existing_df = reader.jdbc(
            self.url, self.name, predicates=predicates, properties=dict(self.properties)
        )
        return df.join(
            existing_df.select(PRIMARY_KEY).coalesce(self.max_connections),
            PRIMARY_KEY,
            "left_anti",
        )

    def _insert(self, df: DataFrame) -> bool:
        """Insert the missing rows that the database accepts, and return True if none were rejected."""
        writer = self._absent(df).write.option("numPartitions", self.max_connections)
        try:
            writer.jdbc(
                self.url, self.name, mode="append", properties=dict(self.properties)
            )
            return True
        except Py4JJavaError as error:
            if not _get_sql_state(df.sparkSession, error).startswith(
                ROW_ERROR_SQLSTATE_CLASSES
            ):
                raise
        low, high = df.agg(F.min(PRIMARY_KEY), F.max(PRIMARY_KEY)).first()
        if low < high:
            in_lower_half = F.col(PRIMARY_KEY) <= (low + high) // 2
            self._insert(df.where(in_lower_half))
            self._insert(df.where(~in_lower_half))
        return False
