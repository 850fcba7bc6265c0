"""The readings table in a relational database, accessed from Spark tasks through the Python DB-API."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.workspace import truncate_lineage

PRIMARY_KEY = "reading_id"

# Column name -> (Spark type, standard SQL type).
COLUMNS = {
    PRIMARY_KEY: ("bigint", "BIGINT"),
    "device_id": ("string", "VARCHAR(20)"),
    "ts": ("timestamp_ntz", "TIMESTAMP"),
    "temperature": ("double", "DOUBLE PRECISION"),
    "humidity": ("double", "DOUBLE PRECISION"),
    "smoke": ("double", "DOUBLE PRECISION"),
    "received_at": ("timestamp_ntz", "TIMESTAMP"),
}

# SQLSTATE classes for row-level errors: invalid data, constraint or check violations, and trigger errors.
ROW_ERROR_SQLSTATE_CLASSES = ("22", "23", "44", "09", "27", "38", "45", "P0")

_KEYS_PER_QUERY = 1000


def build_table_ddl(name: str, *extra_constraints: str) -> str:
    """Build the DDL that follows CREATE TABLE: a primary key, NOT NULL columns and a VARCHAR(20) device id."""
    columns = [
        f"{column} {sql_type} NOT NULL" for column, (_, sql_type) in COLUMNS.items()
    ]
    return f"{name} ({', '.join([*columns, f'PRIMARY KEY ({PRIMARY_KEY})', *extra_constraints])})"


class ReadingsDatabase(ABC):
    """A readings table whose database may reject individual rows under its own constraints."""

    @abstractmethod
    def store(self, readings: DataFrame) -> DataFrame:
        """Create the table if needed, insert the missing readings, and return the ids of rejected rows.

        An outage raises an error instead of rejecting rows. The call is safe to retry.
        """


def _is_row_level_error(error: Exception) -> bool:
    class_names = {cls.__name__ for cls in type(error).__mro__}
    return bool(class_names & {"DataError", "IntegrityError"}) or str(
        getattr(error, "sqlstate", "")
    ).startswith(ROW_ERROR_SQLSTATE_CLASSES)


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. NumPy is much faster, but would turn numeric nulls into NaN."""
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


@dataclass(frozen=True)
class DatabaseTable(ReadingsDatabase):
    """A readings table accessed through a DB-API driver.

    `connect` is a connection factory, such as `psycopg.connect`, and `placeholder` is the driver's parameter marker.

    Each task isolates the rejected rows of a failed insert locally and commits once per Arrow batch,
    so it can handle frequent rejections. The connection must support transactions with savepoints.
    """

    connect: Callable[[], Any]
    name: str
    placeholder: str = "%s"
    max_connections: int = 16

    def store(self, readings: DataFrame) -> DataFrame:
        with closing(self.connect()) as connection:
            connection.cursor().execute(
                f"CREATE TABLE IF NOT EXISTS {build_table_ddl(self.name)}"
            )
            connection.commit()

        def store_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(self.connect()) as connection:
                for batch in batches:
                    rows = [*zip(*map(_values, batch.columns))]
                    # Recheck failed rows, since a concurrent attempt of this task may have just inserted them.
                    rejected = self._absent(
                        connection,
                        self._insert(connection, self._absent(connection, rows)),
                    )
                    yield pa.record_batch(
                        {
                            PRIMARY_KEY: pa.array(
                                [row[0] for row in rejected], pa.int64()
                            )
                        }
                    )

        timestamp_casts = {
            name: F.col(name).cast("string")
            for name in COLUMNS
            if COLUMNS[name][1] == "TIMESTAMP"
        }
        sorted_df = self._in_key_order(readings.select(*COLUMNS)).withColumns(
            timestamp_casts
        )
        return truncate_lineage(
            sorted_df.mapInArrow(store_batches, f"{PRIMARY_KEY} bigint")
        )

    def rows_for(self, ids: DataFrame) -> DataFrame:
        """Look up the stored rows whose `reading_id` is in `ids`."""

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(self.connect()) as connection:
                for batch in batches:
                    rows = [
                        [*map(str, row)]
                        for row in self._select(
                            connection, COLUMNS, _values(batch[PRIMARY_KEY])
                        )
                    ]
                    yield pa.record_batch(
                        {"values": pa.array(rows, pa.list_(pa.string()))}
                    )

        # Range partitioning would need a second pass over `ids`; buckets of adjacent keys also give page locality.
        key_bucket = F.call_function("div", F.col(PRIMARY_KEY), F.lit(_KEYS_PER_QUERY))
        keys_df = (
            ids.select(PRIMARY_KEY)
            .repartition(self.max_connections, key_bucket)
            .sortWithinPartitions(PRIMARY_KEY)
        )
        matched_df = keys_df.mapInArrow(read_batches, "values array<string>")
        typed_columns = (
            F.get("values", index).cast(data_type)
            for index, (data_type, _) in enumerate(COLUMNS.values())
        )
        return matched_df.select(*typed_columns).toDF(*COLUMNS)

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        """Sort into one key range per connection, so a batch touches few database pages at any table size."""
        return df.repartitionByRange(
            self.max_connections, PRIMARY_KEY
        ).sortWithinPartitions(PRIMARY_KEY)

    def _select(
        self, connection: Any, columns: Sequence[str], keys: list[int]
    ) -> Iterator[tuple]:
        cursor = connection.cursor()
        for start in range(0, len(keys), _KEYS_PER_QUERY):
            keys_sql = ", ".join(
                f"{key:d}" for key in keys[start : start + _KEYS_PER_QUERY]
            )
            cursor.execute(
                f"SELECT {', '.join(columns)} FROM {self.name} WHERE {PRIMARY_KEY} IN ({keys_sql})"
            )
            yield from cursor.fetchall()

    def _absent(self, connection: Any, rows: list[tuple]) -> list[tuple]:
        existing_keys = {
            key
            for (key,) in self._select(
                connection, [PRIMARY_KEY], [row[0] for row in rows]
            )
        }
        return [row for row in rows if row[0] not in existing_keys]

    def _insert(self, connection: Any, rows: list[tuple]) -> list[tuple]:
        """Insert the rows in one transaction, and return those rejected even when inserted individually.

        The transaction is bisected only if a row-level error aborts all of it, as a deferred constraint does.
        """
        try:
            rejected = self._insert_in_pieces(connection.cursor(), rows)
            connection.commit()
            return rejected
        except Exception as error:
            if not _is_row_level_error(error):
                raise
            connection.rollback()
        midpoint = len(rows) // 2
        return (
            self._insert(connection, rows[:midpoint])
            + self._insert(connection, rows[midpoint:])
            if midpoint
            else rows
        )

    def _insert_in_pieces(self, cursor: Any, rows: list[tuple]) -> list[tuple]:
        """Insert in chunks and return the rejected rows.

        The chunk size halves on failure and grows back slowly, so few rows are sent twice.
        """
        # SQLite commits when its outermost savepoint is released, so this one stays open.
        cursor.execute("SAVEPOINT all_pieces")
        rejected, start, chunk_size = [], 0, len(rows)
        while chunk := rows[start : start + chunk_size]:
            if self._takes(cursor, chunk):
                start = start + chunk_size
                chunk_size = chunk_size + chunk_size // 4 + 1
            elif len(chunk) > 1:
                chunk_size = len(chunk) // 2
            else:
                rejected += chunk
                start += 1
        return rejected

    def _takes(self, cursor: Any, rows: list[tuple]) -> bool:
        """Try to insert the rows atomically without ending the transaction. Return True on success."""
        placeholders = ", ".join([self.placeholder] * len(COLUMNS))
        inserted = True
        cursor.execute("SAVEPOINT piece")
        try:
            cursor.executemany(
                f"INSERT INTO {self.name} ({', '.join(COLUMNS)}) VALUES ({placeholders})",
                rows,
            )
        except Exception as error:
            if not _is_row_level_error(error):
                raise
            inserted = False
            try:
                cursor.execute("ROLLBACK TO SAVEPOINT piece")
            except Exception as rollback_error:
                # The violation rolled back the whole transaction, including earlier chunks.
                raise error from rollback_error
        cursor.execute("RELEASE SAVEPOINT piece")
        return inserted
