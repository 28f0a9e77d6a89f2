"""Relational tables updated through atomic, named batches.

Spark's JDBC writer commits each partition separately, and writes a partition twice if its executor
is lost just after the commit. Executors therefore write to a staging table in parallel, and a single
transaction then deduplicates those writes, loads the target table and records the batch. The SQL is
compatible with both PostgreSQL and Derby.

Missing tables are created. Existing tables are used as they are, with column names matched
case-insensitively.
"""

import hashlib
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, sha2, struct, to_json

from skyledger.session import is_local_mode
from skyledger.sinks.batches import validate_batch_name

DATABASE_SETTING = "spark.skyledger.jdbc.url"
# Unbounded text type. Mapped to CLOB on Derby.
LONG_TEXT = "TEXT"
_COMMIT_LOG_TABLE = "finished_batches"
# monotonically_increasing_id() starts each partition at a multiple of this value.
_ROWS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its Spark JDBC options.

    Options include ``user``, ``password``, ``driver``, ``batchsize``, and ``numPartitions``, which
    limits the number of concurrent connections.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def settings(self) -> dict[str, str]:
        """The JDBC options, with defaults that keep writes fast and avoid opening a connection for every task."""
        return {
            "batchsize": "10000",
            "numPartitions": "8",
            **{key: str(value) for key, value in self.options.items()},
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error.

        The connection is opened through Spark so that drivers from ``--jars`` or ``--packages`` are found.
        """
        spark_java = spark._jvm.org.apache.spark
        settings = spark_java.api.python.PythonUtils.toScalaMap(self.settings)
        options = spark_java.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, _COMMIT_LOG_TABLE, settings
        )
        connection = (
            spark_java.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def credentials_from_environment() -> dict[str, str]:
    """Read ``user`` and ``password`` from the environment, which keeps them out of process lists and Spark logs."""
    env_vars = {"user": "SKYLEDGER_DB_USER", "password": "SKYLEDGER_DB_PASSWORD"}
    return {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database set in ``spark.skyledger.jdbc.url``, falling back to a new embedded one.

    JDBC options come from ``spark.skyledger.jdbc.driver``, ``.batchsize`` and ``.numPartitions``.
    An embedded database is visible only to its own process, so the fallback requires local mode.
    """
    option_names = ("driver", "batchsize", "numPartitions")
    options = {
        name: value
        for name in option_names
        if (value := spark.conf.get(f"spark.skyledger.jdbc.{name}", None))
    }
    if url := spark.conf.get(DATABASE_SETTING, None):
        return Database(url, options | credentials_from_environment())
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {DATABASE_SETTING}"
        )
    return Database(
        f"jdbc:derby:memory:skyledger{uuid.uuid4().hex};create=true", options
    )


class _StagedTable:
    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        columns: Mapping[str, str],
    ):
        if not name.isidentifier():
            raise ValueError(f"Not a plain table name: {name!r}")
        self.spark = spark
        self.database = database
        self.name = name
        self.columns = dict(columns)

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        return self._has_table(self.name)

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        if not self._has_table(_COMMIT_LOG_TABLE):
            return []
        return self._texts(
            f"SELECT batch_name FROM {_COMMIT_LOG_TABLE} WHERE table_name = '{self.name}'"
        )

    def _texts(self, query: str) -> list[str]:
        values = []
        with self.database.transaction(self.spark) as statement:
            result_set = statement.executeQuery(query)
            while result_set.next():
                values.append(result_set.getString(1))
        return values

    def _has_table(self, name: str) -> bool:
        with self.database.transaction(self.spark) as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def _spellings(self, column_names: Sequence[str]) -> dict[str, str]:
        """Map each column name to a quoted identifier, matching the case used in the existing table."""
        existing_columns = []
        if self.exists():
            with self.database.transaction(self.spark) as statement:
                metadata = statement.executeQuery(
                    f"SELECT * FROM {self.name} WHERE 1 = 0"
                ).getMetaData()
                existing_columns = [
                    metadata.getColumnName(index + 1)
                    for index in range(metadata.getColumnCount())
                ]
        by_lower_case = {name.lower(): name for name in existing_columns}
        return {
            name: f'"{by_lower_case.get(name.lower(), name)}"' for name in column_names
        }

    def _staging(self, batch_name: str) -> str:
        return (
            f"{self.name}_stage_{hashlib.sha256(batch_name.encode()).hexdigest()[:16]}"
        )

    def _write_staging(self, df: DataFrame, batch_name: str) -> None:
        df.write.jdbc(
            self.database.url,
            self._staging(batch_name),
            "overwrite",
            self.database.settings,
        )

    def _apply(
        self, batch_name: str, key_definition: str | None, statements: Sequence[str]
    ) -> None:
        table_ddl = {
            self.name: ", ".join(filter(None, [key_definition, self._definitions()])),
            _COMMIT_LOG_TABLE: "table_name VARCHAR(128), batch_name VARCHAR(100), PRIMARY KEY (table_name, batch_name)",
        }
        create_statements = [
            f"CREATE TABLE {name} ({ddl})"
            for name, ddl in table_ddl.items()
            if not self._has_table(name)
        ]
        commit_log_insert = f"INSERT INTO {_COMMIT_LOG_TABLE} VALUES ('{self.name}', '{validate_batch_name(batch_name)}')"
        with self.database.transaction(self.spark) as statement:
            for sql in (
                *create_statements,
                commit_log_insert,
                *statements,
                f"DROP TABLE {self._staging(batch_name)}",
            ):
                statement.execute(sql)

    def _definitions(self) -> str:
        type_overrides = (
            {LONG_TEXT: "CLOB"} if self.database.url.startswith("jdbc:derby:") else {}
        )
        return ", ".join(
            f'"{name}" {type_overrides.get(sql_type, sql_type)}'
            for name, sql_type in self.columns.items()
        )

    def _names(self) -> str:
        return ", ".join(f'"{name}"' for name in self.columns)

    def _select(self, select_list: str, **partition_options) -> DataFrame:
        query = f"(SELECT {select_list} FROM {self.name}) stored"
        return self.spark.read.jdbc(
            self.database.url,
            query,
            properties=self.database.settings,
            **partition_options,
        )

    def _copied_once(
        self, batch_name: str, key: str, key_type: str
    ) -> tuple[str, list[str]]:
        """Return a work table name and the statements that fill it with staged rows deduplicated on ``key`` only."""
        dedup_table = f"{self._staging(batch_name)}_once"
        key_ddl = (
            f'"{key}" {key_type}, copy_number BIGINT GENERATED BY DEFAULT AS IDENTITY'
        )
        return dedup_table, [
            f'CREATE TABLE {dedup_table} ({key_ddl}, {self._definitions()}, PRIMARY KEY ("{key}", copy_number))',
            f'INSERT INTO {dedup_table} ("{key}", {self._names()}) '
            f'SELECT CAST("{key}" AS {key_type}), {self._staged_values()} FROM {self._staging(batch_name)}',
            f"DELETE FROM {dedup_table} WHERE copy_number > "
            f'(SELECT MIN(twin.copy_number) FROM {dedup_table} twin WHERE twin."{key}" = {dedup_table}."{key}")',
        ]

    def _staged_values(self) -> str:
        """Build the staging select list, casting TIME columns. Text is never cast, since that would truncate it."""
        return ", ".join(
            (
                f'CAST(CAST("{name}" AS VARCHAR(8)) AS TIME)'
                if sql_type == "TIME"
                else f'"{name}"'
            )
            for name, sql_type in self.columns.items()
        )


class DatabaseTable(_StagedTable):
    """An append-only table. ``columns`` maps names to SQL types; the database generates ``id_column``."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        columns: Mapping[str, str],
        id_column: str | None = None,
    ):
        super().__init__(spark, database, name, columns)
        self.id_column = id_column

    def read(self) -> DataFrame:
        """Read all rows, in parallel by ID range if ``id_column`` is set, with TIME columns as ``HH:mm:ss``."""
        quoted_columns = self._spellings(
            [*filter(None, [self.id_column]), *self.columns]
        )
        select_list = ", ".join(
            (
                f'CAST({column} AS VARCHAR(8)) AS "{name}"'
                if self.columns.get(name) == "TIME"
                else f'{column} AS "{name}"'
            )
            for name, column in quoted_columns.items()
        )
        if not self.id_column:
            return self._select(select_list)
        quoted_id = quoted_columns[self.id_column]
        min_id, max_id = self._select(
            f"MIN({quoted_id}) AS lowest, MAX({quoted_id}) AS highest"
        ).first()
        return self._select(
            select_list,
            column=self.id_column,
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=int(self.database.settings["numPartitions"]),
        )

    def stage(self, df: DataFrame, batch_name: str) -> None:
        """Write a batch to its staging table without committing it."""
        # The row ID distinguishes legitimately identical rows from duplicates caused by task retries.
        # Sorting first keeps the IDs deterministic across attempts at a partition.
        sorted_df = df.select(*self.columns).sortWithinPartitions(*self.columns)
        self._write_staging(
            sorted_df.withColumn("staged_row", monotonically_increasing_id()),
            batch_name,
        )

    def finish(self, batch_name: str) -> None:
        """Commit a staged batch, creating the target table if it does not exist."""
        id_definition = (
            self.id_column
            and f'"{self.id_column}" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY'
        )
        insert_clause = f"INSERT INTO {self.name} ({', '.join(self._spellings(list(self.columns)).values())})"
        if self._has_doubled_partition(batch_name):
            dedup_table, statements = self._copied_once(
                batch_name, "staged_row", "BIGINT"
            )
            statements += [
                f"{insert_clause} SELECT {self._names()} FROM {dedup_table}",
                f"DROP TABLE {dedup_table}",
            ]
        else:
            statements = [
                f"{insert_clause} SELECT {self._staged_values()} FROM {self._staging(batch_name)}"
            ]
        self._apply(batch_name, id_definition, statements)

    def _has_doubled_partition(self, batch_name: str) -> bool:
        """Return whether any partition was written twice. Each commits atomically, so its first row is enough to check."""
        first_rows_sql = f'FROM {self._staging(batch_name)} WHERE MOD("staged_row", {_ROWS_PER_PARTITION}) = 0'
        return bool(
            self._texts(
                f'SELECT "staged_row" {first_rows_sql} GROUP BY "staged_row" HAVING COUNT(*) > 1'
            )
        )


class CounterTable(_StagedTable):
    """A table of running counts per key. ``keys`` maps names to SQL types.

    Rows are matched on a hash of their key, because SQL equality does not match nulls, may ignore
    trailing spaces or case, and is not supported for long text on some databases.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        keys: Mapping[str, str],
        count_columns: Sequence[str],
    ):
        super().__init__(
            spark, database, name, {**keys, **dict.fromkeys(count_columns, "BIGINT")}
        )
        self.keys = list(keys)
        self.counts = list(count_columns)

    def read(self) -> DataFrame:
        """Read the keys and their current counts."""
        quoted_columns = self._spellings(list(self.columns))
        return self._select(
            ", ".join(
                f'{column} AS "{name}"' for name, column in quoted_columns.items()
            )
        )

    def add(self, increments_df: DataFrame, batch_name: str) -> None:
        """Upsert count increments, given as one row per key, unless the batch is already committed."""
        if batch_name in self.batches():
            return
        key_hash = sha2(to_json(struct(*self.keys), {"ignoreNullFields": "false"}), 256)
        self._write_staging(
            increments_df.select(key_hash.alias("row_key"), *self.columns), batch_name
        )

        target = self.name
        quoted_columns = self._spellings(["row_key", *self.columns])
        target_key = f"{target}.{quoted_columns['row_key']}"
        dedup_table, statements = self._copied_once(
            batch_name, "row_key", "VARCHAR(64)"
        )
        set_clause = ", ".join(
            f'{quoted_columns[name]} = {quoted_columns[name]} + (SELECT k."{name}" FROM {dedup_table} k WHERE k."row_key" = {target_key})'
            for name in self.counts
        )
        statements += [
            f'UPDATE {target} SET {set_clause} WHERE {target_key} IN (SELECT "row_key" FROM {dedup_table})',
            f'INSERT INTO {target} ({", ".join(quoted_columns.values())}) SELECT "row_key", {self._names()} FROM {dedup_table} k '
            f'WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {target_key} = k."row_key")',
            f"DROP TABLE {dedup_table}",
        ]
        self._apply(batch_name, '"row_key" VARCHAR(64) PRIMARY KEY', statements)
