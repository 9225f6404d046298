"""Parallel reads and writes of relational database tables over JDBC."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StructType

from linernotes.session import is_local
from linernotes.sources.key_ranges import Selection
from linernotes.sources.scratch import new_folder

URL_SETTING = "spark.linernotes.jdbc.url"
_ROWS_PER_REQUEST = "10000"


@dataclass(frozen=True)
class Database:
    """A JDBC database, accessed with at most ``connections`` concurrent connections per table.

    ``options`` are passed to Spark's JDBC source; use them to supply credentials.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with the schema and rows of ``df``."""
        self._write(table, df, "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table. Each task writes in its own transaction."""
        self._write(table, df, "append")

    def read(self, table: str, *id_columns: str) -> DataFrame:
        """Read a table or view in parallel, in partitions of roughly equal size.

        Rows are range-partitioned on the first of the integer ``id_columns``, and hot keys are
        split further on the next. Each connection uses its own transaction.
        """
        options = self._read_options()
        schema = self.spark.read.jdbc(self.url, table, properties=options).schema
        keys = [self.quote(_integer_column(schema, name)) for name in id_columns]
        selection = Selection(lambda sql: self.query(sql).collect(), table)
        predicates = selection.slices(keys, self.connections)
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def query(self, sql: str, *id_columns: str) -> DataFrame:
        """Run ``sql`` in the database and return the result.

        For a large result, pass integer ``id_columns`` to partition it as ``read`` does. Each
        connection then runs the query for its own key range, and row order is not preserved.
        """
        if id_columns:
            return self.read(f"({sql.strip().rstrip(';')}\n) answer", *id_columns)
        return self.spark.read.load(
            format="jdbc", url=self.url, query=sql, **self._read_options()
        )

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self.query(f"SELECT COUNT(*) AS counted FROM {table}").first()[0]

    def has(self, name: str) -> bool:
        """Check whether the current schema has a table or view named as given or in uppercase."""
        with self._connection() as connection:
            namespace = (connection.getCatalog(), connection.getSchema())
            get_tables = connection.getMetaData().getTables
            return any(
                get_tables(*namespace, pattern, None).next()
                for pattern in (name, name.upper())
            )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in the database in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": _ROWS_PER_REQUEST, **self.options}

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        options = {
            "batchsize": _ROWS_PER_REQUEST,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, mode, {**options, **self.options})


def configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.linernotes.jdbc.url``.

    If that is unset, a local session falls back to a new embedded Derby database. It opens no port
    and is visible only to this process, so it cannot be used on a cluster.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    if not is_local(spark):
        raise ValueError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    # Derby interprets a name that starts with two slashes as a server address.
    db_path = re.sub(r"^file:(//[^/]*)?", "", new_folder(spark, "derby"))
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Disable predicate pushdown: Derby stores Spark strings as CLOBs, which it cannot compare.
    return Database(
        spark, f"jdbc:derby:{db_path};create=true", {"pushDownPredicate": "false"}
    )


def _integer_column(schema: StructType, name: str) -> str:
    """Resolve an integer column's name case-insensitively, preferring an exact match."""
    for column in sorted(schema, key=lambda col: col.name != name):
        dtype = column.dataType
        is_integer = isinstance(dtype, IntegralType) or (
            isinstance(dtype, DecimalType) and not dtype.scale
        )
        if is_integer and column.name.lower() == name.lower():
            return column.name
    raise ValueError(f"{name} is not an integer column of {schema.simpleString()}")
