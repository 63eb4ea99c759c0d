"""Direct JDBC connections for running SQL statements that Spark's JDBC source does not support."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_JDBC_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"

# SQLSTATE codes for an unknown table or schema in PostgreSQL and Derby.
_TABLE_NOT_FOUND_SQLSTATES = {"42P01", "3F000", "42X05", "42Y07"}


@dataclass(frozen=True)
class Session:
    """A wrapper around an open JDBC connection."""

    connection: JavaObject

    def execute(self, statement: str) -> None:
        self.connection.createStatement().execute(statement)

    def integer(self, query: str) -> int | None:
        """Return the first value of the query result, or None if it is null or there is no row."""
        result_set = self.connection.createStatement().executeQuery(query)
        try:
            return result_set.getObject(1) if result_set.next() else None
        finally:
            result_set.close()


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database that is reachable from every executor.

    `properties` holds connection properties such as `user` and `password`. `connections` is the
    maximum number of concurrent connections per read or write.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def options(self) -> dict[str, str]:
        """Connection properties plus the driver class, which Spark needs if it loaded the jar."""
        is_postgres = self.url.startswith("jdbc:postgresql:")
        return {
            **({"driver": "org.postgresql.Driver"} if is_postgres else {}),
            **self.properties,
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Session]:
        """Yield a session in a transaction that commits on success and rolls back on failure."""
        if driver_class := self.options.get("driver"):
            getattr(spark._jvm, _JDBC_REGISTRY).register(driver_class)
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        connection = driver_manager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Session(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def has_table(self, spark: SparkSession, table: str) -> bool:
        try:
            with self.transaction(spark) as session:
                session.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def indexed_columns(self, spark: SparkSession, table: str) -> set[str]:
        """Return the columns covered by any index on the table, according to JDBC metadata."""
        schema, _, name = (
            table.upper() if self.is_derby else table.lower()
        ).rpartition(".")
        with self.transaction(spark) as session:
            metadata = session.connection.getMetaData()
            schema = schema or session.connection.getSchema()
            indexes = metadata.getIndexInfo(None, schema, name, False, True)
            return {indexes.getString("COLUMN_NAME") for _ in iter(indexes.next, False)}
