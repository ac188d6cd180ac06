"""JDBC reads and writes against the relational serving database.

Credentials are always parameters. They are passed to Spark's JDBC source as
connection properties and are never logged or placed in a URL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Connection to the serving database."""
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    extra: dict = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = {k: str(v) for k, v in self.extra.items()}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props


def read_jdbc_series(spark: SparkSession, db: JdbcTarget, table: str, time_col: str,
                     metric: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """A period column and one metric of a serving table; the projection is
    pushed into the database query."""
    df = spark.read.jdbc(db.url, table, properties=db.properties())
    return df.select(*keys, time_col, metric)


def append_jdbc(df: DataFrame, db: JdbcTarget, table: str, batch_size: int = 1000) -> None:
    """Append rows to a serving table, written in parallel by every partition."""
    (df.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(db.url, table, properties=db.properties()))


def execute_statements(spark: SparkSession, db: JdbcTarget, statements: list[str]) -> None:
    """Run statements in one database transaction from the Spark driver.

    Used only for the small merge/ledger statements that must commit together;
    row data always moves through ``append_jdbc``.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in db.properties().items():
        if k != "driver":
            props.setProperty(k, v)
    if db.driver:
        jvm.java.lang.Class.forName(db.driver)
    conn = jvm.java.sql.DriverManager.getConnection(db.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
