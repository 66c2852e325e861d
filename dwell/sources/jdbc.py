"""Idempotent load of event rows into a relational table.

Rows are written in parallel to a staging table (``numPartitions`` caps the
concurrent connections), then one ``MERGE`` run inside the database inserts
the identities the target lacks.  Re-running with the same rows inserts
nothing.  The statement runs in the database; no rows pass through the
Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dwell.schemas import RAW_COLUMNS

MERGE_SQL = """MERGE INTO {target} t
USING {staging} s
ON t.event_id = s.event_id AND t.occurred_at = s.occurred_at
WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"""


def write_raw_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                   connections: int = 4, batch_size: int = 10_000) -> None:
    """Insert-if-absent of ``rows`` (the raw-table columns) into ``table`` at ``url``."""
    props = dict(properties or {})
    staging = f"{table}_staging"
    (rows.select(*RAW_COLUMNS).write.mode("overwrite")
         .option("numPartitions", str(connections)).option("batchsize", str(batch_size))
         .option("truncate", "true")
         .jdbc(url, staging, properties=props))
    statement = MERGE_SQL.format(target=table, staging=staging, cols=", ".join(RAW_COLUMNS),
                                 values=", ".join(f"s.{c}" for c in RAW_COLUMNS))
    jvm = rows.sparkSession._jvm
    info = jvm.java.util.Properties()
    for key, value in props.items():
        info.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        conn.commit()
        stmt.close()
    finally:
        conn.close()
