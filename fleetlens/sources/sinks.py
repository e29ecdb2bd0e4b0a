"""Writers. Every job output is replaced as a whole (overwrite) or appended by key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Full microsecond precision: the CSV default keeps only milliseconds.
        writer = (
            writer.option("header", "true")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_results(df: DataFrame, path: str) -> None:
    """Nested records as JSON Lines, null fields kept, UTF-8 text unescaped."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_all(writes) -> None:
    """Run independent writes (zero-argument callables) as concurrent Spark jobs; re-raise the
    first failure once all have finished."""
    from concurrent.futures import ThreadPoolExecutor

    writes = list(writes)
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()
