"""Tables that the corpus jobs read, and intermediate tables that they write.

Intermediate tables go to the session's shared folder, so they survive the loss of an executor and
cut the lineage of what follows. Every table gets a new folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.partitioning import spread
from fleetmeter.session import output_root


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` under folder `root`; a table in fewer parts than there are cores is spread."""
    return spread(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of the session's shared storage that no other run uses."""
    return f"{output_root(spark)}/fleetmeter/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` as Parquet to shared storage and returns the table read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that Python copies of long texts stay few."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_representative(df: DataFrame, id_col: str, content: Sequence[str]) -> DataFrame:
    """Adds `rep`, the smallest id among the rows with the same `content`, and `copies`, their number.

    Only contents that occur more than once are joined back, from a stored table, so one content
    that fills a third of the rows is counted before the shuffle and its join can be split. A row
    with a null in `content` stands for itself."""
    repeated = stored(
        df.groupBy(*content).agg(F.min(id_col).alias("rep"), F.count(F.lit(1)).alias("copies")).where("copies > 1"),
        "repeated")
    return (df.join(repeated, list(content), "left")
            .withColumn("rep", F.coalesce("rep", id_col))
            .withColumn("copies", F.coalesce("copies", F.lit(1).cast("long"))))
