"""Shared Spark helpers for the corpus operators: row keys, intermediate tables and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.session import session_defaults
from hostpulse.storage import make_scratch_folder

# Composite key over id and text, so that different documents with null or duplicate ids do not collide.
ROW_KEY = ["id_hash", "text_hash"]

MAX_HOT_KEYS = 65_536
MIN_ROWS_PER_SALT_BUCKET = 256

_MATERIALIZE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches would only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, for operators that decode characters."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key() -> list[Column]:
    """Return the column expressions that compute a document's ``ROW_KEY``."""
    return [
        F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The table survives executor loss, allows column pruning in later passes, and gives Spark an accurate size for
    broadcast join decisions. It is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{make_scratch_folder(spark)}/table"
    with session_defaults(spark, _MATERIALIZE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    salt: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, salting hot keys to mitigate skew.

    ``groups`` must be a materialized table with one row per join key and that key's row count in ``count_col``.

    Rows with a hot key are spread across salt buckets, and the matching ``groups`` row is replicated to each bucket.
    Buckets are assigned by hashing the ``salt`` columns and the partition id, which also spreads identical rows and is
    stable across task retries. A key is hot if it has more than ``1 / MAX_HOT_KEYS`` of all rows, so fewer than
    ``MAX_HOT_KEYS`` entries are broadcast.
    """
    total_rows, max_rows = (
        count or 0 for count in groups.agg(F.sum(count_col), F.max(count_col)).first()
    )
    limit = max(total_rows // MAX_HOT_KEYS + 1, MIN_ROWS_PER_SALT_BUCKET)
    if max_rows <= limit:
        return df.join(groups, list(join_keys), how)
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    hot = (
        groups.filter(F.col(count_col) > limit)
        .groupBy(key_hash)
        .agg(F.ceil(F.max(count_col) / limit).alias("_lanes"))
    )

    def with_salt_bucket(table: DataFrame, bucket_expr: Column) -> DataFrame:
        joined = table.select("*", key_hash).join(F.broadcast(hot), "_key_hash", "left")
        return joined.withColumn("_lane", bucket_expr).drop("_key_hash", "_lanes")

    num_buckets = F.coalesce("_lanes", F.lit(1))
    salted_df = with_salt_bucket(
        df, F.pmod(F.xxhash64(*salt, F.spark_partition_id()), num_buckets)
    )
    replicated_groups = with_salt_bucket(
        groups, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_groups, [*join_keys, "_lane"], how).drop("_lane")


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row per ``ROW_KEY`` flagged by ``leads`` in ``members``, plus all rows not listed in ``members``.

    ``dropDuplicates`` runs only if there are exact duplicate rows, and then also deduplicates before the shuffle.
    """
    duplicate_keys = materialize(
        members.groupBy(*ROW_KEY, "leads").count().filter("NOT leads OR count > 1")
    )
    keyed = wrap_with_row_key(docs)
    if not duplicate_keys.filter("count > 1").isEmpty():
        keyed = keyed.dropDuplicates(ROW_KEY)
    return keyed.join(duplicate_keys.filter("NOT leads"), ROW_KEY, "anti").select(
        "row.*"
    )
