"""Samples of distinct texts, drawn without sorting the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_texts(docs: DataFrame, most: int) -> DataFrame:
    """The ``most`` distinct texts with the smallest hashes, in a column ``text``; null is left out.

    Hashes spread evenly, so a limit on the hash leaves about three times the texts needed,
    whatever the size of the table, and only these move between tasks.
    """
    rows = docs.where("text is not null").select("text", F.xxhash64("text").alias("h"))
    size = rows.agg(F.approx_count_distinct("h")).first()[0]
    near = rows.where(F.col("h") / 2.0**64 + 0.5 <= 3.0 * most / max(size, 1))
    return near.dropDuplicates(["h"]).orderBy("h").limit(most).select("text")
