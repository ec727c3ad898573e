"""Batch size for whole texts on their way to Python workers."""

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows of a batch; Spark's default suits rows of numbers, not documents.
TEXTS = 256


def send_texts_in_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to :data:`TEXTS` rows, unless they were set already."""
    if spark.conf.get(SETTING) == "10000":
        spark.conf.set(SETTING, str(TEXTS))
