"""Structured Streaming jobs that incrementally update stored tables as releases and returns arrive.

Each job builder returns a stream writer that checkpoints to the warehouse. The caller sets the trigger and starts
it; `catch_up` runs one until all available data is processed. No job uses a watermark, because an amended return
must be applied no matter how late it arrives.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a reader for files of any age. By default, Spark skips files over a week older than the newest seen."""
    return spark.readStream.option("maxFileAge", "36500d")


def catch_up(job: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    job.trigger(availableNow=True).start().awaitTermination()
