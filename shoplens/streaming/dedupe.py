"""Pass landed records on while dropping records already seen under the same
file name and position."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.sources import stream_record_spool


KEYS = ["spool_file", "line_no"]


def pass_new_records(batch: DataFrame, clean_dir: str) -> None:
    """Append the batch's records that the clean data set doesn't hold yet.

    Records are looked up by file name and position however long ago they
    landed, so none is lost to a time limit, and a batch that runs again
    after a restart adds nothing twice.
    """
    new = batch.dropDuplicates(KEYS).select("spool_file", "line_no", "arrived_at", "value")
    try:
        seen = batch.sparkSession.read.schema(new.schema).parquet(clean_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        new = new.join(seen.select(*KEYS), KEYS, "left_anti").select(*new.columns)
    new.write.mode("append").parquet(clean_dir)


def run_dedupe(spark: SparkSession, spool_dir: str, clean_dir: str, checkpoint_dir: str,
               available_now: bool = True) -> StreamingQuery:
    """Append records to the clean landed data set, each once."""
    w = (stream_record_spool(spark, spool_dir).writeStream
         .foreachBatch(lambda batch, _: pass_new_records(batch, clean_dir))
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
