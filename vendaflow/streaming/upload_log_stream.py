"""Sales lines kept in step with an upload queue that changes.

The source is a stream of changes: a file arrives, is corrected under the same
id, is judged elsewhere or is withdrawn.  ``seq`` orders the changes; they may
arrive in any order and repeatedly.  Of each micro-batch only the newest change
of a file counts, and only if no newer one was seen before.  If it leaves the
file pending, the file is loaded like any other upload.  The version is recorded
last, which makes its lines visible and hides those of earlier versions, so a
run that stops half-way changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendaflow.plans.ingest import judge
from vendaflow.schemas import STATE_PENDING, UPLOAD_LOG_DDL
from vendaflow.session import materialize
from vendaflow.sinks.versions import VersionStore
from vendaflow.sources.uploads import pending_uploads
from vendaflow.streaming.uploads_stream import DEFAULT_TRIGGER, stream_source, upload_stream


def apply_changes(changes: DataFrame, store: VersionStore, run_id: int, source: str = "batch") -> None:
    """Bring the store up to date with ``changes``; a repeated run gives the same tables."""
    known = store.newest_versions(run_id, source).select("file_id", F.col("seq").alias("_known"))
    newest = materialize(changes.groupBy("file_id").agg(F.max("seq").alias("seq"))
                         .join(known, "file_id", "left").where("_known is null or seq > _known")
                         .select("file_id", "seq"))
    waiting = changes.where((F.col("state") == STATE_PENDING) & ~F.col("deleted"))
    result = judge(pending_uploads(waiting.join(newest, ["file_id", "seq"], "left_semi")
                                   .withColumnRenamed("changed_at", "uploaded_at")))
    store.write_run("version_lines", result.loaded.join(newest, "file_id"), run_id, source)
    store.write_run("version_quarantine", result.rejected.join(newest, "file_id"), run_id, source)
    store.write_run("versions", newest.join(result.verdicts, "file_id", "left"), run_id, source)


def start_upload_log_stream(spark: SparkSession, landing_dir: str, store: VersionStore, checkpoint_location: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the changes that land in a folder, by default every 10 seconds."""
    source = stream_source(checkpoint_location)
    return (upload_stream(spark, landing_dir, max_files_per_trigger, UPLOAD_LOG_DDL).writeStream
            .foreachBatch(lambda batch, batch_id: apply_changes(batch, store, batch_id, source))
            .option("checkpointLocation", checkpoint_location)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())
