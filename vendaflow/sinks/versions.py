"""Lines, verdicts and rejected lines of upload files that change after they arrive.

Every write adds rows under the version (``seq``) of the file they belong to
and never touches earlier ones.  Reading takes the newest version of each file
only, so a correction takes back all lines of the version before it, and a
withdrawn file has none.  Each table is partitioned by writer and run; a run
that is repeated replaces what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.schemas import SALES_COLUMNS, SALES_DDL, TENANT
from vendaflow.sinks.store import QUARANTINE_DDL, Store, write_partitions

RUN_DDL = ", seq BIGINT, source STRING, run_id BIGINT"
VERSIONS_DDL = "file_id BIGINT, ExCompanyId INT, state INT, message STRING" + RUN_DDL
LINES_DDL = "file_id BIGINT, line_no INT, " + SALES_DDL + RUN_DDL


class VersionStore(Store):
    """The tables ``versions``, ``version_lines`` and ``version_quarantine``."""

    def write_run(self, name: str, rows: DataFrame, run_id: int, source: str) -> None:
        rows = rows.withColumns({"source": F.lit(source), "run_id": F.lit(run_id).cast("bigint")})
        write_partitions(rows, self.path(name), ["source", "run_id"], [])

    def newest_versions(self, run_id: int | None = None, source: str | None = None) -> DataFrame:
        """The newest version of every file, without those that the given run wrote."""
        rows = self.read("versions", VERSIONS_DDL)
        if run_id is not None:
            rows = rows.where(~((F.col("source") == source) & (F.col("run_id") == run_id)))
        return (rows.groupBy("file_id").agg(F.max(F.struct("seq", TENANT, "state", "message")).alias("_v"))
                .select("file_id", "_v.*"))

    def _current(self, name: str, ddl: str) -> DataFrame:
        return self.read(name, ddl).join(self.newest_versions().select("file_id", "seq"), ["file_id", "seq"])

    def current_lines(self) -> DataFrame:
        """Loaded lines of the newest version of every file."""
        return self._current("version_lines", LINES_DDL).select("file_id", "seq", "line_no", *SALES_COLUMNS)

    def current_quarantine(self) -> DataFrame:
        """Rejected lines of the newest version of every file."""
        return self._current("version_quarantine", QUARANTINE_DDL + RUN_DDL).select(
            "file_id", "seq", "line_no", "reason", "raw_line")

    def current_verdicts(self) -> DataFrame:
        """One verdict for every file that is waiting in the queue."""
        return self.newest_versions().where(F.col("state").isNotNull()).select(
            "file_id", "seq", TENANT, "state", "message")
