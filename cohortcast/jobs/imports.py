"""Ingest delivered CSV files into typed tables and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from cohortcast import schemas
from cohortcast.frames import union_by_name
from cohortcast.functions.money import total
from cohortcast.jobs.alerts import Run
from cohortcast.operators.joins import join_lookup
from cohortcast.schemas import COUNT, LINES_SCHEMA, TEXT, extend_schema, schema
from cohortcast.sinks.log import AppendLog
from cohortcast.sinks.table import Table
from cohortcast.sources.csv_records import is_accepted, parse_lines
from cohortcast.workspace import checkpoint, frozen

LINE_COUNTS = ("n_lines", "n_skipped", "n_rejected", "n_accepted")
LEDGER = schema(
    file_name=TEXT,
    **dict.fromkeys(LINE_COUNTS, COUNT),
    accepted_usd=schemas.MONEY_TOTAL,
    newest_at=schemas.TIMESTAMP_NTZ,
)
LEDGER_ENTRIES = extend_schema(
    LEDGER, load_no=COUNT, fingerprint=TEXT, is_resend=BooleanType()
)


class ChangedFileError(ValueError):
    """Raised when a loaded file is resent with different content to a non-replaceable feed."""


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Compute a `fingerprint` per `file_name` from line content and order, not absolute line ids."""
    text = F.coalesce("line", F.lit(""))
    line_id = F.col("line_id").cast("decimal(19)")
    line_hash = F.hash(text)
    order_checksum = F.sum(line_hash * line_id) - F.min(line_id) * F.sum(line_hash)
    checksums = (
        F.count("*"),
        F.sum(F.xxhash64(text).cast("decimal(19)")),
        order_checksum,
    )
    return lines.groupBy("file_name").agg(
        F.md5(F.concat_ws(":", *checksums)).alias("fingerprint")
    )


def _aggregate_by_file(entries: DataFrame) -> DataFrame:
    return entries.groupBy("file_name").agg(
        *[F.sum(F.col(name).cast("long")).alias(name) for name in LINE_COUNTS],
        total("accepted_usd").alias("accepted_usd"),
        F.max("newest_at").alias("newest_at"),
    )


class FeedStore:
    """Storage for one feed, made up of the `accepted`, `quarantine` and `ledger` logs.

    Loads are numbered, and the ledger is written last. An interrupted load is therefore
    retried under the same number, which overwrites any partial output.

    Args:
        fields: The record schema, in file column order.
        key: A required field. Records missing it are quarantined.
        replaceable: Whether a file that is resent with different content replaces its earlier
            rows. If not, the whole delivery is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: StructType,
        key: str | None = None,
        replaceable: bool = True,
    ):
        self.folder = str(folder)
        self.fields = fields
        self.key = key
        self.replaceable = replaceable
        accepted_schema = extend_schema(
            fields, load_no=COUNT, file_name=TEXT, line_id=COUNT
        )
        self.accepted = AppendLog(spark, f"{folder}/accepted", accepted_schema)
        quarantine_schema = extend_schema(
            LINES_SCHEMA, reject_reason=TEXT, load_no=COUNT
        )
        self.quarantine = AppendLog(spark, f"{folder}/quarantine", quarantine_schema)
        self.ledger = AppendLog(spark, f"{folder}/ledger", LEDGER_ENTRIES)
        self._note = f"loads_merged_from {self.folder}"

    def n_loads(self) -> int:
        """Return the number of completed loads."""
        return len(self.ledger.labels())

    def load(self, lines: DataFrame) -> "FeedStore":
        """Load the new or changed files in `lines`, detected by name and content fingerprint."""
        latest_fingerprint = F.max_by("fingerprint", "load_no").alias("loaded")
        loaded_files = self.ledger.read().groupBy("file_name").agg(latest_fingerprint)
        files = checkpoint(
            _fingerprints(lines)
            .join(loaded_files, "file_name", "left")
            .where(~F.col("fingerprint").eqNullSafe(F.col("loaded")))
            .select(
                "file_name", "fingerprint", F.isnotnull("loaded").alias("is_resend")
            )
        )
        if not self.replaceable and (changed := files.where("is_resend").first()):
            raise ChangedFileError(
                f"{changed.file_name} has changed; send corrections as a new file"
            )
        if load_no := self.n_loads():
            if files.isEmpty():
                return self
            lines = join_lookup(lines, files, ["file_name"], spread_by="line_id")
        self.record(lines, load_no, files)
        return self

    def record(
        self, lines: DataFrame, load_no: int, files: DataFrame | None = None
    ) -> None:
        """Write `lines` as load `load_no`, replacing its content. Each line is parsed once.

        `files` provides each file's `fingerprint` and `is_resend` flag.
        """
        parsed = parse_lines(lines, self.fields, self.key).withColumn(
            "load_no", F.lit(load_no)
        )
        # Only the quarantine needs the raw text.
        parsed = parsed.withColumn(
            "line", F.when(F.isnotnull("reject_reason"), F.col("line"))
        )
        with Run("csv_import").step("load"), frozen(parsed) as parsed:
            self.accepted.put(parsed.where(is_accepted()), load_no)
            self.quarantine.put(parsed.dropna(subset="reject_reason"), load_no)
            entries = self._ledger_rows(parsed).withColumn("load_no", F.lit(load_no))
            if files is None:
                entries = entries.selectExpr(
                    "*", "NULL AS fingerprint", "false AS is_resend"
                )
            else:
                entries = entries.join(files, "file_name")
            self.ledger.put(entries, load_no)

    def _ledger_rows(self, parsed: DataFrame) -> DataFrame:
        column_by_type = {field.dataType: F.col(field.name) for field in self.fields}
        entries = parsed.select(
            "file_name",
            F.lit(1),
            "skipped",
            F.isnotnull("reject_reason"),
            is_accepted(),
            column_by_type.get(schemas.MONEY, F.lit(0)),
            column_by_type[schemas.TIMESTAMP_NTZ],
        )
        return _aggregate_by_file(entries.toDF(*LEDGER.names))

    def _standing(self, log: AppendLog, first_load: int = 0) -> DataFrame:
        """Read completed loads from `log`, excluding rows superseded by a resent file."""
        rows = log.read(range(first_load, self.n_loads()))
        resends = self.ledger.read().where("is_resend")
        if self.n_loads() < 2 or resends.isEmpty():
            return rows
        latest_resends = resends.groupBy("file_name").agg(
            F.max("load_no").alias("since")
        )
        joined = join_lookup(
            rows, latest_resends, ["file_name"], "left", spread_by=rows.columns[0]
        )
        return joined.where(F.col("load_no") >= F.zeroifnull("since")).select(
            rows.columns
        )

    def accepted_rows(self) -> DataFrame:
        """Return the current accepted rows, with their `load_no`, `file_name` and `line_id`."""
        return self._standing(self.accepted)

    def records(self) -> DataFrame:
        """Return the current accepted rows with only the feed's columns."""
        return self.accepted_rows().select(self.fields.names)

    def rejected(self) -> DataFrame:
        """Return the quarantined lines of each file's latest version, with `reject_reason`."""
        return self._standing(self.quarantine).drop("load_no")

    def files(self) -> DataFrame:
        """Return each file's line counts, accepted amount and latest accepted timestamp."""
        return _aggregate_by_file(self._standing(self.ledger))

    def line_report(self) -> DataFrame:
        """Return each non-skipped line's `line_id` with its parsed fields or `reject_reason`."""
        lines = union_by_name([self.accepted_rows(), self.rejected()])
        return lines.select("line_id", *self.fields.names, "reject_reason")

    def unmerged(self, target: Table) -> tuple[DataFrame, dict]:
        """Return accepted rows not yet merged into `target`, and the progress to save afterward."""
        n_merged = target.notes().get(self._note, 0)
        return self._standing(self.accepted, n_merged), {self._note: self.n_loads()}

    def withdrawn(self, target: Table) -> DataFrame:
        """Return rows from loads already merged into `target` whose files were later resent."""
        n_merged = target.notes().get(self._note, 0)
        resends = self.ledger.read(range(n_merged, self.n_loads())).where("is_resend")
        rows = self.accepted.read(range(n_merged))
        files = resends.select("file_name").distinct()
        return join_lookup(rows, files, ["file_name"], spread_by=rows.columns[0])
