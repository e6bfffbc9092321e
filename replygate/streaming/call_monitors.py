"""Streaming monitors over the call log. Calls are deduplicated, and late-arriving rows are included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    sequence,
    window,
)

from replygate.functions.times import MINUTE, epoch_micros, from_epoch_micros
from replygate.operators.calls import is_quota_error, is_successful
from replygate.operators.skew import lookup_join
from replygate.sources.files import Location
from replygate.sources.sizing import reusable
from replygate.sources.tables import StateTable, KeyedTable
from replygate.streaming.job import BatchWriter, StatefulWriter
from replygate.streaming.sightings import get_first_occurrences, with_running_counts


class ErrorRateMonitor(StatefulWriter):
    """Tracks errors per model over sliding windows and alerts when most calls in a window fail."""

    name = "error-rates"

    def __init__(
        self,
        calls: DataFrame,
        folder: Location,
        length: str = "1 hour",
        slide: str = "15 minutes",
        min_errors: int = 3,
    ):
        super().__init__(folder)
        self.calls = calls
        self.length = length
        self.slide = slide
        self.min_errors = min_errors
        self.target = KeyedTable(
            folder / "windows",
            "model_name string, window_start timestamp_ntz, calls bigint, errors bigint, quota_errors bigint",
            ["model_name", "window_start"],
            {"calls": F.sum, "errors": F.sum, "quota_errors": F.sum},
        )

    def rows(self) -> DataFrame:
        flags = [
            (~is_successful()).alias("failed"),
            is_quota_error().alias("out_of_quota"),
        ]
        return with_running_counts(
            self.calls.select("call_id", "model_name", "started_at", *flags),
            ["call_id"],
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        increments_df = (
            get_first_occurrences(batch_df, ["call_id"], "call_id")
            .groupBy("model_name", window("started_at", self.length, self.slide))
            .agg(
                count("*").alias("calls"),
                count_if("failed").alias("errors"),
                count_if("out_of_quota").alias("quota_errors"),
            )
        )
        self.target.upsert(
            increments_df.withColumn("window_start", col("window.start")), label
        )

    def read(self) -> DataFrame:
        errors, calls = col("errors"), col("calls")
        should_alert = (errors >= self.min_errors) & (2 * errors > calls)
        return self.target.read().withColumns(
            {"error_rate": errors / calls, "alert": should_alert}
        )


class QuotaOutageMonitor(BatchWriter):
    """Sessionizes each model's quota errors into outages, where consecutive errors are at most ``gap_micros`` apart.

    Spark's session windows would store all of an outage's questions in one state row and cannot reopen a closed
    session. Instead, time is bucketed into slots the size of the gap. Errors in a slot always belong to the same
    outage, so outages are derived from one row per slot, and only those a batch extends or merges are recounted.
    """

    name = "quota-outages"

    def __init__(
        self, calls: DataFrame, folder: Location, gap_micros: int = 30 * MINUTE
    ):
        super().__init__(folder)
        self.calls = calls
        self.gap = gap_micros
        self.errors = StateTable(
            folder / "errors",
            "model_name string, at bigint, call_id bigint, question_id string",
            "at",
        )
        self.table = KeyedTable(
            folder / "outages",
            "model_name string, first_error_at timestamp_ntz, last_error_at timestamp_ntz, errors bigint, "
            "questions bigint",
            ["model_name", "first_error_at"],
        )

    def rows(self) -> DataFrame:
        return self.calls.filter(is_quota_error()).select(
            "model_name",
            epoch_micros("started_at").alias("at"),
            "call_id",
            "question_id",
        )

    def _slot(self, micros_col: str) -> Column:
        return expr(f"({micros_col} - pmod({micros_col}, {self.gap})) DIV {self.gap}")

    def _spans(self, outages_df: DataFrame, new_errors_df: DataFrame) -> DataFrame:
        """Return the start and end time of every outage, with a ``changed`` flag.

        The window has at most two rows per slot, so its size scales with the time range rather than the call volume.
        """
        existing_spans_df = outages_df.select(
            "model_name",
            epoch_micros("first_error_at").alias("first"),
            epoch_micros("last_error_at").alias("last"),
            "errors",
            "questions",
        )
        new_spans_df = new_errors_df.groupBy(
            "model_name", self._slot("at").alias("slot")
        ).agg(F.min("at").alias("first"), F.max("at").alias("last"))
        model_window = Window.partitionBy("model_name").orderBy("first", "slot")
        max_previous_end = F.max("last").over(
            model_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            existing_spans_df.unionByName(new_spans_df, allowMissingColumns=True)
            .withColumn("opens", col("first") - max_previous_end > self.gap)
            .withColumn("outage", count_if("opens").over(model_window))
            .groupBy("model_name", "outage")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                (count("slot") > 0).alias("changed"),
                F.max("errors").alias("errors"),
                F.max("questions").alias("questions"),
            )
        )

    def _counted(self, outages_df: DataFrame, since: int) -> DataFrame:
        key_cols = ["model_name", "first", "last"]
        slots_df = outages_df.select(
            *key_cols,
            explode(sequence(self._slot("first"), self._slot("last"))).alias("slot"),
        )
        errors_df = (
            self.errors.read()
            .filter(col("at") >= since)
            .distinct()
            .withColumn("slot", self._slot("at"))
        )
        return (
            lookup_join(errors_df, slots_df, ["model_name", "slot"], "inner", "call_id")
            .groupBy(key_cols)
            .agg(
                count("*").alias("errors"),
                count_distinct("question_id").alias("questions"),
            )
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.errors.tidy()
        with reusable(
            self._spans(self.table.read(), self.errors.save(batch_df, label))
        ) as spans_df:
            changed_df = spans_df.filter("changed")
            since = changed_df.agg(F.min("first")).first()[0]
            if since is None:
                return
            recounted_df = self._counted(changed_df, since)
            outages_df = recounted_df.unionByName(
                spans_df.filter(~col("changed")).select(recounted_df.columns)
            )
            timestamp_cols = {
                f"{bound}_error_at": from_epoch_micros(col(bound))
                for bound in ("first", "last")
            }
            self.table.replace(outages_df.withColumns(timestamp_cols), label)

    def read(self) -> DataFrame:
        return self.table.read()
