"""Alerts for repeatedly rejected questions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, row_number, struct, when

from replygate.operators import messages
from replygate.operators.skew import prefilter_by_keys
from replygate.sources.files import Location
from replygate.sources.sizing import has_split_per_core, reusable, repartition_by_size
from replygate.sources.tables import StateTable, LogTable
from replygate.sources.topics import MessageSource
from replygate.streaming.job import ChunkedWriter

# Each counted rejection has its rank within the question (``place``) and the running minimum offset and maximum score.
COUNTED_REJECTIONS_SCHEMA = (
    "question_id string, trace_id string, msg_offset bigint, sent_at timestamp_ntz, score double, "
    "place int, first_offset bigint, best_score double"
)
ALERTS_SCHEMA = "question_id string, first_offset bigint, alert_offset bigint, alert_at timestamp_ntz, best_score double"

_REJECTION_COLUMNS = ("question_id", "trace_id", "msg_offset", "sent_at", "score")


def get_first_rejections(rejections_df: DataFrame, limit: int) -> DataFrame:
    """Return each question's rejections from its first ``limit`` distinct draws, with rank and running aggregates.

    Each draw is deduplicated to its first message. A message without a trace_id is treated as a separate draw.
    """
    untraced_offset = when(col("trace_id").isNull(), col("msg_offset"))
    first_message = min_by(struct(*rejections_df.columns), "msg_offset").alias("first")
    draws_df = (
        rejections_df.groupBy("question_id", "trace_id", untraced_offset)
        .agg(first_message)
        .select("first.*")
    )

    # Spark also applies the rank limit before the shuffle, so a question that is always rejected causes no skew.
    question_window = Window.partitionBy("question_id").orderBy("msg_offset")
    earliest_df = draws_df.withColumn(
        "place", row_number().over(question_window)
    ).filter(col("place") <= limit)
    running_aggs = {
        "first_offset": F.min("msg_offset").over(question_window),
        "best_score": F.max("score").over(question_window),
    }
    return earliest_df.withColumns(running_aggs)


class RepeatRejectionMonitor(ChunkedWriter):
    """Emits exactly one alert for each question that has been rejected in ``limit`` distinct draws.

    State is a table with at most ``limit`` rows per question, which each batch joins and appends to. Most questions
    are rejected once, so a Python state function per question would cost far more than that join.
    """

    name = "repeat-rejections"

    def __init__(self, source: MessageSource, folder: Location, limit: int = 3):
        super().__init__(folder)
        self.source = source
        self.limit = limit
        self.counted = StateTable(
            folder / "counted", COUNTED_REJECTIONS_SCHEMA, "question_id"
        )
        self.alerts = LogTable(folder / "alerts", ALERTS_SCHEMA)

    def rows(self) -> DataFrame:
        return self.source.stream()

    def _newly_counted(self, new_df: DataFrame) -> DataFrame:
        candidates_df = prefilter_by_keys(self.counted.read(), new_df, "question_id")
        existing_df = candidates_df.join(
            new_df.select("question_id").distinct(), "question_id", "left_semi"
        )
        combined_df = existing_df.select(
            *_REJECTION_COLUMNS, lit(False).alias("is_new")
        ).union(new_df.withColumn("is_new", lit(True)))
        return get_first_rejections(combined_df, self.limit).filter("is_new")

    def write_part(self, chunk_df: DataFrame, label: str) -> None:
        rejections_df = (
            messages.decode(repartition_by_size(chunk_df))
            .dropna(subset=["question_id"])
            .select(*_REJECTION_COLUMNS)
        )
        with reusable(rejections_df, has_split_per_core(chunk_df)) as new_df:
            counted_df = self.counted.save(self._newly_counted(new_df), label)
        at_limit_df = counted_df.filter(col("place") == self.limit)
        self.alerts.append(
            at_limit_df.withColumnsRenamed(
                {"msg_offset": "alert_offset", "sent_at": "alert_at"}
            ),
            label,
        )
        self.counted.tidy()

    def read(self) -> DataFrame:
        return self.alerts.read()
