"""Streaming quality gate. It is stateless because each message includes its retry count."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from replygate import schemas
from replygate.operators import messages
from replygate.operators.gate import ROUTE_TOPICS, GateRules, route_replies
from replygate.operators.scoring import with_score
from replygate.session import run_concurrently
from replygate.sources.deployment import Deployment
from replygate.sources.topics import OffsetRange, MessageSource
from replygate.streaming.consumer import Consumer


def publish_routes(
    routed_df: DataFrame, deployment: Deployment, order_col: str, label: str
) -> None:
    """Publish each record to its route's topic. The input is read once per topic, so materialize the scores first."""

    def publish_route(route_name: str, lower_bound: int, upper_bound: int) -> None:
        topic = ROUTE_TOPICS[route_name]
        encoded_df = messages.encode(
            routed_df.filter(col("route") == route_name), topic, order_col
        )
        deployment.topic(topic).publish(encoded_df, label, (lower_bound, upper_bound))

    route_ranges = (
        routed_df.groupBy("route").agg(F.min(order_col), F.max(order_col)).collect()
    )
    run_concurrently(
        deployment.spark,
        *[partial(publish_route, *route_range) for route_range in route_ranges]
    )


class QualityGate(Consumer):
    """Scores each reply as it arrives and publishes it as accepted, requeued with a retry event, or rejected."""

    name = "quality-gate"
    guard = staticmethod(messages.reply_guard)
    columns = (
        "msg_offset",
        "origin_offset",
        *messages.MESSAGE_KEYS[schemas.PENDING_TOPIC],
        "answer_llm",
        "score",
    )

    def __init__(
        self,
        deployment: Deployment,
        rules: GateRules = GateRules(),
        source: MessageSource | None = None,
    ):
        super().__init__(
            source or deployment.topic(schemas.GENERATED_TOPIC),
            deployment.job_folder(self.name),
        )
        self.site = deployment
        self.rules = rules

    def enrich(self, checked_df: DataFrame) -> DataFrame:
        # Leave a missing human answer null so that it can be distinguished from an empty one and repaired.
        return with_score(checked_df.fillna("", ["question_text", "answer_llm"]))

    def handle(
        self, valid_df: DataFrame, label: str, offset_range: OffsetRange
    ) -> None:
        publish_routes(
            route_replies(valid_df, self.rules), self.site, "msg_offset", label
        )
