"""Single-pass jobs that route archived replies and messages into partitioned output folders.

Each output folder holds one run: rerunning a job on the same folder returns the original output.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from replygate import schemas
from replygate.operators import messages
from replygate.operators.gate import GateRules, route_replies
from replygate.operators.scoring import with_score
from replygate.sources.files import Location
from replygate.sources.tables import LogTable
from replygate.sources.topics import MessageSource

ROUTED_SCHEMA = (
    "gen_id bigint, route string, question_id string, trace_id string, retry_count int, score double, reason string, "
    "question_text string, answer_ref string, answer_llm string"
)

TOPIC_VALIDATORS = {
    schemas.PENDING_TOPIC: messages.request_guard,
    schemas.GENERATED_TOPIC: messages.reply_guard,
    schemas.ACCEPTED_TOPIC: messages.accepted_guard,
    schemas.RETRY_TOPIC: messages.retry_event_guard,
}


def route_archived_replies(
    generations: DataFrame, folder: Location, rules: GateRules = GateRules()
) -> DataFrame:
    """Score and route each archived reply independently, and write the records partitioned by route."""
    return LogTable(folder, ROUTED_SCHEMA, partition_by=["route"]).save(
        route_replies(with_score(generations), rules), "routing"
    )


def validate_topics(sources: list[MessageSource], folder: Location) -> DataFrame:
    """Validate each topic's messages, write them partitioned by validity and topic, and return the invalid ones."""
    topic_dfs = [
        messages.validate_messages(source.read(), TOPIC_VALIDATORS[source.name])
        for source in sources
    ]
    validated = reduce(DataFrame.unionByName, topic_dfs)
    table = LogTable(
        folder,
        f"{schemas.QUARANTINE}, refused boolean",
        partition_by=["refused", "topic"],
    )
    return table.save(
        validated.withColumn("refused", col("reason").isNotNull()), "screening"
    ).filter("refused")
