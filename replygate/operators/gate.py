"""The quality gate: accept, retry or reject a scored reply."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from replygate import schemas

# Reason code for rejected replies.
LOW_QUALITY = "low_quality"

ROUTE_TOPICS = {
    "scored": schemas.ACCEPTED_TOPIC,
    "pending": schemas.PENDING_TOPIC,
    "retry": schemas.RETRY_TOPIC,
    "rejected": schemas.REJECTED_TOPIC,
}


def retry_count() -> Column:
    """Return the number of times the request has been retried, treating null as 0."""
    return coalesce("retry_count", lit(0))


@dataclass(frozen=True)
class GateRules:
    """A reply passes if it scores at least ``threshold``. Otherwise it is retried up to ``retry_limit`` times."""

    threshold: float = 0.5
    retry_limit: int = 3

    def __post_init__(self):
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"The threshold is a score between 0 and 1, not {self.threshold}."
            )
        if self.retry_limit < 0:
            raise ValueError(
                f"The retry limit must be 0 or more, not {self.retry_limit}."
            )

    def passes(self, score: Column | str = "score") -> Column:
        """Return whether the unrounded score meets the threshold. A null score fails."""
        score = col(score) if isinstance(score, str) else score
        return coalesce(score >= self.threshold, lit(False))

    def verdict(self) -> Column:
        """Return 'accepted', 'retried' or 'rejected'. A passing score is accepted regardless of the retry count."""
        return (
            when(self.passes(), "accepted")
            .when(retry_count() < self.retry_limit, "retried")
            .otherwise("rejected")
        )


def route_replies(scored: DataFrame, rules: GateRules = GateRules()) -> DataFrame:
    """Return one record per scored reply and destination, with ``route`` and ``reason`` added.

    Accepted replies go to 'scored' and rejected ones to 'rejected'. A retried reply produces two records with the
    retry count incremented: the new request on 'pending' and an audit event on 'retry'. Only accepted records keep the
    reply text, and rejected records keep no text at all.
    """
    verdict = col("_verdict")
    routes = (
        when(verdict == "accepted", lit(["scored"]))
        .when(verdict == "retried", lit(["pending", "retry"]))
        .otherwise(lit(["rejected"]))
    )
    fields = {
        "retry_count": retry_count() + (verdict == "retried").cast("int"),
        "reason": when(verdict == "rejected", LOW_QUALITY),
        "question_text": when(verdict != "rejected", col("question_text")),
        "answer_ref": when(verdict != "rejected", col("answer_ref")),
        "answer_llm": when(verdict == "accepted", col("answer_llm")),
    }
    evaluated = scored.withColumn("_verdict", rules.verdict())
    return (
        evaluated.withColumns(fields)
        .withColumn("route", explode(routes))
        .drop("_verdict")
    )
