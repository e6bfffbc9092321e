"""Registry of monitors by name, and a factory that configures them for a deployment."""

from replygate import schemas
from replygate.operators.gate import GateRules
from replygate.sources.deployment import Deployment
from replygate.sources.files import Location
from replygate.sources.topics import stream_parquet
from replygate.streaming.archive import TopicArchiver
from replygate.streaming.call_monitors import ErrorRateMonitor, QuotaOutageMonitor
from replygate.streaming.job import StreamJob
from replygate.streaming.rejections import RepeatRejectionMonitor
from replygate.streaming.reply_monitors import AcceptanceRateMonitor, DrawTracker
from replygate.streaming.turnaround import TurnaroundMonitor

MONITORS = {
    monitor_cls.name: monitor_cls
    for monitor_cls in (
        TopicArchiver,
        RepeatRejectionMonitor,
        TurnaroundMonitor,
        AcceptanceRateMonitor,
        DrawTracker,
        ErrorRateMonitor,
        QuotaOutageMonitor,
    )
}


def build_monitor(
    name: str,
    deployment: Deployment,
    feed_dir: Location | None,
    rules: GateRules = GateRules(),
) -> StreamJob:
    """Build a monitor that reads the deployment's topics, or Parquet files of replies or calls from ``feed_dir``.

    The monitor's ``read`` method returns its current output table.
    """
    monitor_cls = MONITORS[name]
    folder = deployment.job_folder(name)
    if monitor_cls is TopicArchiver:
        return TopicArchiver(
            [deployment.topic(topic) for topic in schemas.TOPICS], folder
        )
    if monitor_cls is RepeatRejectionMonitor:
        return RepeatRejectionMonitor(deployment.topic(schemas.REJECTED_TOPIC), folder)
    if monitor_cls is TurnaroundMonitor:
        return TurnaroundMonitor(
            deployment.topic(schemas.PENDING_TOPIC),
            deployment.topic(schemas.GENERATED_TOPIC),
            folder,
        )
    if feed_dir is None:
        raise ValueError(f"The {name} monitor needs a feed folder.")
    if monitor_cls in (AcceptanceRateMonitor, DrawTracker):
        return monitor_cls(
            stream_parquet(feed_dir, schemas.GENERATIONS, in_order=False), folder, rules
        )
    return monitor_cls(
        stream_parquet(feed_dir, schemas.MODEL_CALLS, in_order=False), folder
    )
