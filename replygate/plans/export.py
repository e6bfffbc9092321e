"""Export a deployment's data to Parquet for reporting, or to a relational database."""

from functools import partial

from replygate.session import run_concurrently
from replygate.sources.dataset import MESSAGE_TABLES
from replygate.sources.deployment import TABLE_NAMES, Deployment
from replygate.sources.files import Location
from replygate.sources.jdbc import Database
from replygate.sources.tables import KeyedTable, oldest
from replygate.streaming.worker import reply_archive


def export_to_dataset(deployment: Deployment, folder: Location) -> None:
    """Write the tables, topics and worker replies to a new folder, in the layout the named queries expect."""
    tables = {name: deployment.table(name).read() for name in TABLE_NAMES}
    tables |= {
        name: deployment.topic(topic).read().drop("topic")
        for topic, name in MESSAGE_TABLES.items()
    }
    tables["generations"] = reply_archive(deployment)
    writes = [
        partial(df.write.parquet, (folder / f"{name}.parquet").path)
        for name, df in tables.items()
    ]
    run_concurrently(deployment.spark, *writes)


def export_to_database(
    deployment: Deployment,
    table_name: str,
    database: Database,
    target_table: str,
    condition: str = "true",
) -> None:
    """Write the rows of a table that match the condition to a database table.

    Answers and call metrics are upserted with the same merge rules as in the deployment, so this can run on a
    schedule. The corpus and the score log are appended; use the condition to select only new rows.
    """
    table = deployment.table(table_name)
    df = table.read().filter(condition)
    if isinstance(table, KeyedTable):
        insert_only_columns = [
            column for column, rule in table.merge.items() if rule is oldest
        ]
        database.upsert(df, target_table, table.key, insert_only_columns)
    else:
        database.append(df, target_table)
