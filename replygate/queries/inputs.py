"""Input helpers shared across queries."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from replygate.operators.scoring import with_score
from replygate.session import run_concurrently
from replygate.sources import csv_files
from replygate.sources.dataset import Dataset
from replygate.sources.deployment import Deployment
from replygate.sources.files import Location
from replygate.sources.jdbc import Database
from replygate.sources.sizing import repartition_if_small
from replygate.sources.workspace import new_scratch_location

SEED = 42


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).read(name)


def read_recorded_messages(
    spark: SparkSession, data_dir: str, *topics: str
) -> DataFrame:
    """Read raw messages, repartitioning small inputs so they are parsed in parallel."""
    return repartition_if_small(Dataset(spark, data_dir).messages(*topics))


def read_scored_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_score(repartition_if_small(table(spark, data_dir, "generations")))


def create_deployment(
    spark: SparkSession, data_dir: str, *tables: str, database: Database | None = None
) -> Deployment:
    """Create a deployment in the shared scratch directory, seeded with copies of the given tables."""
    deployment = Deployment(new_scratch_location(spark, "site"), database=database)
    run_concurrently(
        spark,
        *[
            partial(deployment.import_table, name, table(spark, data_dir, name))
            for name in tables
        ]
    )
    return deployment


def read_published_messages(deployment: Deployment, *topics: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [deployment.topic(name).read() for name in topics]
    )


def stage_corpus_files(spark: SparkSession, data_dir: str) -> Location:
    """Write ``corpus_files`` to a staging directory as CSV files and return its location."""
    staging_dir = new_scratch_location(spark, "deliveries")
    csv_files.write_csv_files(
        repartition_if_small(table(spark, data_dir, "corpus_files")), staging_dir
    )
    return staging_dir
