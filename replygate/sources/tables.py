"""Parquet tables with atomic, idempotent writes.

A table is a folder of numbered segments. Each write goes to a hidden staging folder and is committed as the next
segment by a single rename, so readers never see a partial write. Each write has a label that acts as an idempotency
key: a restarted job or micro-batch skips the writes it has already committed.
"""

import logging
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, min_by, xxhash64
from pyspark.sql.types import StructType

from replygate.sources.files import Location
from replygate.sources.sizing import fits_broadcast

logger = logging.getLogger(__name__)

SEGMENT_COLUMN = "segment"


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after the rows to be written were derived from it."""


@dataclass(frozen=True)
class Segment:
    number: int
    folder: Location
    label: str
    facts: dict

    @property
    def covers_from(self) -> int:
        """The first segment number that this segment covers: its own, unless it supersedes earlier segments."""
        return self.facts.get("absorbs_from", self.number)


def unique_label(prefix: str) -> str:
    """Generate a unique label for a write that deduplicates against the data instead of by label."""
    return f"{prefix}-{uuid.uuid4().hex}"


class LogTable:
    """An append-only table. It is created on the first write and reads as empty until then."""

    def __init__(
        self,
        folder: Location,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = list(partition_by)
        self._segments: list[Segment] = []
        self._by_label: dict[str, Segment] = {}
        self._lock = threading.RLock()

    def _next_folder(self) -> Location:
        return self.folder / f"{SEGMENT_COLUMN}={len(self._segments) + 1:09d}"

    def version(self) -> int:
        """Return the number of segments committed so far by any process."""
        with self._lock:
            while (folder := self._next_folder()).exists():
                segment = Segment(
                    len(self._segments) + 1,
                    folder,
                    **(folder / "_commit.json").read_json(),
                )
                self._segments.append(segment)
                self._by_label[segment.label] = segment
            return len(self._segments)

    def segments(self) -> list[Segment]:
        return self._segments[: self.version()]

    def find(self, label: str) -> Segment | None:
        self.version()
        return self._by_label.get(label)

    def append(
        self, df: DataFrame, label: str, at_version: int | None = None, **facts
    ) -> Segment:
        """Commit ``df`` as a new segment. If the label is already committed, ``df`` is not evaluated.

        Pass ``at_version`` when ``df`` depends on the table's contents. ``facts`` are stored as commit metadata.
        """
        if committed := self.find(label):
            logger.info(
                "Skipped %s, which is in %s already", label, committed.folder.path
            )
            return committed
        return self.commit(self.stage(df), label, at_version, **facts)

    def stage(self, df: DataFrame) -> Location:
        """Write ``df`` to a new staging folder hidden from readers. This is the first phase of ``append``."""
        staging = self.folder / "_staging" / uuid.uuid4().hex
        df.select(self.schema.names).to(self.schema).write.partitionBy(
            self.partition_by
        ).parquet(staging.path)
        return staging

    def commit(
        self, staging: Location, label: str, at_version: int | None = None, **facts
    ) -> Segment:
        """Commit a staging folder as the next segment. This is the second phase of ``append``."""
        (staging / "_commit.json").write_json({"label": label, "facts": facts})
        with self._lock:
            while not (committed := self.find(label)):
                if at_version not in (None, len(self._segments)):
                    raise ConcurrentWriteError(
                        f"{self.folder.path} changed during the write of {label}"
                    )
                staging.rename(self._next_folder())
        logger.info("Wrote %s to %s", label, committed.folder.path)
        return committed

    def read_segments(self, *segments: Segment, numbered: bool = False) -> DataFrame:
        """Read the given segments, including the segment number column if ``numbered`` is true."""
        schema = StructType(list(self.schema)).add(SEGMENT_COLUMN, "long")
        if segments:
            reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
            df = reader.parquet(*[segment.folder.path for segment in segments])
        else:
            df = (
                self.spark.range(1)
                .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        return df.select(schema.names if numbered else self.schema.names)

    def save(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` and read back the committed segment. After a restart, this returns the first run's rows."""
        return self.read_segments(self.append(df, label))

    def live(self, version: int | None = None) -> list[Segment]:
        """Return the segments that have not been superseded as of ``version``, which defaults to the latest."""
        segment_number = self.version() if version is None else version
        live_segments = []
        while segment_number > 0:
            live_segments.append(self._segments[segment_number - 1])
            segment_number = live_segments[-1].covers_from - 1
        return live_segments[::-1]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version. Later writes do not affect the result."""
        return self.read_segments(*self.live(version))

    def start_from(self, df: DataFrame) -> None:
        """Load initial data into the empty table. Repeated calls are no-ops."""
        self.append(df, "import", at_version=0)

    def replace(self, df: DataFrame, label: str, at_version: int | None = None) -> None:
        """Overwrite the table's contents with ``df``."""
        self.append(df, label, at_version, absorbs_from=1)

    def absorb(self, segments: list[Segment], df: DataFrame) -> None:
        """Replace the latest live segments with ``df``. This only speeds up reads, so it is skipped on conflict."""
        first = segments[0].covers_from
        last = segments[-1].number
        with suppress(ConcurrentWriteError):
            self.append(df, f"fold-{first}-{last}", at_version=last, absorbs_from=first)

    def fold(
        self, max_segments: int, combine: Callable[[list[Segment]], DataFrame]
    ) -> None:
        """Compact the latest segments if more than ``max_segments`` are live.

        Compaction stops at an earlier segment that is over twice their combined size. This limits write
        amplification, because a row is rewritten only when its segment grows substantially.
        """
        live_segments = self.live()
        if len(live_segments) > max_segments:
            sizes = [segment.folder.size_bytes() for segment in live_segments]
            count = 2
            while count < len(live_segments) and sizes[-count - 1] <= 2 * sum(
                sizes[-count:]
            ):
                count += 1
            self.absorb(live_segments[-count:], combine(live_segments[-count:]))


class StateTable(LogTable):
    """Streaming state, compacted into a few sorted files so that each batch can skip most of the data."""

    def __init__(
        self, folder: Location, schema: str, order: str, max_segments: int = 8
    ):
        super().__init__(folder, schema)
        self.order = order
        self.max_segments = max_segments

    def tidy(self) -> None:
        def read_sorted(segments: list[Segment]) -> DataFrame:
            df = self.read_segments(*segments)
            return df.orderBy(self.order, xxhash64(*df.columns))

        self.fold(self.max_segments, read_sorted)


def oldest(name: str) -> Column:
    """Merge rule that keeps a column's first written value, even if it is null."""
    return min_by(name, SEGMENT_COLUMN)


def newest(name: str) -> Column:
    return max_by(name, SEGMENT_COLUMN)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert appends only the changed rows, so its cost scales with the batch rather than the table. Reads merge each
    key's rows column by column, taking the latest value unless ``merge`` specifies another aggregate. Updates are
    compacted once the table exceeds ``max_segments``, and merged into an earlier segment once they reach half its size.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        max_segments: int = 16,
    ):
        self.spark = folder.spark
        self.log = LogTable(folder, schema)
        self.key = list(key)
        self.merge = {
            name: (merge or {}).get(name, newest)
            for name in self.log.schema.names
            if name not in key
        }
        self.max_segments = max_segments

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        # Keys are unique within a segment, so partial aggregation before the shuffle would only add a needless sort.
        grouped = df.repartition(*self.key).groupBy(self.key)
        return grouped.agg(
            *[rule(name).alias(name) for name, rule in self.merge.items()]
        ).select(self.log.schema.names)

    def _merged(self, segments: list[Segment]) -> DataFrame:
        if len(segments) <= 1:
            return self.log.read_segments(*segments)
        base, updates = (
            self.log.read_segments(*part, numbered=True)
            for part in (segments[:1], segments[1:])
        )
        updated_keys = updates.select(self.key)
        if fits_broadcast(base) or not fits_broadcast(updated_keys):
            return self._one_per_key(base.union(updates))
        # For a small update to a large table, avoid shuffling the unchanged rows.
        matched, unmatched = (
            base.join(updated_keys, self.key, how) for how in ("left_semi", "left_anti")
        )
        return self._one_per_key(updates.unionByName(matched)).unionByName(
            unmatched.drop(SEGMENT_COLUMN)
        )

    def read(self) -> DataFrame:
        return self._merged(self.log.live())

    def keys(self) -> DataFrame:
        """Return all keys without a shuffle. Duplicates may remain, which is fine for semi and anti joins."""
        return self.log.read_segments(*self.log.live()).select(self.key)

    def holds(self, label: str) -> bool:
        return self.log.find(label) is not None

    def upsert(
        self, updates: DataFrame, label: str, at_version: int | None = None
    ) -> None:
        """Upsert ``updates``, which must contain at most one row per key."""
        self.log.append(updates, label, at_version)
        self.log.fold(self.max_segments, self._merged)

    def start_from(self, df: DataFrame) -> None:
        self.log.start_from(df)

    def replace(self, df: DataFrame, label: str, at_version: int | None = None) -> None:
        self.log.replace(df, label, at_version)

    def compact(self) -> None:
        """Compact all live segments into one, which can be read as a plain Parquet copy of the table."""
        if len(live_segments := self.log.live()) > 1:
            self.log.absorb(live_segments, self._merged(live_segments))
