"""Shared streaming components: the file source and a sink that commits each micro-batch exactly once.

Running totals live in Spark's state store, and each batch writes only changed rows, so its cost scales with
the batch size. Exports can resend a row months later and late data must not be dropped, so no stream sets a
watermark. State therefore grows with the number of keys: use the RocksDB state store, as ``build_session`` does.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.schema import TableSpec
from tillmark.session import setting
from tillmark.sources.files import FileSystem
from tillmark.sources.scratch import cached
from tillmark.sources.snapshots import Snapshot

# Spark flags chained aggregations because a watermark could drop rows between them, or an updated row could be
# double-counted. Neither applies here: there is no watermark, and each operator emits only new rows or deltas.
_CORRECTNESS_CHECK_SETTING = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)
_START_LOCK = threading.Lock()


class UpsertTarget(NamedTuple):
    """A target table's upsert key and the function that selects its rows from the stream's output."""

    key: Sequence[str]
    select: Callable[[DataFrame], DataFrame] = lambda rows: rows


@dataclass(frozen=True)
class Stream:
    """Source, sink and trigger configuration for a streaming job.

    ``data_dir`` holds a ``<table>.parquet`` file or landing directory per table. ``target_dir`` holds the output
    tables and the checkpoint, and must be accessible to all executors; restarting with the same one resumes the job.
    Without a trigger ``interval`` such as "1 minute", the stream processes all available data and stops. A backlog
    is processed in batches of ``max_batch_bytes``, which also bounds the input to each state partition per batch.
    """

    spark: SparkSession
    data_dir: str
    target_dir: str
    interval: str | None = None
    max_batch_bytes: int = 8 * 2**30

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as a stream using its declared schema."""
        path = f"{self.data_dir}/{spec.name}.parquet"
        if FileSystem(self.spark, path).is_file(path):
            # The file source treats a plain path as a directory, but accepts a glob that matches a single file.
            path = f"{self.data_dir}/{{{spec.name}.parquet}}"
        return self._read_files(path, spec.ddl)

    def read_fixed(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        """Read a static table as a stream. It is persisted on the first run and loaded into state only once."""
        snapshot = self.published()
        if name not in snapshot.tables:
            draft = snapshot.draft()
            draft.replace(name, build_table())
            snapshot = draft.publish()
        return self._read_files(snapshot.path(name), snapshot.read(name).schema)

    def publish(
        self,
        rows: DataFrame,
        tables: Mapping[str, UpsertTarget],
        derived_tables: Mapping[str, Callable[[Snapshot], DataFrame]] | None = None,
    ) -> "RunningStream":
        """Start upserting new or changed ``rows`` into ``tables``, first publishing any missing tables as empty.

        ``derived_tables`` depend on all stored rows, so they are recomputed when the stream has caught up.
        """
        draft = self.published().draft()
        if missing_tables := tables.keys() - draft.tables.keys():
            for name in missing_tables:
                draft.attach(name, tables[name].select(rows).schema, [])
            draft.publish(batch_id=-1)
        return RunningStream(self, rows, tables, derived_tables or {})

    def published(self) -> Snapshot:
        """Return the snapshot of the target tables as of the latest committed batch."""
        return Snapshot.current(self.spark, self.target_dir)

    def _read_files(self, path: str, schema: StructType | str) -> DataFrame:
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.max_batch_bytes)
            .parquet(path)
        )


class RunningStream:
    """A running streaming job. Use ``query``, the underlying ``StreamingQuery``, to monitor or stop it."""

    def __init__(
        self,
        stream: Stream,
        rows: DataFrame,
        tables: Mapping[str, UpsertTarget],
        derived_tables: Mapping[str, Callable[[Snapshot], DataFrame]],
    ):
        self._stream = stream
        self._tables = tables
        self._derived = derived_tables
        self._writing = threading.Lock()
        trigger = (
            {"processingTime": stream.interval}
            if stream.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update")
            .foreachBatch(self._commit)
            .trigger(**trigger)
        )
        with _START_LOCK, setting(stream.spark, _CORRECTNESS_CHECK_SETTING, "false"):
            self.query = writer.option(
                "checkpointLocation", f"{stream.target_dir}/_checkpoint"
            ).start()

    def wait(self) -> Snapshot:
        """Block until the query terminates, refreshing the derived tables whenever it is idle and on termination."""
        while not self.query.awaitTermination(1):
            if self._stream.interval and not self.query.status["isTriggerActive"]:
                self._derive()
        return self._derive()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently, recording its ID to detect replays after a restart."""
        with self._writing:
            draft = self._stream.published().draft()
            if batch_id <= draft.progress["batch_id"]:
                # A replayed batch must still run so that its stateful operators commit their state.
                batch_df.write.format("noop").mode("append").save()
                return
            with cached(batch_df) if len(self._tables) > 1 else nullcontext():
                for name, target in self._tables.items():
                    draft.upsert(name, target.select(batch_df), target.key)
            draft.publish(batch_id=batch_id)

    def _derive(self) -> Snapshot:
        with self._writing:
            snapshot = self._stream.published()
            if (
                not self._derived
                or snapshot.progress.get("derived_from")
                == snapshot.progress["batch_id"]
            ):
                return snapshot
            draft = snapshot.draft()
            for name, build_table in self._derived.items():
                draft.replace(name, build_table(snapshot))
            return draft.publish(derived_from=snapshot.progress["batch_id"])
