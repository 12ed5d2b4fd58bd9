"""Named streaming queries defined by a source, a sink and a checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.folder import Folder
from millrace.session import run_concurrently
from millrace.sinks.table import Batch
from millrace.sources.loads import PendingLoads, LoadFeed

# A sink is called for each batch with one DataFrame per source table, followed by the ``Batch``.
Sink = Callable[..., object]
Source = DataFrame | LoadFeed


@dataclass
class Flow:
    """Passes each batch of ``source`` to ``sink``. The flow is named after its checkpoint directory, ``progress``.

    A batch is a micro-batch of a streaming DataFrame, or a delivery from a feed. Spark logs a batch's offsets before
    the sink runs and commits them afterwards, so an interrupted batch is replayed with the same ID and rows.
    Sinks are idempotent and skip whatever they have already written.
    """

    progress: Folder
    source: Source
    sink: Sink
    output_mode: str = "append"
    _failure: Exception | None = field(default=None, init=False)

    def run(self) -> None:
        """Process all available input, then stop. Sink exceptions are re-raised unwrapped."""
        self._finish(
            self._writer().trigger(availableNow=True), StreamingQuery.awaitTermination
        )

    def follow(
        self,
        pending_loads: PendingLoads | None = None,
        loads: Sequence[int] | None = None,
        loads_at_once: int = 1,
    ) -> None:
        """Process the pending ``loads`` (all by default), one delivery per batch, then stop.

        Loads come from the source feed, or from ``pending_loads`` for a file stream. Each batch triggers the next
        delivery as its last step. The stream only lists new files between batches, so it picks up one complete
        delivery at a time, and a single query processes the whole backlog.
        """
        pending_loads = pending_loads or self.source
        backlog = list(pending_loads.waiting() if loads is None else loads)

        def deliver_next() -> None:
            pending_loads.deliver(backlog[:loads_at_once])
            del backlog[:loads_at_once]

        if pending_loads.has_begun():
            self.run()
        if backlog:
            deliver_next()
            self._finish(
                self._writer(after_batch=deliver_next),
                StreamingQuery.processAllAvailable,
            )

    def start(self, interval: str) -> StreamingQuery:
        """Start a query that triggers at ``interval``, such as ``'30 seconds'``, until it is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def _writer(
        self, after_batch: Callable[[], object] | None = None
    ) -> DataStreamWriter:
        feed = self.source if isinstance(self.source, LoadFeed) else None

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                if feed:
                    for delivery in feed.announced(batch_df):
                        self.sink(
                            *feed.read(delivery),
                            Batch(self.progress.name, delivery.number),
                        )
                else:
                    self.sink(batch_df, Batch(self.progress.name, batch_id))
            except Exception as error:
                self._failure = error
                raise
            if after_batch:
                after_batch()

        writer = (feed.notices() if feed else self.source).writeStream.outputMode(
            self.output_mode
        )
        return writer.option("checkpointLocation", self.progress.path).foreachBatch(
            process_batch
        )

    def _finish(
        self, writer: DataStreamWriter, wait: Callable[[StreamingQuery], object]
    ) -> None:
        self._failure = None
        query = writer.start()
        try:
            wait(query)
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None
        finally:
            query.stop()


def run_flows_concurrently(*flows: Flow) -> None:
    """Run independent flows concurrently. If one fails, the others still finish."""
    if flows:
        run_concurrently(flows[0].progress.spark, *(flow.run for flow in flows))


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that writes to all ``sinks`` concurrently. Any that missed a batch catch up when it is replayed."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            batch_df.sparkSession, *(partial(sink, batch_df, batch) for sink in sinks)
        )

    return write_batch
