"""Tables that change from one finished run to the next, with nothing in between for readers to see.

A run writes each of its tables to a folder of its own, ``<root>/<product>/<zone>/<name>/<run>``.
Only when all are written are the catalog's tables pointed there. A query keeps the files that
it started with, since those of the run published before stay.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidelake import lake


@dataclass(frozen=True)
class Output:
    """A published table: its product, zone and name."""

    product: str
    zone: str
    name: str


class Publisher:
    """Publishes runs of tables below one lake root.

    It removes only folders that it made itself: those of stopped runs, and those older than
    the run before the current one. Folders left by another process stay, for their owner.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None) -> None:
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        self._made: dict[Output, list[str]] = {}
        self._published: dict[Output, list[str]] = {}

    def folder(self, output: Output, run: str) -> str:
        return f"{self.root}/{output.product}/{output.zone}/{output.name}/{run}"

    def publish(self, frames: Mapping[Output, DataFrame], before_switch: Callable[[], None] | None = None) -> str:
        """Write all frames, then show them; returns the run's name.

        ``before_switch`` is called in between. If it or a write fails, every table stays as it was.
        """
        for output in frames:
            lake.check_table_name(output.name)
        now = time.time_ns()  # names sort by time
        run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"
        for output, frame in frames.items():
            path = self.folder(output, run)
            self._made.setdefault(output, []).append(path)
            frame.write.parquet(path)
        if before_switch:
            before_switch()
        for output, frame in frames.items():
            self._show(output, run, frame)
        for output in frames:
            self._clean(output)
        return run

    def settle(self, *outputs: Output) -> None:
        """Finish a switch that stopped between these tables, which are always published together.

        The first table moves only when all are written. So the newest run that any of them
        shows is complete, and the others follow it.
        """
        places = {o: lake.table_location(self.spark, o.name, self.database) for o in outputs}
        runs = {o: place.rstrip("/").rpartition("/")[2] for o, place in places.items() if place}
        newest = max(runs.values(), default=None)
        for output, run in runs.items():
            if run != newest:
                self._show(output, newest, self.spark.read.parquet(self.folder(output, newest)))

    def _show(self, output: Output, run: str, frame: DataFrame) -> None:
        path = self.folder(output, run)
        lake.publish_table(self.spark, output.name, path, frame.schema, database=self.database)
        self._published.setdefault(output, []).append(path)

    def _clean(self, output: Output) -> None:
        kept = self._published[output][-2:]
        for path in self._made[output]:
            if path not in kept:
                lake.remove_folder(self.spark, path)
        self._made[output] = [p for p in self._made[output] if p in kept]
