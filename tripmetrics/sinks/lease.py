"""One active run at a time, also after a run was killed.

A run holds a numbered lease on a folder: a small file that names the run and when
the lease ends.  While the run lives it renews the lease; if it is killed, the lease
ends by itself and the next run takes the next number.  The file system lets
only one run create a number, so of several that start at once one wins.
"""

from __future__ import annotations

import json
import threading
import time

from pyspark.sql import SparkSession

from tripmetrics.sinks.tables import list_names, new_run_id, read_text, remove_marker, write_text

LEASES = "_leases"
SECONDS = 600


class RunInProgress(RuntimeError):
    """Another run holds the lease."""


class LeaseLost(RuntimeError):
    """The lease ended before its run did, so another run may have started."""


class Lease:
    """``with Lease(spark, root) as lease:`` holds ``root`` for the run inside.

    ``seconds`` is how long a killed run keeps others out; machines' clocks should
    differ by much less.  Call ``lease.check()`` before a step that others must not see twice.
    """

    def __init__(self, spark: SparkSession, root: str, seconds: float = SECONDS):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{LEASES}"
        self.seconds = seconds
        self.run = new_run_id()
        self.written: list[str] = []
        self.ends = 0.0
        self.stopped = threading.Event()

    def _write(self, name: str) -> bool:
        ends = time.time() + self.seconds
        path = f"{self.folder}/{name}"
        if not write_text(self.spark, path, json.dumps({"run": self.run, "ends": ends})):
            return False
        self.written.append(path)
        self.ends = ends
        return True

    def __enter__(self) -> Lease:
        # Names are <number>-<renewal>, so the last one is the current lease as last renewed.
        last = next(reversed(list_names(self.spark, self.folder)), None)
        if last:
            text = read_text(self.spark, f"{self.folder}/{last}")
            held = json.loads(text) if text else {"run": "one that is starting", "ends": time.time() + 1}
            if held["ends"] > time.time():
                raise RunInProgress(f"run {held['run']} is active until {time.ctime(held['ends'])} at least")
        self.number = int(last.split("-")[0]) + 1 if last else 1
        if not self._write(f"{self.number:08d}-{0:08d}"):
            raise RunInProgress("another run has just started")
        self.renewer = threading.Thread(target=self._renew, daemon=True)
        self.renewer.start()
        return self

    def _renew(self) -> None:
        renewal = 0
        while not self.stopped.wait(self.seconds / 3):
            renewal += 1
            self._write(f"{self.number:08d}-{renewal:08d}")

    def check(self) -> None:
        """Fail if the lease has ended, for example because storage could not be reached."""
        if time.time() > self.ends:
            raise LeaseLost(f"the lease of run {self.run} has ended")

    def __exit__(self, *_: object) -> None:
        self.stopped.set()
        self.renewer.join()
        for path in reversed(self.written):
            remove_marker(self.spark, path)
