"""The state of a stored table as numbered entries, each of which only one writer can create.

An entry holds the whole state, so a reader opens the latest one only, whatever the number of
entries. A writer derives its state from the latest entry and creates the next number; if another
writer was faster, it learns so and starts again from the new state, so no change is lost.

The folder's file system must refuse to rename a file onto an existing one, as HDFS does. Folders of a
local or mounted file system are linked instead, which refuses as well.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self.path = path.rstrip("/")
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _exists(self, number: int) -> bool:
        return self._fs.exists(self._path(f"{number}.json"))

    def latest(self) -> tuple[int, dict]:
        """Number and state of the last entry; 0 and an empty state where there is none."""
        known, step = 0, 1
        while self._exists(known + step):
            known, step = known + step, 2 * step
        while step > 1:  # the last entry lies less than a step further on
            step //= 2
            if self._exists(known + step):
                known += step
        if not known:
            return 0, {}
        stream = self._fs.open(self._path(f"{known}.json"))
        try:
            return known, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, number: int, state: dict) -> bool:
        """Make ``state`` the entry ``number``; false if there is one already."""
        draft = self._path(f"drafts/{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(state, sort_keys=True).encode()))
        out.close()
        entry = self._path(f"{number}.json")
        if self._fs.getScheme() == "file":
            try:
                os.link(draft.toUri().getPath(), entry.toUri().getPath())
                created = True
            except FileExistsError:
                created = False
        else:
            created = not self._fs.exists(entry) and self._fs.rename(draft, entry)
        if self._fs.exists(draft):
            self._fs.delete(draft, False)
        return bool(created)
