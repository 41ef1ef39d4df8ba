"""A per-query commit ledger that makes ``foreachBatch`` writes idempotent.

Structured Streaming replays a micro-batch after a failure with the same
batch id.  Each batch writes its outputs to folders named by the batch id
(overwriting a partial earlier attempt) and then records a small JSON commit
marker.  A batch whose marker exists is skipped, so a retried batch changes
nothing.  The marker can carry values that later batches need.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from crible.sources import fs


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:012d}.json"

    def is_committed(self, batch_id: int) -> bool:
        return fs.exists(self.spark, self._marker(batch_id))

    def commit(self, batch_id: int, **values) -> None:
        fs.write_text(self.spark, self._marker(batch_id), json.dumps(dict(values, batch=batch_id)))

    def batches(self) -> list[int]:
        names = fs.list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def read(self, batch_id: int) -> dict:
        return json.loads(fs.read_text(self.spark, self._marker(batch_id)))

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id:012d}"

    def committed_paths(self, name: str) -> list[str]:
        return [self.path(name, b) for b in self.batches() if fs.exists(self.spark, self.path(name, b))]

    def paths_since_fold(self, name: str) -> list[str]:
        """Outputs of the last batch that folded all earlier ones into its own, and of those after it."""
        found = []
        for batch_id in reversed(self.batches()):
            if fs.exists(self.spark, self.path(name, batch_id)):
                found.append(self.path(name, batch_id))
            if self.read(batch_id).get("fold"):
                break
        return found[::-1]
