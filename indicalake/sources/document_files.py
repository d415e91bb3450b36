"""A document store kept as files, with the interface of an external one.

Executors send bounded batches of keyed documents.  A batch becomes one file with a
name made from the sync, the partition and the batch's number, so a task that is
tried again writes over what its lost attempt left.  Readers put a key's documents
together in the order of their syncs: later fields replace earlier ones.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicalake.operators.serving import merge_documents, upsert_documents

SCHEMA = "doc_key string, documento string, sync long"


class DocumentFiles:
    """Documents under ``folder``, which all executors must share."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def writer(self, sync: int) -> Callable[[], Callable[[list[tuple[str, str]]], None]]:
        folder = self.folder

        def connect() -> Callable[[list[tuple[str, str]]], None]:
            files, path = fs.FileSystem.from_uri(f"{folder}/sync={sync}")
            files.create_dir(path)
            context, n = TaskContext.get(), 0

            def write(batch: list[tuple[str, str]]) -> None:
                nonlocal n
                name = f"part-{context.partitionId():06d}-{n:06d}.json"
                hidden = f"{path}/_{context.taskAttemptId()}-{name}"  # readers pass over it until it is whole
                with files.open_output_stream(hidden) as out:
                    for key, document in batch:
                        out.write((json.dumps({"doc_key": key, "documento": document}) + "\n").encode())
                files.move(hidden, f"{path}/{name}")
                n += 1
            return write
        return connect

    def sync(self, documents: DataFrame, number: int | None = None, batch_size: int = 500) -> None:
        """Upsert the documents without a conflict; nothing is deleted.

        A sync that broke off can be repeated under its ``number``.
        """
        upsert_documents(documents, self.writer(number or time.time_ns()), batch_size)

    def read(self, spark: SparkSession) -> DataFrame:
        """``doc_key, documento``: every key's fields as the latest sync that had them left them."""
        sent = spark.read.schema(SCHEMA).json(self.folder)
        in_order = F.array_sort(F.collect_set(F.struct("sync", "documento")))
        merged = F.reduce("sent", F.lit(None).cast("string"), lambda old, new: merge_documents(old, new["documento"]))
        return sent.groupBy("doc_key").agg(in_order.alias("sent")).select("doc_key", merged.alias("documento"))
