"""Runs of documents kept in the shared folder, for jobs that look at the texts several times.

Such a job exchanges only keys and answers between tasks.  The texts stay where
they were written, and each task reads the runs it works on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import new_run_dir
from .storage import SegmentWriter, read_segment, saved
from .text import MAX_RUN_BYTES, as_strings, runs

RUN_BYTES = 4_000_000


def gathered(batches: Iterable[pa.RecordBatch], run_bytes: int) -> Iterator[pa.Table]:
    """Tables (doc_id, text) of at most `run_bytes` of text, however the batches are cut; a longer text is alone."""
    held, size = [], 0
    for batch in batches:
        texts = as_strings(batch.column("text"))
        for row, stop in runs(texts, min(run_bytes, MAX_RUN_BYTES)):
            piece = pa.record_batch([batch.column("doc_id").slice(row, stop - row), texts.slice(row, stop - row)], names=["doc_id", "text"])
            if held and size + piece.column("text").nbytes > run_bytes:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
            held.append(piece)
            size += piece.column("text").nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def write_runs(docs: DataFrame, run_bytes: int = RUN_BYTES, keep: Callable[[pa.Table], pa.Table] = lambda run: run) -> DataFrame:
    """Write docs (doc_id, text) in runs of about `run_bytes` of text; one row per run: run, path, offset, length, n_bytes.

    keep makes the table that is written from the one of doc_id and text.
    """
    folder = new_run_dir(docs.sparkSession, "texts")

    def write(batches):
        writer, rows, part = SegmentWriter(folder, ".texts"), [], TaskContext.get().partitionId()
        for run in gathered(batches, run_bytes):
            sink, kept = pa.BufferOutputStream(), keep(run)
            with pa.ipc.new_stream(sink, kept.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(kept)
            data = sink.getvalue().to_pybytes()
            rows.append((part << 32 | len(rows), writer.path, writer.add(data), len(data), run["text"].nbytes))
        writer.close()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["run", "path", "offset", "length", "n_bytes"])

    chosen = docs.select(F.col("doc_id").cast("bigint"), "text")
    return saved(chosen.mapInArrow(write, "run bigint, path string, offset bigint, length bigint, n_bytes bigint"), "runs")


def run_table(row: dict) -> pa.Table:
    """A run as it was written."""
    return pa.ipc.open_stream(read_segment(row["path"], row["offset"], row["length"])).read_all()


def read_run(row: dict) -> tuple[pa.Array, pa.LargeStringArray]:
    """The doc_ids and texts of a run; null texts are empty."""
    table = run_table(row)
    return table["doc_id"].combine_chunks(), as_strings(table["text"])


def bucket_count(texts: DataFrame, bytes_each: int) -> int:
    """How many buckets to deal keys to so that each gets those of about `bytes_each` of text."""
    return 1 + (texts.agg(F.sum("n_bytes")).first()[0] or 0) // bytes_each


def by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """(bucket, places of its keys) for every bucket that has keys."""
    bucket = (keys >> np.uint64(16)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[places[0]]), places) for places in np.split(order, cuts) if len(places)]


def with_answers(texts: DataFrame, answers: DataFrame) -> DataFrame:
    """Every run with each of its answers, or with nulls; grouped by run next.

    Answers grow with the corpus, so they are merged, never sent to every machine.
    """
    return texts.join(answers.hint("merge"), "run", "left")


def spread(manifest: DataFrame, rows_each: int = 4) -> DataFrame:
    """Deal the few small rows of a manifest to tasks by how much each stands for, not by their own size."""
    return manifest.repartition(max(1, manifest.count() // rows_each))
