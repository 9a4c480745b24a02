"""Read and write large numbers of small files, one folder each, on a filesystem mounted on all executors.

Spark's built-in writer and reader add milliseconds of overhead per file, and rename and list all folders in a single
process. Here each task writes its files in place, and a file index replaces directory listing. There is no commit
protocol, so the root must be new and hidden from readers until the write completes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INDEX_SCHEMA = "file string, rows bigint"
_ROWS_PER_BATCH, _ROWS_PER_TASK = 10_000, 500_000

Batches = Iterator[pa.RecordBatch]


def write_folders(
    df: DataFrame,
    folder_col: str,
    root: str,
    suffix: str,
    write_file: Callable[[str, Batches], None],
) -> DataFrame:
    """Lazily write one file per task to each folder in ``folder_col``, and return the file index (``INDEX_SCHEMA``).

    Files are written when the result is evaluated. Each partition must be sorted by ``folder_col``. ``write_file``
    receives a path and batches of the remaining columns. A file is renamed to its final name only once complete, so
    a retried task overwrites its own files without creating duplicates.
    """

    def split_by_folder(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[folder_col])
            data = batch.drop_columns([folder_col])
            start = 0
            for folder, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
            ):
                yield folder, data.slice(start, end - start)
                start = end

    def track_row_count(
        chunks: Iterator[tuple[str, pa.RecordBatch]], entry: dict
    ) -> Batches:
        for _, chunk in chunks:
            entry["rows"] += len(chunk)
            yield chunk

    def write_partition(batches: Batches) -> Batches:
        task, entries = TaskContext.get(), []
        file_name = f"part-{task.partitionId():05d}{suffix}"
        for folder, chunks in groupby(split_by_folder(batches), itemgetter(0)):
            entries.append({"file": f"{folder}/{file_name}", "rows": 0})
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            write_file(
                tmp_path := f"{root}/{folder}/.attempt-{task.taskAttemptId()}",
                track_row_count(chunks, entries[-1]),
            )
            os.replace(tmp_path, f"{root}/{folder}/{file_name}")
        if entries:
            yield pa.RecordBatch.from_pylist(entries)

    return df.mapInArrow(write_partition, INDEX_SCHEMA)


def write_parquet_folders(df: DataFrame, folder_col: str, root: str) -> DataFrame:
    """Write Parquet files with ``write_folders``. The output is compatible with Spark's built-in reader."""
    arrow_schema = to_arrow_schema(df.drop(folder_col).schema.toNullable())

    def write_file(path: str, batches: Batches) -> None:
        with pq.ParquetWriter(
            path,
            arrow_schema,
            use_dictionary=False,
            write_statistics=False,
            store_schema=False,
        ) as writer:
            for batch in batches:
                writer.write_batch(
                    batch
                    if batch.schema.equals(arrow_schema)
                    else batch.cast(arrow_schema)
                )

    return write_folders(df, folder_col, root, ".parquet", write_file)


def read_parquet_folders(
    index_df: DataFrame, root: str, schema: StructType, total_rows: int
) -> DataFrame:
    """Read the Parquet files listed in ``index_df``, using their ``total_rows`` to choose the partition count."""
    arrow_schema = to_arrow_schema(schema)
    batch_size = _ROWS_PER_BATCH

    def combine_batches(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(chunks)
            .combine_chunks()
            .cast(arrow_schema)
            .to_batches()
            if chunks
            else []
        )

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_rows = [], 0
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            with pq.ParquetFile(f"{root}/{path}") as file:
                for chunk in file.iter_batches(batch_size, use_threads=False):
                    buffer.append(chunk)
                    if (buffered_rows := buffered_rows + len(chunk)) >= batch_size:
                        yield from combine_batches(buffer)
                        buffer, buffered_rows = [], 0
        yield from combine_batches(buffer)

    num_partitions = max(
        index_df.sparkSession.sparkContext.defaultParallelism,
        total_rows // _ROWS_PER_TASK,
    )
    return index_df.repartition(num_partitions, "file").mapInArrow(
        read_partition, schema
    )
