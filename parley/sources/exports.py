"""File exports written by the executors: sharded JSON arrays and per-row documents.

Each output file has a fixed name derived from its row, so a retried task
rewrites the same file instead of adding a new one. Nothing is collected on
the driver.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from parley.session import qualified

# Tasks run these writers on executors, which need not have this package
# installed: ship the module's functions with the task instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _filesystem(uri: str):
    """A pyarrow filesystem and the path inside it for a full URI."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def _write_rows(rows: Iterable, out_dir: str, name_of, body_of, encoding: str) -> None:
    filesystem, base = _filesystem(out_dir)
    filesystem.create_dir(base, recursive=True)
    for row in rows:
        target = f"{base}/{name_of(row)}"
        with filesystem.open_output_stream(target) as stream:
            stream.write(body_of(row).encode(encoding))


def export_json_arrays(shards: DataFrame, out_dir: str, encoding: str = "utf-16",
                       prefix: str = "shard") -> None:
    """Writes each ``(shard, json)`` row as one single-line file ``<prefix>-<shard>.json``.

    UTF-16 (with a byte-order mark) is what the database bulk import expects.
    """
    out_dir = qualified(shards.sparkSession, out_dir)

    def write(rows):
        _write_rows(rows, out_dir,
                    lambda r: f"{prefix}-{r['shard']:05d}.json",
                    lambda r: r["json"], encoding)

    shards.select("shard", "json").foreachPartition(write)


def export_documents(df: DataFrame, out_dir: str, name_col: str = "file_name",
                     text_col: str = "message_text") -> None:
    """Writes one document per row, named by ``name_col``, holding the text as a JSON string."""
    out_dir = qualified(df.sparkSession, out_dir)

    def write(rows):
        _write_rows(rows, out_dir, lambda r: r[name_col],
                    lambda r: json.dumps(r[text_col], ensure_ascii=False), "utf-8")

    df.select(name_col, text_col).foreachPartition(write)


def write_text_lines(spark: SparkSession, parts: Iterable[str], path: str, encoding: str = "utf-8") -> None:
    """Writes one text document to ``path`` from parts that arrive one after another; none is kept."""
    filesystem, target = _filesystem(qualified(spark, path))
    filesystem.create_dir(os.path.dirname(target), recursive=True)
    with filesystem.open_output_stream(target) as stream:
        for part in parts:
            stream.write(part.encode(encoding))
