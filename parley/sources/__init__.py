"""Readers and writers: message archives, JSON lines, CSV, Parquet and file exports."""
from parley.sources.csv import read_csv
from parley.sources.exports import export_documents, export_json_arrays
from parley.sources.jsonl import (
    append_partitioned, read_json_lines, read_label_store, write_json,
)
from parley.sources.tables import read_input, read_parquet, read_table, write_table

__all__ = [
     "read_csv",
    "export_documents", "export_json_arrays", "append_partitioned",
    "read_json_lines", "read_label_store", "write_json", "read_input",
    "read_parquet", "read_table", "write_table",
]
