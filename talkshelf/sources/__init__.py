"""Readers and writers: the only part of the library that touches storage."""

from talkshelf.sources.csv import read_csv_multiline, read_csv_plain, read_csv_quoted, write_csv
from talkshelf.sources.documents import read_documents, write_documents
from talkshelf.sources.json import read_json_lines_text, read_json_records, write_json_lines
from talkshelf.sources.storage import run_folder
from talkshelf.sources.tables import read_table, read_table_stream, table_path

__all__ = [
    "read_csv_multiline",
    "read_csv_plain",
    "read_csv_quoted",
    "write_csv",
    "read_documents",
    "write_documents",
    "read_json_lines_text",
    "read_json_records",
    "write_json_lines",
    "run_folder",
    "read_table",
    "read_table_stream",
    "table_path",
]
