"""Readers for tables and text files, and writers for job outputs."""

from strata.sources.sinks import read_text_lines, write_table, write_text_lines
from strata.sources.tables import read_table
from strata.sources.text import (
    read_delimited,
    read_dense_matrix_text,
    read_lines,
    read_tagged,
    read_user_vectors,
    stage_dataset,
)

__all__ = [
    "read_table",
    "read_lines",
    "read_delimited",
    "read_tagged",
    "read_dense_matrix_text",
    "read_user_vectors",
    "stage_dataset",
    "write_table",
    "write_text_lines",
    "read_text_lines",
]
