"""Operators that turn raw text into training data: extraction, filtering, deduplication, sharding and packing.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, and follows these rules:

- Null text is treated as empty, texts are processed in full, and empty input produces empty output.
- An operator that returns the documents passes their other columns through. An input column with the same name as
  an output column is overwritten. An operator that returns a report ignores other columns.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor reruns only its active tasks.
"""
