"""Operators that turn a raw text corpus into training data for language models.

Filters: `quality`, `url_filter`, `secret_scan` and `decontamination`. Deduplication:
`near_duplicates`, `line_dedup`, `substring_dedup` and `fingerprints`. Preparation: `mixing`,
`conversation_repair`, `chat`, `whitening` and `token_shards`. `queries` applies operators to a
directory of standard tables.

A document table has an integer `doc_id` column and a `text` column. Unless documented otherwise:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Rows with the same `doc_id` and `text` count as one document, and each gets that document's
  result. When an operator keeps the first of several documents, null IDs sort last.
- Other columns are passed through. Output columns overwrite input columns of the same name.
"""
