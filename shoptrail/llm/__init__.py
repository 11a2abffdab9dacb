"""Text corpus preprocessing for language models: filtering, deduplication, scoring and tokenization.

Documents are DataFrames with ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Texts are never truncated, and null text is treated as an empty string.
- Ids may be missing or duplicated. Every input row, including duplicates, produces an output row,
  except in functions that filter or deduplicate.
- ``keep`` lists the input columns to pass through to the output. On a name collision, the output
  column takes precedence. Other columns are not read.
- Empty input produces empty output with the usual schema.
"""
