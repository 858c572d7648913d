"""Text corpus preprocessing for LLM training: filtering, deduplication and tokenization.

The rest of the library does not import this subpackage. Its operators share these conventions:

- Only the specified id and text columns are read.
- Null text is treated as empty. Rows with a null id cannot be referenced and are dropped.
- An id uniquely identifies a text, so rows with the same id are treated as duplicates.
- Empty input gives empty output.
- Texts are processed whole. A task needs memory for a few MB of text or for its longest text.
"""
