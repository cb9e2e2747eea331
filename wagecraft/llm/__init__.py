"""Text corpus preparation for language models: filtering, deduplication, scanning and tokenization.

The rest of the library never imports this package. Its operators share these conventions:

* A corpus has an integer id column and a text column, by default ``doc_id`` and ``text``.
* Other columns pass through, but are overwritten by an output column of the same name.
* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
* An empty input produces an empty result with the same output schema.
"""
