"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, every input row produces a result even if its id is null
or duplicated, other columns are ignored regardless of name, and empty input gives empty output.
"""
