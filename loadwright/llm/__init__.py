"""Text corpus preprocessing for language model training.

Documents have the columns ``doc_id``, ``text``, ``lang`` and ``source``. Operators that evaluate each
text independently add their columns to the input rows, overwriting columns of the same name.
Operators that compare rows return one narrow row per input row and ignore other columns.
"""
