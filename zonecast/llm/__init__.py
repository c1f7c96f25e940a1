"""Prepare text corpora for language-model training: extract, filter, deduplicate and tokenise.

Unless documented otherwise, operators read the `doc_id` and `text` columns, treat null text as
empty, produce a result for every input row (including duplicates), and return no rows for empty
input. Added columns overwrite input columns of the same name.
"""
