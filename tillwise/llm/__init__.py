"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless an operator documents
otherwise, null text is treated as an empty string, every row gets a result regardless of its ID,
empty input produces empty output, and other columns are ignored.
"""

from tillwise.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
