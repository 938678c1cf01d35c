"""Operators that prepare a text corpus for training a language model.

They work on documents: rows with a `doc_id` and a `text`. Unless its docstring says otherwise, an
operator returns each input row once, with all its columns and some new ones, and follows these rules:

- An output column replaces an input column of the same name. No other column name causes a collision.
- Rows with the same `doc_id` and `text` get the same results. Rows that share only their `doc_id` are
  different documents.
- A null `doc_id` sorts last, and a null text is treated as having no words.
- Texts are never truncated, regardless of length, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
