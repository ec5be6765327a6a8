"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, an operator takes a DataFrame of documents with an integer `doc_id` and
a string `text`. It reads only those columns and returns only its own output columns, so extra
columns cannot cause name collisions. Null text is treated as empty, text is read in full even if it
is not valid UTF-8, and empty input produces an empty result.
"""

from pyspark import cloudpickle

import bidloom

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(bidloom)
