"""Operators that turn a corpus of documents into training data for a language model.

Each operator takes a DataFrame with `doc_id` and `text` columns and treats null text as empty.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
