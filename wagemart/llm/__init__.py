"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Other columns are
ignored or passed through, regardless of name. Null text is treated as empty, text is never
truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
