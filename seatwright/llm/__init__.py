"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with a string column ``text``, and most also require an integer
``doc_id``. Other columns pass through unchanged unless overwritten by an output column of the same
name. Null text is treated as empty. Texts are always processed in full, so the longest one must
fit in a task's memory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
