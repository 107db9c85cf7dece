"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames of documents (``doc_id``,
``text``, ...) and keeps its own module. Functions that run inside Python
workers are shipped by value, so executors need PySpark, numpy and pyarrow
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
