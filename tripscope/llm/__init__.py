"""Preparing text and vector corpora for training language models.

Every operator takes DataFrames and returns DataFrames; the query functions
beside them take ``(spark, tables_dir)``.  Functions that run inside tasks
are pickled by value, so a cluster needs only the Python libraries they use,
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
