"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

The rest of the library does not depend on this package. Its operators take and return DataFrames,
and ``queries`` applies each to a data directory. Executor-side functions are pickled by value, so
executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
