"""Permission-aware passage retrieval on Spark.

Articles are chunked, tagged with access lists, embedded and indexed. Batch or streaming requests
are then answered with the most similar passages that each requester is authorized to read.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
