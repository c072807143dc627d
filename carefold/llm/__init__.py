"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Spark handles all partitioning and shuffling. Tasks process bounded-size batches with NumPy and Arrow.
"""

from pyspark import cloudpickle

import carefold

# Pickle the library by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(carefold)
