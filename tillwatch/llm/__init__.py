"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and packing.

Nothing else in the library depends on this subpackage. Spark handles partitioning and shuffling for every
operator; within a task, NumPy and Arrow process the data in batches of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
