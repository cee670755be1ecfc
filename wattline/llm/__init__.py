"""Operators that prepare text collections for training language models."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their own code, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
