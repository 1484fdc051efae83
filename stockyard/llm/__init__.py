"""Operators that turn a crawl of documents into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so a cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
