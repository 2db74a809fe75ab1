"""Prepare text corpora for language-model training: filtering, deduplication, tokenisation, packing and archives."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
