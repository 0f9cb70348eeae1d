"""Preparing text corpora for language-model training: one module per operator, each with its own
general interface, and ``queries`` with one job per operator over a folder of tables."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
