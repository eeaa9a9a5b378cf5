"""Corpus preparation for language-model training: scans, deduplication, scoring, filtering and tokenizing of documents."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
