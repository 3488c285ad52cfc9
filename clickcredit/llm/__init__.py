"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies them
to the tables ``documents``, ``benchmark``, ``labels`` and ``conversations`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
