"""Preparing a text corpus for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``jobs`` applies them to the stored
``documents``, ``conversations``, ``benchmark`` and ``labels`` tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
