"""Text and embedding preprocessing for language model training.

The operators take DataFrames with conventional column names: ``doc_id`` and ``text``, ``vec_id`` and
``embedding``, or ``page_id``, ``url`` and ``html``. ``jobs`` applies each to the tables of a source folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies, such as numpy, installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
