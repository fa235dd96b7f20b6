"""Text preprocessing for language-model training: filtering, deduplication and tokenisation.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. They select
only the columns they need, so extra input columns never collide with output columns, and
they treat null text as empty. ``queries`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
