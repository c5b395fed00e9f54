"""Preparation of text corpora for training language models.

Each module is one step over a table of documents: finding benchmark passages,
personal data, secrets, near duplicates, repeated passages and toxic text,
mixing sources, cutting the result into shards.  ``jobs`` runs each step over a
folder of tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
