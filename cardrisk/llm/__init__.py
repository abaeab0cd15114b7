"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents: finding copies and
repeated passages, scoring toxicity, finding personal data and secrets,
removing benchmark text, linking quotations and mixing domains. Operators take
and return DataFrames; `queries` applies them to whole tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the jobs that use them,
# so the package has to be installed only where jobs are started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
