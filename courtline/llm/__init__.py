"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Operators take DataFrames, and documents have ``doc_id`` and ``text`` columns. Columns added by an
operator overwrite input columns of the same name; all other columns pass through unchanged.
``jobs`` applies the operators to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
