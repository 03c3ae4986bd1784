"""Prepare text for language-model training: filtering, deduplication, mixing and token files.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator accepts nulls in
any column, duplicate ids and rows, and empty tables. Columns added by an operator overwrite input
columns of the same name; other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
