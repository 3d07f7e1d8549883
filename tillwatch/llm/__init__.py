"""Operators that prepare a text corpus for training language models.

They read the ``doc_id`` and ``text`` columns; see ``tillwatch.llm.corpus`` for how they handle
malformed rows. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
