"""Operators that prepare a text corpus for training language models.

They read the `doc_id` and `text` columns and ignore all others, regardless of name. Null text is treated as an
empty string, and empty input produces empty output. The rest of playmart does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
