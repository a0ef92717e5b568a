"""Operators that turn a text corpus into training data for language models.

They take DataFrames with the columns ``doc_id`` (an integer) and ``text``, plus ``source`` or ``lang`` where
documented. Unless an operator states otherwise:

* null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
* texts are processed without truncation, using memory proportional to the longest one;
* an empty input returns an empty result with the usual schema;
* other columns pass through unchanged, except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
