"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame of documents and read its ``text`` column, plus the integer ``doc_id`` when comparing
documents. Each operator documents how it handles nulls, empty text, ties and duplicate rows. For all operators:

- Text of any length is processed without truncation.
- Empty input produces empty output.
- Other columns, null or not, have no effect. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
