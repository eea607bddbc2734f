"""Text corpus preparation for LLM training: deduplication, filtering, scoring and packing.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless its
docstring says otherwise:

* null text is treated as empty, and text is never truncated;
* rows with the same id and text are one document, and each row gets that document's result;
* rows with the same id but different text, and rows with a null id, are separate documents;
* other columns pass through unchanged, unless an output column of the same name overwrites them;
* an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
