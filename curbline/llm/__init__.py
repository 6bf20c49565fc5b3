"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents, with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Reports have one row per input row: duplicates are preserved, and empty input gives empty output.
- Extra columns may have any name. Reports drop them and filters pass them through unchanged.
- Apart from rounding, results do not depend on input order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with the tasks that call it, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
