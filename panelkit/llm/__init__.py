"""Operators that turn web pages and raw documents into training text for language models.

Documents are rows with ``doc_id`` and ``text`` columns; null text is treated as empty. Per-document operators add
columns to their input, overwriting any with the same name, and never shuffle text. Cross-document operators compare
hashes and sketches, and store intermediate tables in the shared checkpoint directory.
Text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
