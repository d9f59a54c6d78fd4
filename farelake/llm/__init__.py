"""Text corpus preparation for language-model training: filtering, deduplication, scans, archiving and tokenization.

Operators take a DataFrame with a ``text`` column and, where documents are compared, an integer ``doc_id``.
They follow these conventions, and each operator's docstring describes how they apply to its output:

- Null text is treated as an empty string. Texts are never truncated.
- Other columns pass through unchanged, except that an output column overwrites an input column of the same name.
- Ties are broken by the smallest id, with nulls last.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
