"""Text corpus preprocessing for language model training.

The operators take documents with an integer ``doc_id`` and a ``text``, or pages with a ``url`` and
``html``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Rows are identified by ID and text, and null IDs sort last.
- Empty input produces an empty result.
- Other columns are ignored or passed through unchanged; output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
