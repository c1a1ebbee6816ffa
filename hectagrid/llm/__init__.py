"""Text corpus preprocessing for language model training.

Operators take a documents DataFrame with the columns ``doc_id``, ``text``, ``lang`` and
``source``, or the subset they need. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* each input row produces one output row, so ids may be null or duplicated;
* empty input produces an empty result with the usual schema;
* other columns pass through, unless overwritten by an output column of the same name.
"""
