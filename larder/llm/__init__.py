"""Operators that turn crawled text into training data for language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, the following conventions apply:

* Null text is treated as an empty string.
* Each text is processed in full by a single task, using memory proportional to its size.
* A null ``doc_id`` is treated as the largest id and remains null in the output.
* Rows with the same id and text count as one document, and all receive the same result.
* Other columns pass through, unless overwritten by an output column of the same name.
* Empty input produces an empty DataFrame with the usual output schema.
"""
