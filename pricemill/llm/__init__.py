"""Text preprocessing for LLM training: filtering, deduplication, redaction, mixing and formatting.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, plus ``lang``
and ``source`` where an operator requires them. Extra columns never affect the result, regardless of
their names: reporting operators ignore them, and operators that filter or transform documents pass
them through.
"""
