"""Text corpus preparation for LLM training: scoring, filtering, deduplication, mixing and tokenization.

The prefix trie takes conversation turns. Every other operator takes a DataFrame with an integer ``doc_id`` column
and a ``text`` column. Unless an operator's docstring says otherwise:

- null text is treated as an empty string, and a null language or source is treated as a regular value;
- texts are never truncated;
- rows with a null ``doc_id`` are dropped because they cannot be identified in the results;
- rows are deduplicated by ``doc_id``, keeping the one whose text sorts last;
- ties are broken by the smallest ``doc_id``;
- other columns are never read, so their names cannot collide with output columns;
- empty input produces an empty result with the usual schema.
"""
