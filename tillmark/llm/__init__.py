"""Text corpus preparation for language-model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty, and long texts are never truncated.
- Operators read only the columns they need, so extra columns cannot collide with internal ones.
- Empty input produces an empty result with the usual schema.
- Operators that compare documents need unique ids. They drop rows with a null id and deduplicate
  rows that share an id (see ``corpus.deduplicate_by_id``). Language identification, packing, token
  counts and manifests process every row as is.

The prefix trie takes conversation turns instead of documents.
"""
