"""Text preprocessing for language model training: archiving, filtering, deduplication and tokenization.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a string `text`, and:

- returns one row per input row, so empty input produces empty output;
- passes other columns through regardless of name, except that output columns overwrite those with the same name;
- orders documents by `doc_id`, with nulls last and ties broken deterministically by text;
- returns the same result for rows with the same id and text;
- reads its input more than once, so pass a table scan rather than an expensive or nondeterministic computation.
"""
