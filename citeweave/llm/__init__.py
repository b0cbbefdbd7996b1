"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and output.

Every operator takes and returns DataFrames. Unless documented otherwise, null text is treated as empty,
words are delimited by ASCII whitespace, each input row produces one output row, empty input produces
empty output, and an output column replaces any input column of the same name.
"""
