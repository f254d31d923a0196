"""Operators that prepare text for training language models. Nothing else in the library depends on them.

All operators follow the same conventions:

- Input columns are passed by name, and all other columns are ignored.
- Operators that add columns preserve all input rows and columns, but overwrite a column with the same name.
- Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Texts are never split, so
  task memory scales with the longest text.
- Empty input produces an empty result with the usual schema.
"""
