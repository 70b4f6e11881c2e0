"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns DataFrames. Their
common rules for odd input are:

- a null text is treated as an empty one;
- only the named columns are read, so extra columns never clash;
- repeated rows are processed like any others, an empty table gives an empty result.

Each module's docstring states what goes beyond these rules. The functions at the
end of a module run its operator over the tables of a folder.
"""
