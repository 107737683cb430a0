"""Text corpus preprocessing for language model training.

Each operator has its own module and is a function that takes DataFrames and returns a DataFrame.
``queries`` applies them to a folder of tables. Nothing else in the library depends on this package.

Documents require an integer ``doc_id`` and a ``text`` column, both nullable. Rows that match on
both are duplicates of one document and get the same result. Operators that add columns preserve all
other input columns, and overwrite any existing column with the same name as a new one.
"""
