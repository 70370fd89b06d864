"""Operators that prepare text for language-model training, as Spark jobs over tables of documents and pages.

Each module holds one operator with its own interface; ``queries`` applies them to a data folder.
Nothing else in the library depends on this subpackage.
"""
