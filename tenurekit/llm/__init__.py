"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator that takes and returns DataFrames; nothing else
in the library depends on this subpackage.
"""
