"""Operators that turn a raw text corpus into training data for language models.

Every operator processes full texts of any length, returns an empty result for empty input, and
tolerates extra columns regardless of their names. Each one documents how it handles nulls, ties
and duplicate rows.

Nothing else in the library depends on this subpackage.
"""
