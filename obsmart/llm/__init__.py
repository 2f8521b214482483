"""Operators that turn a text corpus into training data.

Each module holds one operator with a plain ``DataFrame -> DataFrame``
interface; ``queries`` applies them to the standard tables.
"""
