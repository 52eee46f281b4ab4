"""Preparation of text corpora for language-model training.

One module per operator; ``jobs`` applies them to the tables of a folder.
Nothing else in the library imports this package.
"""
