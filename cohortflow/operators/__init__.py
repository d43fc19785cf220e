"""Generic DataFrame operators: keyed updates, latest-per-key, sequences, graphs.

They take column names as arguments and know nothing about the health vocabulary.
"""
