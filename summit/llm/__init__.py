"""Operators for preparing language-model training text on Spark.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing outside this subpackage imports it.
"""
