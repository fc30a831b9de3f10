"""Column expressions: JSON extraction, text cleaning and ISSN checks.

Everything here is a composition of built-in Spark functions, so it runs
inside whole-stage code generation with no Python in the data path.
"""
