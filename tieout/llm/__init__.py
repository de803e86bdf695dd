"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and selects only the columns it needs, so extra input columns never cause
name collisions. ``jobs`` applies the operators to the tables in a data directory. The rest of the library
does not depend on this package.
"""

from tieout.session import register_module_by_value

register_module_by_value(__name__)
