"""DataFrame transformations for cleaning, validation and reporting. `jobs` persists their results.

In each subpackage, `queries` applies the plans to a data directory, and the `*_sql` modules provide
DuckDB SQL reference implementations that the tests compare against.
"""
