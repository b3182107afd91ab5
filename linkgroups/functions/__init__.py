"""Column expressions shared by the readers, validators and jobs.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""

from linkgroups.functions.text import (
    clean_line,
    empty_to_null,
    field_count,
    has_edge_id,
    id_with_prefix,
    line_fields,
)

__all__ = ["clean_line", "empty_to_null", "field_count", "has_edge_id", "id_with_prefix", "line_fields"]
