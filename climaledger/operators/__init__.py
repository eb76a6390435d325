"""DataFrame -> DataFrame operators, generic in their key and value columns."""
