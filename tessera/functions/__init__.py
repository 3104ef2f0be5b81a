"""Column-to-column functions holding the annotation semantics."""
