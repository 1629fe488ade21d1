"""Export readers, source fallbacks and report writers."""

from estate_audit.sources.exports import (
    MissingExport, first_available_source, load_exports, path_exists, read_declarations,
    read_export, read_table, read_with_fallback, resolve_export,
)

__all__ = [
    "MissingExport", "first_available_source", "load_exports", "path_exists",
    "read_declarations", "read_export", "read_table", "read_with_fallback", "resolve_export",
    
]
