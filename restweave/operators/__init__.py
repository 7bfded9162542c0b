"""DataFrame operators: records, flattening, binding, request-level views."""
