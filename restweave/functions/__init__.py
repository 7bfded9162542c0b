"""Column expressions: JSON navigation and flattening, name normalisation and
lenient type conversion.  Built-in Spark functions only."""

from restweave.functions import coerce, json

__all__ = ["coerce", "json"]
