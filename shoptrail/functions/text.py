"""Column expressions for normalizing URLs and search terms before aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, regexp_replace, trim


def url_path(url: Column | str) -> Column:
    """Extract the path from a URL, defaulting to ``/`` if it is empty.

    ``parse_url`` would reject the malformed URLs and unescaped characters that browsers send.
    """
    path = regexp_extract(url, r"^(?:https?://[^/?#]*)?([^?#]*)", 1)
    return regexp_replace(path, r"^\z", "/")


def search_term(text: Column | str) -> Column:
    """Lowercase a search term, then collapse and trim its whitespace."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))
