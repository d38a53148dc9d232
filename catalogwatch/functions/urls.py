"""Link resolution, query string rewriting and URL slugs for listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogwatch.functions.text import ColumnOrName, as_column, first_non_empty

SLUG_LENGTH = 60

_SCHEME_PATTERN = "[a-zA-Z][a-zA-Z0-9+.-]*:"
_ORIGIN_AND_PATH_PATTERN = f"^((?:{_SCHEME_PATTERN})?(?://[^/?#]*)?)([^?#]*)"


def url_origin(url: ColumnOrName) -> Column:
    return F.regexp_extract(url, _ORIGIN_AND_PATH_PATTERN, 1)


def url_host(url: ColumnOrName) -> Column:
    return F.regexp_extract(url, f"^(?:{_SCHEME_PATTERN})?//([^/?#]*)", 1)


def url_path(url: ColumnOrName) -> Column:
    return F.regexp_extract(url, _ORIGIN_AND_PATH_PATTERN, 2)


def url_query(url: ColumnOrName) -> Column:
    """Extract the query string without the leading ``?``; empty if there is none."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def url_fragment(url: ColumnOrName) -> Column:
    """Extract the fragment including the leading ``#``; empty if there is none."""
    return F.regexp_extract(url, "(?s)#.*", 0)


def strip_query(url: ColumnOrName) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
    )
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def resolve_link(base_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve a link against its page's URL (RFC 3986); null if the link is null.

    As in a browser, leading whitespace and any tabs or line breaks are ignored. An empty query or
    fragment is dropped so that links to the same product compare equal. A link whose scheme differs
    from the page's is returned unchanged.
    """
    base_path = url_path(base_url)
    scheme = F.regexp_extract(base_url, f"^{_SCHEME_PATTERN}", 0)
    link = F.regexp_replace(href, r"^[\x00-\x20]+|[\t\r\n]", "")
    link = F.regexp_replace(
        link, r"(?s)^([^?#]*+)(?:(\?[^#]++)|\?)?(?:(#.++)|#)?", "$1$2$3"
    )
    link_path = strip_query(link)
    base_dir = F.regexp_replace(base_path, r"/[^/]*\z|^\z", "/")
    path = F.when(link.startswith("/"), link_path).otherwise(
        F.concat(base_dir, link_path)
    )
    return (
        F.when(
            link.rlike(f"^{_SCHEME_PATTERN}"),
            F.when(link.startswith(scheme), link).otherwise(as_column(href)),
        )
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("?"), F.concat(strip_query(base_url), link))
        .when(link_path == "", F.concat(F.substring_index(base_url, "#", 1), link))
        .otherwise(
            F.concat(
                url_origin(base_url),
                _remove_dot_segments(path),
                F.regexp_extract(link, "(?s)[?#].*", 0),
            )
        )
    )


def resolve_root_relative_link(base_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve a link starting with ``/`` strictly per RFC 3986. Other links are returned unchanged."""
    href, link = as_column(href), F.translate(href, "\t\r\n", "")
    link_origin = F.concat(
        F.regexp_extract(base_url, f"^{_SCHEME_PATTERN}", 0), url_origin(link)
    )
    origin = F.when(link.startswith("//"), link_origin).otherwise(url_origin(base_url))
    resolved = F.concat(
        origin,
        _remove_dot_segments(url_path(link)),
        F.regexp_extract(link, "(?s)[?#].*", 0),
    )
    return F.when(href.startswith("/"), resolved).otherwise(href)


def form_encode(text: ColumnOrName) -> Column:
    """Form-encode text: spaces become ``+``, and all but ASCII letters, digits and ``_.-~`` become ``%XX``."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def form_decode(text: ColumnOrName) -> Column:
    """Decode form data, treating a ``%`` that does not start a valid escape as a literal."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9a-fA-F]{2})", "%25"))


def percent_decode(text: ColumnOrName) -> Column:
    """Like :func:`form_decode`, but preserve ``+``."""
    return form_decode(F.replace(as_column(text), F.lit("+"), F.lit("%2B")))


def query_parameter(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def parse_query(query: ColumnOrName) -> Column:
    """Parse a query string into parameters, preserving order and normalizing the encoding of names and values."""

    def parse_parameter(pair: Column) -> Column:
        name = F.substring_index(pair, "=", 1)
        value = F.regexp_extract(pair, "(?s)=(.*)", 1)
        return query_parameter(
            form_encode(form_decode(name)), form_encode(form_decode(value))
        )

    return F.transform(
        F.array_remove(F.split(F.coalesce(query, F.lit("")), "&"), ""), parse_parameter
    )


def format_query(parameters: ColumnOrName) -> Column:
    """Serialize parameters as a query string. Duplicate names keep their first position and last value."""
    parameters = as_column(parameters)

    def format_parameter(name: Column) -> Column:
        last_param = F.try_element_at(
            F.filter(parameters, lambda param: param["name"] == name), F.lit(-1)
        )
        return F.concat_ws("=", name, last_param["value"])

    return F.array_join(
        F.transform(F.array_distinct(parameters["name"]), format_parameter), "&"
    )


def build_search_url(site: ColumnOrName, term: ColumnOrName) -> Column:
    """Build the URL of a shop's search results for a term."""
    return F.concat(F.lit("https://"), site, F.lit("/buscar?q="), form_encode(term))


def slug(url: ColumnOrName) -> Column:
    """Build a filename-safe slug from the URL path, ignoring the query string, for use as a history name."""
    source = F.lower(F.coalesce(first_non_empty(url_path(url)), url))
    hyphenated = F.regexp_replace(
        F.regexp_replace(source, "https?://", ""), "[^a-z0-9]+", "-"
    )
    hyphen = F.lit("-")
    return first_non_empty(
        F.btrim(F.substring(F.btrim(hyphenated, hyphen), 1, SLUG_LENGTH), hyphen),
        F.lit("site"),
    )
