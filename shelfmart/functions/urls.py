"""Shop URLs and link resolution as native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of category listings, and the URL template (base URL, slug) of a category's first page.
LISTING_PATH = "/catalogue/category/"
START_URL_TEMPLATE = "%s/catalogue/category/books/%s/index.html"

# The five URL components (RFC 3986, appendix B). Each includes its delimiter, so an empty string
# means that the component is absent.
_URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_PART_NAMES = ("scheme", "authority", "path", "query", "fragment")


def is_listing(url_col: str) -> Column:
    """Check whether the URL points to a category listing page."""
    return F.col(url_col).contains(LISTING_PATH)


def build_start_url(base_url_col: str, slug_col: str) -> Column:
    """Build the URL of a category's first listing page."""
    return F.format_string(START_URL_TEMPLATE, base_url_col, slug_col)


def host(url_col: str) -> Column:
    """Extract the lower-cased text between ``://`` and the next slash; empty without ``://``."""
    return F.lower(F.regexp_extract(url_col, "://([^/]*)", 1))


def resolve_url(base_url_col: str, href_col: str) -> Column:
    """Resolve a link against its base URL per RFC 3986, with no further normalisation."""
    # Passing the components as lambda arguments extracts them once, however often they are used.
    return F.zip_with(
        F.array(_split_url(base_url_col)), F.array(_split_url(href_col)), _merge
    )[0]


def _merge(base: Column, link: Column) -> Column:
    has_origin = (link.scheme != "") | (link.authority != "")
    uses_base_path = ~has_origin & (link.path == "")
    base_dir = F.when(base.path == "", "/").otherwise(
        F.regexp_extract(base.path, "(?s)^.*/", 0)
    )
    path = F.when(has_origin | link.path.startswith("/"), link.path).otherwise(
        F.concat(base_dir, link.path)
    )
    return F.concat(
        F.when(link.scheme == "", base.scheme).otherwise(link.scheme),
        F.when(has_origin, link.authority).otherwise(base.authority),
        F.when(uses_base_path, base.path).otherwise(_remove_dot_segments(path)),
        F.when(uses_base_path & (link.query == ""), base.query).otherwise(link.query),
        link.fragment,
    )


def _split_url(url_col: str) -> Column:
    groups = enumerate(_PART_NAMES, start=1)
    return F.struct(
        *(F.regexp_extract(url_col, _URL_PARTS, n).alias(name) for n, name in groups)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        # Always keep the leading empty segment so that ".." cannot go above the root.
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
