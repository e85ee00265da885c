"""String expressions for folder names, file names and feature lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

DEFAULT_SUFFIX = ".jpg"
FEATURE_SEPARATOR = ", "

_URL_PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def normalize_name(name: Column) -> Column:
    """Lowercase a name and trim whitespace before replacing '_' and '-' with spaces."""
    return translate(regexp_replace(lower(name), r"(?U)^\s+|\s+\z", ""), "_-", "  ")


def file_suffix(path: Column) -> Column:
    """Return the extension with its dot, or '' if the last dot starts or ends the basename."""
    return regexp_extract(path, r"[^/](\.[^./]+)/*\z", 1)


def url_file_name(identifier: Column, url: Column) -> Column:
    """Build a download file name from the identifier and the URL path's suffix (default '.jpg').

    `parse_url` is not used because it rejects URLs with spaces and keeps ';' parameters.
    """
    path = regexp_replace(regexp_extract(url, _URL_PATH, 1), r";[^/]*\z", "")
    suffix = coalesce(nullif(file_suffix(path), lit("")), lit(DEFAULT_SUFFIX))
    return concat(identifier.cast("string"), suffix)


def prepared_path(split: Column, class_name: Column, index: Column) -> Column:
    """Build '<split>/<class>/<class>_<index>.jpg', zero-padded to at least four digits."""
    return format_string("%s/%s/%s_%04d.jpg", split, class_name, class_name, index)


def format_feature_list(mask: Column, features: Sequence[str]) -> Column:
    """Concatenate the feature names whose bits are set in `mask`; bit 0 is the first feature."""
    selected = [
        when(mask.bitwiseAND(1 << bit) != 0, name) for bit, name in enumerate(features)
    ]
    return concat_ws(FEATURE_SEPARATOR, *selected)
