"""URL parsing and canonicalization. All components are empty if the input is null or has no ``://``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only track the visitor and never select content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|mc_eid|msclkid)(=|$)"


def host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL so that equivalent addresses compare equal.

    Strips the scheme, user info, default port, leading ``www.``, trailing dot or slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    canonical_host = regexp_replace(
        host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat_ws("?", concat(canonical_host, rtrim(path(url), lit("/"))), query)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)
