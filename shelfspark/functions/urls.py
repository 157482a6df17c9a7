"""Resolve links against their page's URL, inside the task that parses the page.

This strictly follows RFC 3986, section 5.2. `urllib.parse.urljoin` does not: it drops empty segments and empty
queries, keeps the dot segments of absolute links, and raises on unusual hostnames.
"""

import re

# Scheme, authority, path, query and fragment. Each includes its delimiter to distinguish empty from missing parts.
_URL_PARTS_RE = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def resolve_url(base_url: str, href: str | None) -> str:
    """Resolve `href` against `base_url`. A missing or empty link resolves to `base_url`."""
    if not href:
        return base_url
    base_scheme, base_authority, base_path, base_query, _ = _URL_PARTS_RE.match(
        base_url
    ).groups("")
    scheme, authority, path, query, fragment = _URL_PARTS_RE.match(href).groups("")
    if not scheme and not authority:
        if not path:
            return (
                base_scheme
                + base_authority
                + base_path
                + (query or base_query)
                + fragment
            )
        authority = base_authority
        if not path.startswith("/"):
            base_dir = base_path[: base_path.rfind("/") + 1] or (
                "/" if authority else ""
            )
            path = base_dir + path
    return (
        (scheme or base_scheme)
        + authority
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def is_absolute(url: str | None) -> bool:
    return url is not None and _URL_PARTS_RE.match(url).group(1) is not None


def _remove_dot_segments(path: str) -> str:
    if "/." not in path and not path.startswith("."):
        return path
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    resolved_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return root + "/".join(resolved_segments)
