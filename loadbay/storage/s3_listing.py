"""Paginated S3 listing, needed because PyArrow can only return all of a folder's entries at once."""

import hashlib
import hmac
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote, unquote_plus, urlencode
from xml.etree import ElementTree

from pyarrow.fs import FileInfo, FileType

_EMPTY_PAYLOAD_SHA256 = hashlib.sha256().hexdigest()
_TIMEOUT_SECONDS = 60
_RETRY_DELAYS_SECONDS = (0.5, 2, 8)


def supports_pagination(options: Mapping[str, Any]) -> bool:
    """Return whether this client supports ``options``. Assumed roles, proxies and ambient credentials need PyArrow."""
    return (
        "secret_key" in options or "anonymous" in options
    ) and "proxy_options" not in options


def list_pages(
    folder: str,
    region: str,
    options: Mapping[str, Any],
    page_size: int,
    start_after: str = "",
    end_at: str | None = None,
) -> Iterator[list[FileInfo]]:
    """List the entries of ``<bucket>/<prefix>`` whose names are in the range (``start_after``, ``end_at``].

    Subfolder names are compared with a trailing slash. Pages are fetched lazily.
    """
    bucket, _, prefix = f"{folder.rstrip('/')}/".partition("/")
    endpoint = options.get("endpoint_override", f"s3.{region}.amazonaws.com")
    is_virtual_hosted = options.get("force_virtual_addressing", "." not in bucket)
    host, path = (
        (f"{bucket}.{endpoint}", "/") if is_virtual_hosted else (endpoint, f"/{bucket}")
    )
    params = {
        "list-type": 2,
        "prefix": prefix,
        "delimiter": "/",
        "encoding-type": "url",
        "max-keys": page_size,
    }
    if start_after:
        params["start-after"] = prefix + start_after

    def get_entry_name(entry: ElementTree.Element) -> str:
        return unquote_plus(
            entry.findtext("{*}Key") or entry.findtext("{*}Prefix")
        ).removeprefix(prefix)

    def to_file_info(name: str, entry: ElementTree.Element) -> FileInfo:
        if name.endswith("/"):
            return FileInfo(f"{bucket}/{prefix}{name[:-1]}", FileType.Directory)
        last_modified = datetime.fromisoformat(entry.findtext("{*}LastModified"))
        return FileInfo(
            f"{bucket}/{prefix}{name}",
            FileType.File,
            size=int(entry.findtext("{*}Size")),
            mtime=last_modified,
        )

    while True:
        query_string = urlencode(sorted(params.items()), quote_via=quote)
        headers = signed_headers(
            host, path, query_string, region, options, datetime.now(UTC)
        )
        page = _fetch_with_retries(
            urllib.request.Request(
                f"{options['scheme']}://{host}{path}?{query_string}", headers=headers
            )
        )
        entries = {
            get_entry_name(entry): entry
            for tag in ("{*}Contents", "{*}CommonPrefixes")
            for entry in page.findall(tag)
        }
        names_in_range = [name for name in entries if end_at is None or name <= end_at]
        yield [
            to_file_info(name, entries[name])
            for name in names_in_range
            if name > start_after and name != "/"
        ]
        if len(names_in_range) < len(entries) or not (
            token := page.findtext("{*}NextContinuationToken")
        ):
            return
        params["continuation-token"] = token


def signed_headers(
    host: str,
    path: str,
    query_string: str,
    region: str,
    options: Mapping[str, Any],
    now: datetime,
) -> dict[str, str]:
    """Return the AWS Signature Version 4 headers for a GET request, or an empty dict for anonymous access."""
    if "secret_key" not in options:
        return {}
    timestamp = f"{now:%Y%m%dT%H%M%SZ}"
    scope = f"{now:%Y%m%d}/{region}/s3/aws4_request"
    headers = {
        "host": host,
        "x-amz-content-sha256": _EMPTY_PAYLOAD_SHA256,
        "x-amz-date": timestamp,
    }
    if "session_token" in options:
        headers["x-amz-security-token"] = options["session_token"]
    header_names = ";".join(headers)
    canonical_request = "\n".join(
        [
            "GET",
            path,
            query_string,
            *map(":".join, headers.items()),
            "",
            header_names,
            _EMPTY_PAYLOAD_SHA256,
        ]
    )
    string_to_sign = "\n".join(
        [
            "AWS4-HMAC-SHA256",
            timestamp,
            scope,
            hashlib.sha256(canonical_request.encode()).hexdigest(),
        ]
    )
    signature = f"AWS4{options['secret_key']}".encode()
    for message in (*scope.split("/"), string_to_sign):
        signature = hmac.digest(signature, message.encode(), "sha256")
    auth_params = f"Credential={options['access_key']}/{scope},SignedHeaders={header_names},Signature={signature.hex()}"
    return {**headers, "authorization": f"AWS4-HMAC-SHA256 {auth_params}"}


def _fetch_with_retries(request: urllib.request.Request) -> ElementTree.Element:
    """Fetch an XML response, retrying server and network errors because a task retry would restart the listing."""
    retry_delays = iter(_RETRY_DELAYS_SECONDS)
    while True:
        try:
            with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
                return ElementTree.parse(response).getroot()
        except OSError as error:
            is_non_retryable = (
                isinstance(error, urllib.error.HTTPError) and error.code < 500
            )
            if is_non_retryable or (delay := next(retry_delays, None)) is None:
                raise
            time.sleep(delay)
