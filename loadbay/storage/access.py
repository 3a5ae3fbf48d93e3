"""Translate the session's Hadoop configuration into PyArrow filesystem options."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow.fs
from pyspark.sql import SparkSession

from loadbay.errors import UnsupportedFileSystemError
from loadbay.storage.paths import get_hadoop_conf

S3_SCHEMES = ("s3", "s3a", "s3n")
AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")

# Signing region for requests to a custom endpoint when no region is configured.
_S3_DEFAULT_REGION = "us-east-1"

# Map each PyArrow option to its Hadoop config key suffixes, with current names before legacy ones.
_S3_CREDENTIAL_SETTINGS = {
    "access_key": ("access.key", "awsAccessKeyId"),
    "secret_key": ("secret.key", "awsSecretAccessKey"),
    "session_token": ("session.token",),
}
_S3_ROLE_SETTINGS = {
    "role_arn": ("assumed.role.arn",),
    "session_name": ("assumed.role.session.name",),
    "external_id": ("assumed.role.external.id",),
}
_S3_ENDPOINT_SETTINGS = {
    "endpoint_override": ("endpoint",),
    "region": ("endpoint.region",),
}
_S3_PROXY_SETTINGS = {
    part: (f"proxy.{part}",) for part in ("host", "port", "username", "password")
}
_S3_CONNECTION_SETTINGS = {
    "provider": ("aws.credentials.provider",),
    "ssl": ("connection.ssl.enabled",),
    "path_style": ("path.style.access",),
}
_GCS_SETTINGS = {
    "project_id": ("project.id",),
    "target_service_account": ("auth.impersonation.service.account",),
    "url": ("storage.root.url",),
    "auth": ("auth.type",),
}
_AZURE_SETTINGS = {
    "account_key": ("account.key",),
    "sas_token": ("sas.fixed.token",),
    "client_id": ("account.oauth2.client.id",),
    "client_secret": ("account.oauth2.client.secret",),
    "login": ("account.oauth2.client.endpoint",),
}

# Config key prefixes an HDFS client needs for NameNode discovery and authentication.
_HDFS_PREFIXES = ("dfs.", "hadoop.security.", "hadoop.rpc.")


def split_uri(uri: str) -> tuple[str, str, str]:
    """Return the scheme, authority and path. Hadoop doesn't escape paths, so ``?``, ``#`` and ``%`` are literal."""
    return re.fullmatch(r"(?s)(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(.*)", uri).groups(
        ""
    )


def get_storage_options(spark: SparkSession, uri: str) -> dict[str, Any]:
    """Return the options :func:`open_filesystem` needs to access ``uri`` with the session's configuration.

    Per-bucket and per-account settings override global ones, and secrets may come from Hadoop
    credential providers. Options the session doesn't set fall back to each node's environment.
    """
    scheme, authority, _ = split_uri(uri)
    if scheme == "file":
        return {}
    hadoop_conf = get_hadoop_conf(spark)
    if scheme in S3_SCHEMES:
        return _s3_options(
            hadoop_conf,
            [f"fs.s3a.bucket.{authority}.{{}}", f"fs.{scheme}.{{}}", "fs.s3a.{}"],
        )
    if scheme == "gs":
        return _gcs_options(hadoop_conf)
    if scheme in AZURE_SCHEMES:
        return _azure_options(hadoop_conf, authority.rpartition("@")[2])
    if scheme == "hdfs":
        prefixed_props = (
            (prefix, hadoop_conf.getPropsWithPrefix(prefix))
            for prefix in _HDFS_PREFIXES
        )
        return {
            "extra_conf": {
                prefix + name: value
                for prefix, props in prefixed_props
                for name, value in props.items()
            }
        }
    raise UnsupportedFileSystemError(f"tasks have no file system for {uri}")


def open_filesystem(
    uri: str, options: Mapping[str, Any]
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem for ``uri`` and the path within that filesystem."""
    scheme, authority, path = split_uri(uri)
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    if scheme == "hdfs":
        host, _, port = authority.partition(":")
        return (
            pyarrow.fs.HadoopFileSystem(f"hdfs://{host}", int(port or 0), **options),
            path,
        )
    if scheme in AZURE_SCHEMES:
        return pyarrow.fs.AzureFileSystem(**options), authority.partition("@")[0] + path
    if scheme == "gs":
        return pyarrow.fs.GcsFileSystem(**options), authority + path
    if not options.keys() & _S3_ENDPOINT_SETTINGS:
        options = {**options, "region": pyarrow.fs.resolve_s3_region(authority)}
    return (
        pyarrow.fs.S3FileSystem(**{"region": _S3_DEFAULT_REGION, **options}),
        authority + path,
    )


def _s3_options(hadoop_conf, key_templates: Sequence[str]) -> dict[str, Any]:
    options, connection, proxy = (
        _resolve_options(hadoop_conf, key_templates, option_suffixes)
        for option_suffixes in (
            _S3_ENDPOINT_SETTINGS,
            _S3_CONNECTION_SETTINGS,
            _S3_PROXY_SETTINGS,
        )
    )
    provider = connection.get("provider", "").split(",")[0]
    if "Anonymous" in provider:
        options["anonymous"] = True
    else:
        options |= _resolve_options(
            hadoop_conf,
            key_templates,
            _S3_ROLE_SETTINGS if "AssumedRole" in provider else _S3_CREDENTIAL_SETTINGS,
        )
    options["scheme"] = (
        "http" if connection.get("ssl", "").lower() == "false" else "https"
    )
    if "endpoint_override" in options:
        options |= _endpoint_options(options["endpoint_override"])
        options["force_virtual_addressing"] = (
            connection.get("path_style", "").lower() != "true"
        )
    if "host" in proxy:
        options["proxy_options"] = {
            **proxy,
            "scheme": "http",
            "port": int(proxy.get("port", 80)),
        }
    return options


def _gcs_options(hadoop_conf) -> dict[str, Any]:
    options = _resolve_options(hadoop_conf, ["fs.gs.{}"], _GCS_SETTINGS)
    if options.pop("auth", None) == "UNAUTHENTICATED":
        options["anonymous"] = True
    if url := options.pop("url", None):
        options |= _endpoint_options(url)
    return options


def _azure_options(hadoop_conf, host: str) -> dict[str, Any]:
    options = _resolve_options(
        hadoop_conf, [f"fs.azure.{{}}.{host}", "fs.azure.{}"], _AZURE_SETTINGS
    )
    if oauth_endpoint := options.pop("login", None):
        options["tenant_id"] = split_uri(oauth_endpoint)[2].split("/")[1]
    account, _, endpoint_suffix = host.split(".", 2)
    authorities = {
        f"{service}_storage_authority": f".{service}.{endpoint_suffix}"
        for service in ("blob", "dfs")
    }
    return {"account_name": account, **authorities, **options}


def _endpoint_options(endpoint: str) -> dict[str, str]:
    scheme, _, host = endpoint.rstrip("/").rpartition("://")
    return {"endpoint_override": host} | ({"scheme": scheme} if scheme else {})


def _resolve_options(
    hadoop_conf,
    key_templates: Sequence[str],
    option_suffixes: Mapping[str, Sequence[str]],
) -> dict[str, Any]:
    """Return the options set in the Hadoop configuration, trying ``key_templates`` in order."""

    def get_first_value(suffixes: Sequence[str]) -> str | None:
        # getPassword falls back to the plain configuration when no credential provider has the key.
        values = (
            hadoop_conf.getPassword(template.format(suffix))
            for template in key_templates
            for suffix in suffixes
        )
        return next(("".join(value).strip() for value in values if value), None)

    return {
        option: value
        for option, suffixes in option_suffixes.items()
        if (value := get_first_value(suffixes))
    }
