"""Executor-side file access using the session's Hadoop configuration.

Python tasks can't call Hadoop file systems, so they use Arrow's instead. Endpoint and credential
settings are read when a job is planned and serialized with its tasks.
"""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from pagemill import folders

_LOCATION_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)

# Maps Hadoop S3A settings to Arrow S3FileSystem arguments.
_S3_ARGUMENTS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SWITCHES = (
    "connection.ssl.enabled",
    "path.style.access",
    "aws.credentials.provider",
)

_RELEVANT_SETTINGS = (
    rf"^(fs\.s3a\.(bucket\..+\.)?({'|'.join([*_S3_ARGUMENTS, *_S3_SWITCHES])})$"
    r"|fs\.viewfs\.mounttable\.|fs\.azure\.account\.key\.|fs\.gs\.project\.id$"
    r"|dfs\.(nameservices|ha\.namenodes|namenode\.(rpc-address|kerberos)|client\.|data\.transfer)"
    r"|hadoop\.(security\.authentication|rpc\.protection)$)"
)

Settings = Mapping[str, str]


def _connect_local(_settings: Settings, _authority: str) -> tuple[fs.FileSystem, str]:
    return fs.LocalFileSystem(), ""


def _connect_hdfs(settings: Settings, authority: str) -> tuple[fs.FileSystem, str]:
    host, _, port = authority.partition(":")
    return (
        fs.HadoopFileSystem(
            host or "default", int(port or 0), extra_conf=dict(settings)
        ),
        "",
    )


def _connect_s3(settings: Settings, bucket: str) -> tuple[fs.FileSystem, str]:
    def get_setting(name: str) -> str:
        return settings.get(f"fs.s3a.bucket.{bucket}.{name}") or settings.get(
            f"fs.s3a.{name}", ""
        )

    kwargs = {
        argument: get_setting(name)
        for name, argument in _S3_ARGUMENTS.items()
        if get_setting(name)
    }
    ssl_enabled, path_style_access, provider = (
        get_setting(name).strip().lower() for name in _S3_SWITCHES
    )
    if provider.endswith(".anonymousawscredentialsprovider") and "," not in provider:
        kwargs = {
            name: kwargs[name]
            for name in kwargs.keys() & {"endpoint_override", "region"}
        }
        kwargs["anonymous"] = True
    if "endpoint_override" in kwargs:
        kwargs["force_virtual_addressing"] = path_style_access != "true"
    return (
        fs.S3FileSystem(scheme="http" if ssl_enabled == "false" else "https", **kwargs),
        bucket,
    )


def _connect_azure(settings: Settings, authority: str) -> tuple[fs.FileSystem, str]:
    container, _, host = authority.partition("@")
    key = settings.get(f"fs.azure.account.key.{host}")
    return fs.AzureFileSystem(host.partition(".")[0], account_key=key), container


def _connect_gcs(settings: Settings, bucket: str) -> tuple[fs.FileSystem, str]:
    return fs.GcsFileSystem(project_id=settings.get("fs.gs.project.id")), bucket


# Maps each URI scheme to a factory that returns the file system and path prefix for an authority.
_CONNECTORS: dict[str, Callable[[Settings, str], tuple[fs.FileSystem, str]]] = {
    "file": _connect_local,
    "hdfs": _connect_hdfs,
    "s3": _connect_s3,
    "s3a": _connect_s3,
    "abfs": _connect_azure,
    "abfss": _connect_azure,
    "gs": _connect_gcs,
}


@dataclass(frozen=True)
class Storage:
    """Opens files by location: a fully qualified Hadoop path that is not percent-encoded."""

    settings: Settings = field(repr=False)
    _connections: dict[tuple[str, str], tuple[fs.FileSystem, str]] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        hadoop_settings = folders.get_hadoop_conf(spark).getValByRegex(
            _RELEVANT_SETTINGS
        )
        # Serialize to JSON to fetch all settings in one JVM call instead of several calls per setting.
        to_json = getattr(
            spark._jvm, "com.fasterxml.jackson.databind.ObjectMapper"
        )().writeValueAsString
        return cls(json.loads(to_json(hadoop_settings)))

    def require_supported(self, path: str) -> None:
        """Fail if a path names a file system that tasks can't open. Nothing is contacted."""
        if _LOCATION_PATTERN.fullmatch(path):
            self._resolve(path)

    def connect(self, location: str) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and path for a location."""
        scheme, authority, path = self._resolve(location)
        if (scheme, authority) not in self._connections:
            self._connections[scheme, authority] = _CONNECTORS[scheme](
                self.settings, authority
            )
        file_system, prefix = self._connections[scheme, authority]
        return file_system, prefix + path

    def open(self, location: str, missing_ok: bool = False) -> pa.NativeFile:
        """Open a file for reading. With `missing_ok`, a missing file is treated as empty."""
        file_system, path = self.connect(location)
        try:
            return file_system.open_input_file(path)
        except FileNotFoundError:
            if missing_ok:
                return pa.BufferReader(b"")
            raise

    def _resolve(self, location: str) -> tuple[str, str, str]:
        """Return the scheme, authority and path of a location, resolving any ViewFS mounts."""
        scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups("")
        if scheme in _CONNECTORS:
            return scheme, authority, path
        if scheme != "viewfs":
            raise ValueError(
                f"tasks can't open {location}: the file system must be viewfs, {', '.join(_CONNECTORS)}"
            )
        table = f"fs.viewfs.mounttable.{authority or 'default'}"
        mount = path
        while mount and f"{table}.link.{mount}" not in self.settings:
            mount = mount.rpartition("/")[0]
        target = self.settings.get(
            f"{table}.link.{mount}" if mount else f"{table}.linkFallback"
        )
        if target is None:
            raise ValueError(
                f"tasks can't open {location}: it lies under no link of {table}"
            )
        return self._resolve(unquote(target).rstrip("/") + path[len(mount) :])


def resolve_task_location(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path for use in tasks. Fail fast if its file system is unsupported."""
    storage = Storage.of(spark)
    storage.require_supported(path)
    location = folders.qualify_path(spark, path)
    storage.require_supported(location)
    return location
