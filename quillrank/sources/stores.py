"""Open an Arrow file system in a Python task from a Hadoop URI and the session's Hadoop configuration.

Local files and S3 use native Arrow clients. All other stores, and S3 with Hadoop-only authentication
methods, go through ``libhdfs``, which loads the same Hadoop connector that Spark uses.
"""

import re
import sys

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop S3 config keys (without their prefix) to Arrow argument names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_HADOOP_ONLY_OPTIONS = (
    "assumed.role.arn",
    "security.credential.provider.path",
    "proxy.host",
    "encryption.key",
)
_SUPPORTED_PROVIDER_PATTERN = re.compile(
    r"\.(Simple|Temporary|Anonymous|Environment|IAMInstance|InstanceProfile|Default)\w+"
)


def open_store(uri, settings):
    """Return the Arrow file system for ``uri`` and the path within it."""
    class_name, options, path = describe_store(uri, settings)
    return getattr(fs, class_name)(**options), path


def describe_store(uri, settings):
    """Return the Arrow file system class name, constructor arguments and path for ``uri``."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return "LocalFileSystem", {}, path
    if scheme in ("s3", "s3a", "s3n") and (options := _s3_options(authority, settings)):
        return "S3FileSystem", options, authority + path
    hadoop_conf = {**settings, "fs.defaultFS": f"{scheme}://{authority}/"}
    return (
        "HadoopFileSystem",
        {"host": "default", "port": 0, "extra_conf": hadoop_conf},
        path,
    )


def _s3_options(bucket, settings):
    """Return Arrow S3 arguments, or None if Arrow does not support the settings. Per-bucket values take precedence."""

    def get_conf(name, default=""):
        return settings.get(
            f"fs.s3a.bucket.{bucket}.{name}", settings.get(f"fs.s3a.{name}", default)
        ).strip()

    providers = re.findall(r"[\w.$]+", get_conf("aws.credentials.provider"))
    has_key_store = settings.get("hadoop.security.credential.provider.path")
    if (
        has_key_store
        or any(map(get_conf, _HADOOP_ONLY_OPTIONS))
        or not all(map(_SUPPORTED_PROVIDER_PATTERN.search, providers))
    ):
        return None
    options = {
        arrow_arg: get_conf(name)
        for name, arrow_arg in _S3_OPTIONS.items()
        if get_conf(name)
    }
    return options | {
        "scheme": "http" if get_conf("connection.ssl.enabled") == "false" else "https",
        "anonymous": any("Anonymous" in provider for provider in providers[:1]),
        "force_virtual_addressing": "endpoint_override" in options
        and get_conf("path.style.access") != "true",
    }
