"""Files of any store that Spark reads, opened on the executors.

Archives and shapefiles are decoded in Python, which reads them through Arrow. Arrow
knows the stores under other addresses than Spark's connectors do, and takes settings
such as another endpoint from the address. ``arrow_address`` translates both.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlencode

from pyspark.sql import SparkSession

#: Settings of Spark's S3 connector and the parameters of an address that say the same.
S3_SETTINGS = {"spark.hadoop.fs.s3a.endpoint.region": "region", "spark.hadoop.fs.s3a.endpoint": "endpoint_override"}


def store_settings(spark: SparkSession) -> dict[str, str]:
    """The session's settings that executors need to reach the store."""
    found = {name: spark.conf.get(key, None) for key, name in S3_SETTINGS.items()}
    endpoint = found["endpoint_override"] or ""
    if "://" in endpoint:
        found["scheme"], found["endpoint_override"] = endpoint.split("://", 1)
    return {name: value for name, value in found.items() if value}


def arrow_address(path: str, settings: Mapping[str, str] | None = None) -> tuple[str, str]:
    """The address under which Arrow finds the store of a file that Spark lists as
    ``path``, and the file's path in it. Local files have an empty address."""
    scheme, rest = path.split(":", 1) if ":" in path.split("/")[0] else ("file", path)
    host, _, inner = rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    if scheme == "file":
        return "", "/" + inner
    if scheme == "dbfs":  # mounted on every node
        return "", "/dbfs/" + inner
    if scheme in ("s3", "s3a", "s3n"):
        return f"s3://{host}" + (f"?{urlencode(settings)}" if settings else ""), inner
    if scheme in ("wasb", "wasbs"):
        return f"{scheme.replace('wasb', 'abfs')}://{host.replace('.blob.', '.dfs.')}", inner
    return f"{scheme}://{host}", inner


def open_stored(path: str, settings: Mapping[str, str] | None = None):
    """A file that Spark lists as ``path``, open for reading at any position."""
    from pyarrow import fs
    address, inner = arrow_address(path, settings)
    if not address:
        return fs.LocalFileSystem().open_input_file(inner)
    filesystem, root = fs.FileSystem.from_uri(address)
    return filesystem.open_input_file(f"{root.rstrip('/')}/{inner}")
