"""Addresses of stored files, translated for the executors that decode them."""

from __future__ import annotations

import pytest
from pyarrow import fs

from lendscope.sources.stores import arrow_address, open_stored, store_settings

REGION = {"region": "eu-west-1"}


@pytest.mark.parametrize("path, address, inner, store, root", [
    ("s3a://bucket/a b/%20c.zip", "s3://bucket?region=eu-west-1", "a b/%20c.zip", fs.S3FileSystem, "bucket"),
    ("s3n://bucket/x.zip", "s3://bucket?region=eu-west-1", "x.zip", fs.S3FileSystem, "bucket"),
    ("wasbs://c@acc.blob.core.windows.net/d/x.shp", "abfss://c@acc.dfs.core.windows.net", "d/x.shp", fs.AzureFileSystem, "c/"),
    ("wasb://c@acc.blob.core.windows.net/x.shp", "abfs://c@acc.dfs.core.windows.net", "x.shp", fs.AzureFileSystem, "c/"),
    ("abfss://c@acc.dfs.core.windows.net/x.shp", "abfss://c@acc.dfs.core.windows.net", "x.shp", fs.AzureFileSystem, "c/"),
    ("gs://bucket/d/x.zip", "gs://bucket", "d/x.zip", fs.GcsFileSystem, "bucket")])
def test_object_stores(path, address, inner, store, root):
    assert arrow_address(path, REGION) == (address, inner)
    found, at = fs.FileSystem.from_uri(address)
    assert isinstance(found, store) and at == root


def test_other_addresses(tmp_path):
    assert arrow_address("hdfs://name:8020/d/x.zip") == ("hdfs://name:8020", "d/x.zip")
    assert arrow_address("dbfs:/d/x.zip") == ("", "/dbfs/d/x.zip")
    for path in ("file:/a/b:c.zip", "file:///a/b:c.zip", "/a/b:c.zip"):
        assert arrow_address(path) == ("", "/a/b:c.zip")
    (tmp_path / "a b%20c").write_text("text")
    for start in ("file:", "file://", ""):
        assert open_stored(f"{start}{tmp_path}/a b%20c").read() == b"text"


def test_settings_of_the_session(spark):
    assert store_settings(spark) == {}
    spark.conf.set("spark.hadoop.fs.s3a.endpoint", "http://store.example:9000")
    try:
        settings = store_settings(spark)
        assert settings == {"endpoint_override": "store.example:9000", "scheme": "http"}
        address, _ = arrow_address("s3a://bucket/x.zip", settings | REGION)
        assert isinstance(fs.FileSystem.from_uri(address)[0], fs.S3FileSystem)
    finally:
        spark.conf.unset("spark.hadoop.fs.s3a.endpoint")
