"""A Spark data source that fetches JSON documents by URL, one partition per URL.

Executors do the fetching, so many documents load in parallel and nothing passes
through the Spark driver. A response other than 2xx fails the task with its
status code. A document may be a list of records or a mapping of column name to
values (a column-oriented table); nested ``{"index": value}`` columns are accepted too.
"""

from __future__ import annotations

import json
import sys
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

FORMAT_NAME = "cardflow_http_json"


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


def fetch_document(url: str, timeout: float = 60.0):
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None)
        if status is not None and not 200 <= status < 300:
            raise IOError(f"fetching {url} failed with status {status}")
        return json.loads(resp.read().decode("utf-8"))


def document_records(doc) -> list[dict]:
    """Rows of a JSON document: a list of objects, or an object of columns."""
    if isinstance(doc, list):
        for place, record in enumerate(doc):
            if not isinstance(record, dict):
                raise ValueError(f"element {place} of the JSON document is not an object")
        return doc
    if isinstance(doc, dict):
        columns = {k: (list(v.values()) if isinstance(v, dict) else list(v)) for k, v in doc.items()}
        n = max((len(v) for v in columns.values()), default=0)
        return [{k: (v[i] if i < len(v) else None) for k, v in columns.items()} for i in range(n)]
    raise ValueError("JSON document is neither a list of records nor a table of columns")


def _convert(value, type_name: str):
    if value is None:
        return None
    if type_name == "string":
        return value if isinstance(value, str) else json.dumps(value) if isinstance(value, (dict, list)) else str(value)
    if type_name in ("bigint", "int", "integer", "long"):
        try:
            return int(value)
        except (TypeError, ValueError):
            return None
    if type_name == "double":
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    if type_name == "boolean":
        return bool(value)
    return value


class _Reader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.urls = [u for u in options.get("urls", "").split("\n") if u.strip()]

    def partitions(self):
        return [_UrlPartition(u.strip()) for u in self.urls]

    def read(self, partition):
        names = [(f.name, f.dataType.simpleString()) for f in self.schema.fields]
        for record in document_records(fetch_document(partition.url)):
            yield tuple(_convert(record.get(n), t) for n, t in names)


class HttpJsonDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self):
        raise ValueError("the HTTP JSON source needs an explicit schema")

    def reader(self, schema: StructType):
        return _Reader(schema, self.options)


def document_fields(spark: SparkSession, urls: list[str]) -> list[str]:
    """Names of all fields in the JSON documents at ``urls``, sorted. The documents are read on the executors."""
    def names(batches):
        for batch in batches:
            found = {name for url in batch["url"] for record in document_records(fetch_document(url)) for name in record}
            yield pd.DataFrame({"name": sorted(found)})

    places = spark.createDataFrame([(url,) for url in urls], "url string").repartition(max(1, len(urls)))
    return sorted(r.name for r in places.mapInPandas(names, "name string").distinct().collect())


def read_http_json(spark: SparkSession, urls: list[str], schema: StructType | str) -> DataFrame:
    """Fetch every URL on the executors and return their records as one DataFrame."""
    if not urls:
        raise ValueError("no URL given")
    # Executors get this module's code with the source, so they need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(HttpJsonDataSource)
    return spark.read.format(FORMAT_NAME).schema(schema).option("urls", "\n".join(urls)).load()
