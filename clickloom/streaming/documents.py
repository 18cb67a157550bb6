"""Write a stream of JSON documents to a search index."""

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import closing
from typing import Protocol

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.user_functions import for_each_partition
from clickloom.sources.storage import StoragePath
from clickloom.sources.tables import from_rows
from clickloom.streaming.job import StreamJob

DOCUMENT_SCHEMA = "document_id string, document string"
# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Resolves a Hadoop URI to a PyArrow file system and a path within it.
Connect = Callable[[str], tuple[fs.FileSystem, str]]


class DocumentWriter(Protocol):
    def write(self, documents: Mapping[str, str]) -> None:
        """Index documents by ID. After a failure, an ID may be retried with the same document."""

    def close(self) -> None:
        """Flush and release the connection."""


def start_indexing(
    job: StreamJob, documents_df: DataFrame, open_writer: Callable[[], DocumentWriter]
) -> StreamingQuery:
    """Start a query that calls :func:`index_documents` on each micro-batch."""
    return job.start(
        documents_df, lambda batch: index_documents(batch.rows, open_writer)
    )


def index_documents(
    documents_df: DataFrame, open_writer: Callable[[], DocumentWriter]
) -> None:
    """Bulk-write ``document_id, document`` rows using one writer per partition."""

    def write_batch(writer: DocumentWriter, batch: pa.RecordBatch) -> None:
        writer.write(
            dict(zip(batch["document_id"].to_pylist(), batch["document"].to_pylist()))
        )

    for_each_partition(
        documents_df.select("document_id", "document"),
        write_batch,
        lambda: closing(open_writer()),
    )


def bulk_request(index: str, documents: Mapping[str, str]) -> str:
    """Build a ``_bulk`` request body for Elasticsearch or OpenSearch writers."""
    return "".join(
        f"{json.dumps({'index': {'_index': index, '_id': document_id}})}\n{document}\n"
        for document_id, document in documents.items()
    )


def arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI using credentials from the task's environment. This is the default :data:`Connect`."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


class FolderIndex:
    """A file-backed substitute for a search index, with one document per ID.

    Tasks write to it through PyArrow. Pass ``connect`` for storage that needs custom configuration.
    """

    def __init__(
        self, spark: SparkSession, folder: str, connect: Connect = arrow_file_system
    ):
        self.folder = folder
        self._uri = StoragePath(spark, folder).uri()
        self._connect = connect

    def open_writer(self) -> DocumentWriter:
        return _FolderWriter(*self._connect(self._uri))

    def read(self, spark: SparkSession) -> DataFrame:
        if not StoragePath(spark, self.folder).exists():
            return from_rows(spark, [], DOCUMENT_SCHEMA)
        return spark.read.schema(DOCUMENT_SCHEMA).parquet(self.folder).distinct()


class _FolderWriter:
    """Writes one Parquet file under a temporary name that Spark ignores, and renames it on close."""

    def __init__(self, file_system: fs.FileSystem, folder: str):
        self._files = file_system
        self._files.create_dir(folder)
        file_name = f"{uuid.uuid4().hex}.parquet"
        self._draft = f"{folder}/_{file_name}"
        self._final = f"{folder}/{file_name}"
        self._schema = pa.schema({"document_id": pa.string(), "document": pa.string()})
        self._writer = parquet.ParquetWriter(self._draft, self._schema, self._files)

    def write(self, documents: Mapping[str, str]) -> None:
        self._writer.write_table(
            pa.table([list(documents), list(documents.values())], self._schema)
        )

    def close(self) -> None:
        self._writer.close()
        self._files.move(self._draft, self._final)
