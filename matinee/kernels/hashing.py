"""Hash files of any size in constant memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_BLOCK_BYTES = 8 << 20


def _sha256(location: str) -> str:
    # Hadoop paths are not percent-encoded and use the s3a:// scheme for S3.
    filesystem, path = FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_BLOCK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``digest`` column with the hex SHA-256 of the file at each ``path``."""
    for batch in batches:
        yield batch.append_column(
            "digest", pa.array(map(_sha256, batch["path"].to_pylist()), pa.string())
        )
