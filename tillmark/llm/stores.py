"""Read and write binary files on shared storage from the executors' Python workers."""

import uuid

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path. Locally mounted files are memory-mapped."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def write_arrow(uri: str, table: pa.Table, compression: str | None = None) -> None:
    """Write an Arrow IPC file atomically, so that duplicate task attempts are safe."""
    filesystem, path = locate(uri)
    tmp_path = f"{path}.pending-{uuid.uuid4().hex}"
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with filesystem.open_output_stream(tmp_path) as out, pa.ipc.new_file(
        out, table.schema, options=options
    ) as writer:
        writer.write_table(table)
    filesystem.move(tmp_path, path)


def read_arrow(uri: str) -> pa.Table:
    """Read an Arrow IPC file. If it is uncompressed and can be memory-mapped, pages are loaded only on access."""
    filesystem, path = locate(uri)
    with filesystem.open_input_file(path) as file:
        return pa.ipc.open_file(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
