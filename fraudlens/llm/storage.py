"""Files of our own formats on any store that pyarrow can reach.

Spark tasks write such files under the shared work folder. A file appears under
its final name only when complete, so a task that is retried or runs twice
leaves one whole copy.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    if "://" in uri or uri.startswith("file:"):
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:"):]
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


@contextmanager
def new_file(uri: str):
    """A binary stream whose content is moved to ``uri`` once it is complete."""
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(unfinished, compression=None) as out:
        yield out
    store.move(unfinished, path)


def open_file(uri: str):
    """A seekable binary reader."""
    store, path = locate(uri)
    return store.open_input_file(path)
