"""WARC records (ISO 28500) as bytes, and the files that tasks keep them in."""

import posixpath
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO, Self
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_NEWLINE = b"\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_MAX_LINE_BYTES = 1 << 20


@dataclass
class Record:
    """The ``head`` of a record, from its version line to its blank line, and its content ``block``."""

    head: bytes
    block: bytes = b""

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> Self:
        """A record with the fields that are not None, and the length of its block."""
        fields = {**fields, "Content-Length": len(block)}
        lines = [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
            "",
            "",
        ]
        return cls("\r\n".join(lines).encode(), block)

    @cached_property
    def fields(self) -> dict[str, str]:
        """The header fields by their names in lower case."""
        lines = (
            _FOLD.sub(" ", self.head.decode(errors="replace")).strip().split("\n")[1:]
        )
        return {
            name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }

    @property
    def payload_start(self) -> int:
        """Where the HTTP headers in the block end, if it has any."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return 0
        blank = _BLANK_LINE.search(self.block)
        return blank.end() if blank else len(self.block)

    def __bytes__(self) -> bytes:
        return b"".join([self.head, self.block, _NEWLINE, _NEWLINE])


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated archive, one at a time. Raises ValueError where it is no WARC or is cut short."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        record = Record(b"".join(lines))
        length = record.fields.get("content-length", "")
        if not (lines[-1] and length.isdigit()):
            raise ValueError("a WARC header is cut short or states no length")
        record.block = stream.read(int(length))
        if len(record.block) < int(length):
            raise ValueError("a WARC record is cut short")
        yield record


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for reading at any offset."""
    files, path = _resolve_filesystem(uri)
    return files.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own when it is whole. A repeated task replaces it."""
    files, path = _resolve_filesystem(uri)
    hidden = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.partial")
    with files.open_output_stream(
        hidden, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(hidden, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
