"""Split a large feed document into standalone XML chunks that tasks can parse in parallel.

Each ``</Item>`` is a candidate split point, but it may be inside a comment or close a nested item.
A split is valid if and only if closing ``Items`` and the root there gives a well-formed document.
That check builds no tree and takes a small fraction of the time needed to parse the items. The
document is streamed, so it can be any size.
"""

import codecs
import io
import re
from collections.abc import Collection, Iterable, Iterator
from xml.parsers import expat

import pyarrow as pa
import pyarrow.compute as pc

from jewelcase.sources import feed_xml
from jewelcase.sources.feed_xml import DOCUMENT_COLUMN, PARSE_ERRORS, ROOT_TAG
from jewelcase.sources.folders import resolve_task_file_system

CHUNK_COLUMN = "piece_no"
# Column with the URI of a file that the task must stream because its content is not in the row.
LOCATION = "location"
MAX_CONSECUTIVE_ATTEMPTS = 6
READ_BYTES = 1 << 20

# Two-byte prefixes that identify a UTF-16 document.
_UTF16_ENCODINGS_BY_PREFIX = {
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}
_OPENING_TAGS = f"<{ROOT_TAG}><Items>".encode()
_CLOSING_TAGS = f"</Items></{ROOT_TAG}>".encode()
_ITEM_END_PATTERN = re.compile(rb"</Item\s*>")


def parse_or_cut(
    batches: Iterable[pa.RecordBatch], fields: Collection[str], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Parse regular files with ``split_documents`` and split ``is_large`` files into chunks.

    Each chunk is a row with the last two columns, ``CHUNK_COLUMN`` and ``DOCUMENT_COLUMN``, set.
    """

    def with_chunk_columns(
        rows: pa.RecordBatch, chunk_no: int | None = None, chunk: bytes | None = None
    ):
        numbered_batch = rows.append_column(
            CHUNK_COLUMN, pa.array([chunk_no] * len(rows), pa.int32())
        )
        return numbered_batch.append_column(
            DOCUMENT_COLUMN, pa.array([chunk] * len(rows), pa.string())
        )

    for batch in batches:
        is_large = batch["is_large"].fill_null(False)
        regular_files = (
            batch.filter(pc.invert(is_large)) if is_large.true_count else batch
        )
        yield from map(
            with_chunk_columns, feed_xml.split_documents([regular_files], fields)
        )
        for row_index in pc.indices_nonzero(is_large).to_pylist():
            file_row = batch.slice(row_index, 1)
            error, root_offset = validate_document(file_row)
            placeholder = feed_xml.to_batch(
                file_row.drop_columns([DOCUMENT_COLUMN]),
                [feed_xml.placeholder_row(error)],
            )
            if error:
                yield with_chunk_columns(placeholder)
                continue
            for chunk_no, chunk in enumerate(
                cut(iter_utf8_bytes(file_row), root_offset, piece_bytes)
            ):
                yield with_chunk_columns(placeholder, chunk_no, chunk)


def iter_utf8_bytes(file_row: pa.RecordBatch) -> Iterator[bytes]:
    """Yield a row's document, whether inline or in a file, as blocks transcoded to UTF-8."""
    document = file_row[DOCUMENT_COLUMN][0]
    if LOCATION in file_row.schema.names and (
        location := file_row[LOCATION][0].as_py()
    ):
        file_system, path = resolve_task_file_system(location)
        stream = file_system.open_input_stream(path, compression=None)
    else:
        stream = pa.BufferReader(document.as_buffer() if document.is_valid else b"")
    with stream:
        block = stream.read(READ_BYTES)
        encoding = (
            "utf-8"
            if isinstance(document, pa.StringScalar)
            else _detect_encoding(block)
        )
        decoder = codecs.getincrementaldecoder(encoding)()
        while block:
            yield decoder.decode(block).encode()
            block = stream.read(READ_BYTES)
        yield decoder.decode(b"", final=True).encode()


def validate_document(file_row: pa.RecordBatch) -> tuple[str | None, int]:
    """Return the document's error code (``None`` if valid) and its root element's byte offset."""
    parser = expat.ParserCreate("utf-8")
    root_offsets = {}

    def record_root_offset(name: str, attributes: dict) -> None:
        root_offsets[name] = parser.CurrentByteIndex
        parser.StartElementHandler = None

    parser.StartElementHandler = record_root_offset
    try:
        for block in iter_utf8_bytes(file_row):
            parser.Parse(block, False)
        parser.Parse(b"", True)
    except pa.ArrowException:
        # A failure to access the file does not mean that its content is malformed.
        raise
    except PARSE_ERRORS:
        return "malformed", 0
    return (
        (None, root_offsets[ROOT_TAG])
        if ROOT_TAG in root_offsets
        else ("wrong_root", 0)
    )


def cut(blocks: Iterable[bytes], root_offset: int, piece_bytes: int) -> Iterator[bytes]:
    """Split a valid document into chunks of about ``piece_bytes``, buffering roughly one chunk."""
    buffer = bytearray()
    header = b""
    search_offset = piece_bytes
    attempts = 0
    for block in blocks:
        buffer += block
        while match := _ITEM_END_PATTERN.search(buffer, search_offset):
            search_offset = match.end()
            attempts = attempts + 1
            chunk = header + buffer[:search_offset] + _CLOSING_TAGS
            if _is_well_formed(chunk):
                yield chunk
                header = header or chunk[:root_offset] + _OPENING_TAGS
                buffer = buffer[search_offset:]
                search_offset = piece_bytes
                attempts = 0
            elif attempts % MAX_CONSECUTIVE_ATTEMPTS == 0:
                # Doubling the offset keeps the runtime linear even if no split point is valid.
                search_offset *= 2
    yield header + buffer


def _detect_encoding(prefix: bytes) -> str:
    """Detect the encoding from the first bytes; raise ``LookupError`` if not a known text codec."""
    if not (match := feed_xml.DECLARED_ENCODING_PATTERN.match(prefix)):
        return _UTF16_ENCODINGS_BY_PREFIX.get(prefix[:2], "utf-8")
    return io.TextIOWrapper(io.BytesIO(), match[1].decode()).encoding


def _is_well_formed(document: bytes) -> bool:
    try:
        expat.ParserCreate("utf-8").Parse(document, True)
    except expat.ExpatError:
        return False
    return True
