"""Parse XML documents into rows of raw strings, one Arrow batch at a time.

Parsing runs in Python because Spark's ``from_xml`` drops whitespace-only text, loses the order of
``Artist`` and ``Author``, keeps markup inside text, and accepts content after the root element.
Type casting and validation happen downstream, in Spark.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa

DOCUMENT_COLUMN = "xml_text"
ROOT_TAG = "ItemSearchResponse"
DECLARED_ENCODING_PATTERN = re.compile(
    rb"""<\?xml\s[^>]*encoding\s*=\s*["']([\w.-]+)"""
)

# Element path of each field, relative to its item. The first match is used.
FIELD_PATHS = {
    "asin_text": ("ASIN",),
    "label": ("ItemAttributes", "Label"),
    "title": ("ItemAttributes", "Title"),
    "declared_text": ("ItemAttributes", "NumberOfDiscs"),
    "new_text": ("OfferSummary", "LowestNewPrice", "Amount"),
    "used_text": ("OfferSummary", "LowestUsedPrice", "Amount"),
}
ARTIST_ELEMENTS = ("Artist", "Author")
ALL_FIELDS = frozenset([*FIELD_PATHS, "artist", "discs", "tracks"])

_TRACK_TYPE = pa.struct([("number", pa.string()), ("title", pa.string())])
_DISC_TYPE = pa.struct([("number", pa.string()), ("tracks", pa.list_(_TRACK_TYPE))])
ITEM_ROW_TYPE = pa.struct(
    [
        ("file_fault", pa.string()),
        ("item_no", pa.int32()),
        *((name, pa.string()) for name in FIELD_PATHS),
        ("artist", pa.string()),
        ("artist_element", pa.string()),
        ("discs", pa.list_(_DISC_TYPE)),
    ]
)

# Raised for malformed XML, an unknown encoding and undecodable bytes, respectively.
PARSE_ERRORS = (expat.ExpatError, LookupError, ValueError)

CHUNK_SIZE = 1 << 20
ROWS_PER_BATCH = 4096


class UnexpectedRootError(Exception):
    """The document is well formed, but it is not a product feed."""


def split_documents(
    batches: Iterable[pa.RecordBatch], fields: Collection[str] = ALL_FIELDS
) -> Iterator[pa.RecordBatch]:
    """Explode each document into ``ITEM_ROW_TYPE`` rows, passing the other columns through.

    Only ``fields`` are extracted; the rest are left empty. If ``tracks`` is omitted, each entry in
    ``discs`` contains only its first track, which is enough to determine which discs a load keeps.
    """
    for batch in batches:
        passthrough = batch.drop_columns([DOCUMENT_COLUMN])
        source_indices, rows = [], []
        for source_index, document in enumerate(batch[DOCUMENT_COLUMN]):
            for row in _parse_document(document, fields):
                source_indices.append(source_index)
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield to_batch(passthrough.take(source_indices), rows)
                    source_indices, rows = [], []
        if rows:
            yield to_batch(passthrough.take(source_indices), rows)


def to_batch(passthrough: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    columns = passthrough.columns + pa.array(rows, ITEM_ROW_TYPE).flatten()
    return pa.RecordBatch.from_arrays(
        columns, passthrough.schema.names + ITEM_ROW_TYPE.names
    )


def placeholder_row(file_fault: str | None) -> tuple:
    return (file_fault,) + (None,) * (len(ITEM_ROW_TYPE) - 1)


def _parse_document(document: pa.Scalar, fields: Collection[str]) -> list[tuple]:
    """Return one row per item, or a single placeholder row if the file is invalid or has no items."""
    file_fault, rows = None, []
    try:
        items = _iter_items(_decode_document(document.as_py() or ""))
        rows = [
            (None, item_no, *_extract_fields(item, fields))
            for item_no, item in enumerate(items, 1)
        ]
    except UnexpectedRootError:
        file_fault = "wrong_root"
    except PARSE_ERRORS:
        file_fault = "malformed"
    return rows or [placeholder_row(file_fault)]


def _decode_document(document: str | bytes) -> str | bytes:
    """Decode with the declared encoding, if any, as Expat lacks non-Unicode multi-byte encodings."""
    if isinstance(document, bytes) and (
        encoding_match := DECLARED_ENCODING_PATTERN.match(document)
    ):
        return document.decode(encoding_match[1].decode())
    return document


def _iter_items(document: str | bytes) -> Iterator[Element]:
    """Yield the items in document order, keeping only one chunk's elements in memory at a time.

    Tags are matched literally, so a default namespace on the root has no effect.
    """
    builder = TreeBuilder()
    wrapper = builder.start("document", {})
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    for start in range(0, len(document) + 1, CHUNK_SIZE):
        is_last_chunk = start + CHUNK_SIZE > len(document)
        parser.Parse(document[start : start + CHUNK_SIZE], is_last_chunk)
        groups = _find_elements(wrapper, (ROOT_TAG, "Items"))
        for group in groups:
            parsed_slice = (
                slice(None) if is_last_chunk or group is not groups[-1] else slice(-1)
            )
            yield from (child for child in group[parsed_slice] if child.tag == "Item")
            del group[parsed_slice]
    if wrapper[0].tag != ROOT_TAG:
        raise UnexpectedRootError(wrapper[0].tag)


def _extract_fields(item: Element, fields: Collection[str]) -> tuple:
    values = [
        _first_text(_find_elements(item, path)) if name in fields else None
        for name, path in FIELD_PATHS.items()
    ]
    item_attributes = item.findall("ItemAttributes") if "artist" in fields else []
    artists = [
        child
        for parent in item_attributes
        for child in parent
        if child.tag in ARTIST_ELEMENTS
    ]
    track_slice = slice(None if "tracks" in fields else 1)
    discs = [
        (
            disc.get("Number") or None,
            [
                (track.get("Number") or None, _text(track))
                for track in disc.findall("Track")[track_slice]
            ],
        )
        for disc in (
            _find_elements(item, ("Tracks", "Disc")) if "discs" in fields else []
        )
    ]
    return (*values, _first_text(artists), artists[0].tag if artists else None, discs)


def _find_elements(element: Element, path: tuple[str, ...]) -> list[Element]:
    matches = [element]
    for tag in path:
        matches = [child for parent in matches for child in parent.findall(tag)]
    return matches


def _first_text(matches: list[Element]) -> str | None:
    return _text(matches[0]) if matches else None


def _text(element: Element) -> str | None:
    """Return all text inside an element, or ``None`` if there is none."""
    return ("".join(element.itertext()) if len(element) else element.text) or None
