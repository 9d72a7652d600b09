"""Reference feed parser that reads items sequentially and shares no code with the library."""

import re
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

MAX_PRICE = Decimal("9999.99")


def integer(text: str | None) -> int | None:
    if text and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def price(amount: str | None) -> Decimal | None:
    match = re.fullmatch(
        r"([-+]?[0-9.]+)(?:[eE]([-+]?[0-9]+))?", (amount or "").strip(" \t\r\n")
    )
    try:
        cents = Fraction(match[1]) * Fraction(10) ** max(
            -999, min(999, int(match[2] or 0))
        )
    except (TypeError, ValueError):
        return None
    return Decimal(f"{int(cents)}e-2") if abs(cents) < 10**30 else None


def number_error(text: str | None) -> str | None:
    return (
        "missing_field" if not text else "bad_number" if integer(text) is None else None
    )


def price_error(amount: str | None) -> str | None:
    if not amount:
        return "missing_field"
    if price(amount) is None:
        return "bad_number"
    return "out_of_range" if abs(price(amount)) > MAX_PRICE else None


@dataclass
class Item:
    file_id: int
    item_no: int
    fetched_at: datetime
    asin_text: str | None
    artist: str | None
    artist_element: str | None
    label: str | None
    title: str | None
    declared: str | None
    new_amount: str | None
    used_amount: str | None
    listed: list[tuple[str, list[tuple[str, str | None]]]]

    def __post_init__(self):
        self.position = (self.file_id, self.item_no)
        self.asin = (self.asin_text or "").rstrip(" ") or None
        self.discs = list(takewhile(lambda disc: disc[1], self.listed))
        self.new, self.used = (
            None if price_error(amount) else price(amount)
            for amount in (self.new_amount, self.used_amount)
        )
        self.cd = (self.asin, self.artist, self.label, self.title, self.used, self.new)
        self.disc_rows = [(self.asin, integer(number)) for number, _ in self.discs]
        self.track_rows = [
            (self.asin, integer(disc), title, integer(number))
            for disc, tracks in self.discs
            for number, title in tracks
        ]
        self.errors = self._errors() if self.discs else set()
        self.valid = bool(self.discs) and not self.errors

    def _errors(self) -> set[str]:
        errors = {price_error(self.new_amount), price_error(self.used_amount)}
        texts = [
            self.artist,
            self.label,
            self.title,
            *(row[2] for row in self.track_rows),
        ]
        if not all([self.asin, *texts]):
            errors.add("missing_field")
        if len(self.asin or "") > 10 or any(len(text or "") > 100 for text in texts):
            errors.add("too_long")
        if (self.new or 0) < 0 or (self.used or 0) < 0:
            errors.add("check_prices")
        seen_keys = set()
        for disc_pos, (disc, tracks) in enumerate(self.discs):
            keys = [
                ("disc", disc, True),
                *(("track", n, t and (disc_pos, t)) for n, t in tracks),
            ]
            for table, text, key_suffix in keys:
                errors.add(number_error(text))
                if (number := integer(text)) is None:
                    continue
                if number < 1:
                    errors.add(f"check_{table}_number")
                if key_suffix and (table, number, key_suffix) in seen_keys:
                    errors.add(f"duplicate_{table}")
                seen_keys.add((table, number, key_suffix))
        return errors - {None}

    def preview(self) -> str:
        values = {
            "ASIN": self.asin_text,
            "Artist": self.artist,
            "Title": self.title,
            "Label": self.label,
            "LowNewPrice": price(self.new_amount),
            "LowUsedPrice": price(self.used_amount),
            "NumDiscs": integer(self.declared),
        }
        line_specs = [
            (name, f"{name}: {{}}", [value]) for name, value in values.items()
        ]
        for disc, tracks in self.discs:
            line_specs.append(("DiscNumber", "\tDiscNumber: {}", [integer(disc)]))
            line_specs += [
                ("Track", "\t\tTrack {}: {}", [integer(number), title])
                for number, title in tracks
            ]
        lines = ["-" * 36]
        for name, template, args in line_specs:
            if None in args:
                lines.append(f"Error invalid field in {name}")
                break
            lines.append(template.format(*args))
        return "\n".join(lines)


def read_file(
    file_id: int, fetched_at: datetime, text: str | None
) -> tuple[str, list[Item]]:
    """Parse a feed file and return its status and items."""
    try:
        root = minidom.parseString(text or "").documentElement
    except ExpatError:
        return "malformed", []
    if root.tagName != "ItemSearchResponse":
        return "wrong_root", []
    items = []
    for item_no, node in enumerate(_select(root, "Items/Item"), 1):
        artists = _select(node, "ItemAttributes/Artist|Author")
        discs = _select(node, "Tracks/Disc")
        items.append(
            Item(
                file_id,
                item_no,
                fetched_at,
                _first_text(node, "ASIN"),
                _first_text(node, "ItemAttributes/Artist|Author"),
                artists[0].tagName if artists else None,
                *(
                    _first_text(node, f"ItemAttributes/{t}")
                    for t in ("Label", "Title", "NumberOfDiscs")
                ),
                *(
                    _first_text(node, f"OfferSummary/Lowest{t}Price/Amount")
                    for t in ("New", "Used")
                ),
                [
                    (disc.getAttribute("Number"), _extract_tracks(disc))
                    for disc in discs
                ],
            )
        )
    return "ok" if any(item.discs for item in items) else "no_items", items


def extract_nodes(text: str | None) -> list[tuple[str, int, str | None]]:
    """Return (path, parent ID, value) for each element and attribute, or [] for malformed XML."""
    try:
        queue = [("", minidom.parseString(text or "").documentElement)]
    except ExpatError:
        return []
    nodes = []
    for parent_path, node in queue:
        path = f"{parent_path}/{node.tagName}"
        children = [
            child for child in node.childNodes if child.nodeType == node.ELEMENT_NODE
        ]
        nodes.append((path, id(node.parentNode), None if children else _text(node)))
        for name, value in node.attributes.items():
            if not re.fullmatch("xmlns(:.*)?", name):
                nodes.append((f"{path}/@{name}", id(node), value))
        queue += [(path, child) for child in children]
    return nodes


def _extract_tracks(disc) -> list[tuple[str, str | None]]:
    return [
        (node.getAttribute("Number"), _text(node) or None)
        for node in _select(disc, "Track")
    ]


def _select(node, path: str) -> list:
    step, _, rest = path.partition("/")
    children = [child for child in node.childNodes if child.nodeName in step.split("|")]
    return (
        [match for child in children for match in _select(child, rest)]
        if rest
        else children
    )


def _first_text(node, path: str) -> str | None:
    return next((_text(match) or None for match in _select(node, path)), None)


def _text(node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_text, node.childNodes))
