"""Plain Python reference model that computes each query's expected result row by row."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import ROUND_DOWN, Decimal
from fractions import Fraction
from functools import cache, cached_property
from itertools import combinations, groupby
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from tests.support.frames import collect_rows
from tests.support.model_feed import (
    MAX_PRICE,
    Item,
    integer,
    extract_nodes,
    number_error,
    price_error,
    read_file,
)


def cut(value: Fraction) -> Decimal:
    return Decimal(int(value * 100)).scaleb(-2)


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def normalize_asin(asin: str | None) -> str | None:
    return asin and asin.rstrip(" ")


def normalize_text(text: str) -> str:
    return text.lower().strip(" ")


def compute_price_stats(cds: list[tuple]) -> tuple:
    if not cds:
        return (None,) * 6
    prices = [cd[5] for cd in cds], [cd[4] for cd in cds]
    means = (cut(Fraction(sum(column)) / len(cds)) for column in prices)
    return (*means, *map(min, prices), *map(max, prices))


def clusters(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


class InMemoryCatalog:
    """An in-memory catalog that applies operations sequentially, as a database would."""

    def __init__(self, cd: Iterable = (), disc: Iterable = (), track: Iterable = ()):
        self.cds = {row[0]: row for row in cd}
        self.discs = group_by(disc, lambda row: row[0])
        self.tracks = group_by(track, lambda row: row[0])

    def insert(self, item: Item) -> bool:
        if not item.valid or item.asin in self.cds:
            return False
        self.cds[item.asin] = item.cd
        self.discs[item.asin], self.tracks[item.asin] = item.disc_rows, item.track_rows
        return True

    def prices(self, asin: str | None) -> tuple:
        return (
            (self.cds[asin][5], self.cds[asin][4]) if asin in self.cds else (None, None)
        )

    def set_price(self, asin: str | None, requested: Decimal | None) -> str:
        if asin not in self.cds:
            return "unknown_asin"
        new, used = self.prices(asin)
        requested = (
            None
            if requested is None
            else requested.quantize(Decimal("0.01"), ROUND_DOWN)
        )
        if requested is None or not 0 <= requested <= MAX_PRICE:
            return "bad_price"
        if requested == new:
            return "unchanged"
        if new == 0:
            return "zero_divisor"
        rescaled = cut(Fraction(used * requested) / Fraction(new))
        if rescaled > MAX_PRICE:
            return "used_overflow"
        self.cds[asin] = (*self.cds[asin][:4], rescaled, requested)
        return "applied"

    def delete(self, asin: str | None, disc: int | None = None) -> None:
        if disc is None:
            self.cds.pop(asin, None)
        for child_table in (self.discs, self.tracks):
            child_table[asin] = [
                row for row in child_table[asin] if disc not in (None, row[1])
            ]

    def sizes(self, asin: str) -> tuple[int, int]:
        return len(self.discs[asin]), len(self.tracks[asin])

    def all_rows(self) -> Counter:
        nulls = (None,) * 4
        rows = [
            ("cd", c[0], None, None, c[3], c[1], c[2], *c[4:])
            for c in self.cds.values()
        ]
        rows += [
            ("disc", *d, None, None, *nulls)
            for discs in self.discs.values()
            for d in discs
        ]
        tracks = (track for cd_tracks in self.tracks.values() for track in cd_tracks)
        return Counter(rows + [("track", *t[:2], t[3], t[2], *nulls) for t in tracks])

    def one_row_per_track(self) -> list[tuple]:
        return [
            (*cd, disc, *track)
            for asin, cd in self.cds.items()
            for _, disc in self.discs[asin] or [(asin, None)]
            for track in [(t[3], t[2]) for t in self.tracks[asin] if t[1] == disc]
            or [(None, None)]
        ]


class Model:
    """Expected rows of the built-in queries for a data directory, in methods named after them."""

    def __init__(self, data_dir: str):
        self.table = cache(
            lambda name: collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))
        )

    def shelf(self) -> InMemoryCatalog:
        return InMemoryCatalog(*map(self.table, ("cd", "disc", "track")))

    def calls(self, log_name: str) -> list[tuple]:
        return sorted(set(self.table(log_name)), key=lambda event: (event[1], event[0]))

    @cached_property
    def files(self) -> list[tuple]:
        return [
            (f, *read_file(f[0], f[2], f[3])) for f in sorted(self.table("feed_files"))
        ]

    @cached_property
    def items(self) -> list[Item]:
        return [item for _, _, items in self.files for item in items]

    @cached_property
    def admitted(self) -> list[Item]:
        return list(filter(self.shelf().insert, self.items))

    @cached_property
    def latest(self) -> dict[str, Item]:
        return {
            i.asin: i for i in sorted(self.items, key=lambda i: i.fetched_at) if i.valid
        }

    @cached_property
    def feed_tracks(self) -> list[tuple]:
        return [
            ((*item.position, disc_pos, track_pos), disc, number, title)
            for item in self.items
            for disc_pos, (disc, tracks) in enumerate(item.discs, 1)
            for track_pos, (number, title) in enumerate(tracks, 1)
        ]

    @cached_property
    def ledger(self) -> list[tuple]:
        catalog, entries = self.shelf(), []
        for change_id, event_time, asin, requested_price in self.calls("price_changes"):
            before = catalog.prices(normalize_asin(asin))
            status = catalog.set_price(normalize_asin(asin), requested_price)
            after = catalog.prices(normalize_asin(asin))
            entries.append(
                (change_id, normalize_asin(asin), status, *before, *after, event_time)
            )
        return entries

    @cached_property
    def applied(self) -> dict[str, list[tuple]]:
        return group_by(
            (e for e in self.ledger if e[2] == "applied"), lambda entry: entry[1]
        )

    @cached_property
    def swap_evidence(self) -> dict[str, str]:
        feed_values = {(i.asin, i.label, i.title) for i in self.items}
        return {
            asin: (
                "as_stored"
                if (asin, label, title) in feed_values
                else "swapped" if (asin, title, label) in feed_values else "none"
            )
            for asin, _, label, title, _, _ in self.table("cd")
        }

    def feed_file_audit(self):
        first_id_by_content = {}
        for (file_id, name, _, text), status, items in self.files:
            first_id = (
                file_id
                if text is None
                else first_id_by_content.setdefault(text, file_id)
            )
            yield file_id, name, status, len(items), sum(
                bool(i.discs) for i in items
            ), first_id

    def feed_structure_profile(self):
        nodes = (
            (f[0], *node)
            for f in self.table("feed_files")
            for node in extract_nodes(f[3])
        )
        by_path = dict(group_by(nodes, lambda node: node[1]))
        for path, group in by_path.items():
            sibling_counts = Counter((node[0], node[2]) for node in group).values()
            is_optional = len(sibling_counts) < len(
                by_path.get(path.rpartition("/")[0], [])
            )
            lengths = [len(node[3]) for node in group if node[3] is not None]
            counts = (
                len(group),
                len({node[0] for node in group}),
                0 if is_optional else min(sibling_counts),
            )
            yield path, *counts, max(sibling_counts), lengths.count(0), max(
                lengths, default=None
            )

    def xml_scan_items(self):
        return [(*i.position, *i.cd[:4], bool(i.discs)) for i in self.items]

    def filter_items_with_tracks(self):
        eligible = (item for item in self.items if item.discs)
        return [
            (*i.position, i.asin, len(i.discs), len(i.track_rows)) for i in eligible
        ]

    def extract_text_fields(self):
        for i in self.items:
            texts = (i.asin, i.label, i.title)
            yield *i.position, *texts, *(
                None if text else "missing_field" for text in texts
            )

    def extract_artist(self):
        for i in self.items:
            yield *i.position, i.artist, i.artist_element, (
                None if i.artist else "missing_field"
            )

    def extract_prices(self):
        for i in self.items:
            yield *i.position, i.new, i.used, price_error(i.new_amount), price_error(
                i.used_amount
            )

    def extract_declared_discs(self):
        for i in self.items:
            declared = integer(i.declared)
            actual = len(i.discs)
            counts_match = None if declared is None else declared == actual
            yield *i.position, declared, number_error(i.declared), len(
                i.listed
            ), actual, counts_match

    def unnest_discs(self):
        for i in self.items:
            for pos, (number, tracks) in enumerate(i.discs, 1):
                yield *i.position, pos, i.asin, integer(number), number_error(
                    number
                ), len(tracks)

    def unnest_tracks(self):
        for pos, disc, number, title in self.feed_tracks:
            error = number_error(number) if title else "missing_field"
            yield *pos, integer(disc), integer(number), title, error

    def extract_numbers(self):
        for pos, disc, number, _ in self.feed_tracks:
            yield *pos, integer(disc), number_error(disc), integer(
                number
            ), number_error(number)

    def extract_track_title(self):
        for pos, _, _, title in self.feed_tracks:
            yield *pos, title, None if title else "missing_field"

    def validate_items(self):
        return [(*item.position, error) for item in self.items for error in item.errors]

    def report_xml_preview(self):
        return [(*item.position, item.preview()) for item in self.items if item.discs]

    def feed_asin_conflicts(self):
        for asin, offers in group_by(
            (i for i in self.items if i.valid), lambda i: i.asin
        ).items():
            versions = {(i.cd, frozenset(i.track_rows)) for i in offers}
            file_ids = {i.file_id for i in offers}
            new_prices = [i.new for i in offers]
            if len(versions) > 1:
                yield asin, len(offers), len(file_ids), len(versions), min(
                    file_ids
                ), min(new_prices), max(new_prices)

    def feed_catalog_diff(self):
        catalog = self.shelf()
        for asin in catalog.cds.keys() | self.latest.keys():
            cd = catalog.cds.get(asin)
            offer = self.latest.get(asin)
            if cd and offer:
                tracks_differ = set(catalog.tracks[asin]) != set(offer.track_rows)
                flags = cd[:4] != offer.cd[:4], cd[4:] != offer.cd[4:], tracks_differ
                yield asin, "differs" if any(flags) else "same", *flags
            else:
                yield asin, "only_stored" if cd else "only_feed", None, None, None

    def unmet_demand(self):
        stored_cds = self.shelf().cds
        offers = group_by(self.items, lambda item: item.asin)
        lookups = (
            event
            for event in self.calls("lookup_requests")
            if event[2] in ("cd", "disc")
        )
        for asin, events in group_by(
            lookups, lambda event: normalize_asin(event[3])
        ).items():
            if asin and asin not in stored_cds:
                best_rank = max(
                    (1 + bool(i.discs) + i.valid for i in offers[asin]), default=0
                )
                status = ("not_offered", "skipped", "rejected", "loadable")[best_rank]
                yield asin, len(events), events[-1][1].date(), status

    def load_audit(self):
        catalog = self.shelf()
        for item in self.items:
            if catalog.insert(item):
                outcome = "loaded", None
            elif item.discs:
                outcome = "rejected", "duplicate_asin" if item.valid else "invalid"
            else:
                outcome = "skipped", "no_tracks"
            yield *item.position, item.asin, *outcome, len(item.listed) - len(
                item.discs
            )

    def admit_items(self):
        return [(*item.position, *item.cd) for item in self.admitted]

    def insert_cd(self):
        return [item.cd for item in self.admitted]

    def insert_disc(self):
        return [row for item in self.admitted for row in item.disc_rows]

    def insert_track(self):
        return [row for item in self.admitted for row in item.track_rows]

    def loaded_shelf(self) -> InMemoryCatalog:
        catalog = self.shelf()
        for item in self.items:
            catalog.insert(item)
        return catalog

    def load_catalog(self):
        return self.loaded_shelf().one_row_per_track()

    def load_database(self):
        catalog = InMemoryCatalog()
        return [
            (*item.cd, *catalog.sizes(item.asin))
            for item in self.items
            if catalog.insert(item)
        ]

    def sound_shelf(self) -> InMemoryCatalog:
        """Return the stored catalog without duplicate rows or orphan tracks, as a database requires."""
        discs = set(self.table("disc"))
        return InMemoryCatalog(
            self.table("cd"), discs, {t for t in self.table("track") if t[:2] in discs}
        )

    def database_load_log(self):
        for item, (*key, status, reason, _) in zip(self.items, self.load_audit()):
            row_counts = (
                (len(item.disc_rows), len(item.track_rows))
                if status == "loaded"
                else (0, 0)
            )
            yield *key, status, ",".join(sorted(item.errors)) or reason, *row_counts
        yield from (
            (f[0], 0, None, "bad_file", s, 0, 0) for f, s, _ in self.files if s != "ok"
        )

    def maintain_database(self):
        catalog = self.maintained(self.sound_shelf())
        return [
            (*cd, *catalog.sizes(asin))
            for asin, cd in catalog.cds.items()
            if catalog.discs[asin]
        ]

    def stream_load_catalog(self):
        return [
            (*i.cd, *i.position, len(i.discs), len(i.track_rows)) for i in self.admitted
        ]

    def stream_artist_price_stats(self):
        for artist, cds in group_by(
            self.loaded_shelf().cds.values(), lambda cd: cd[1]
        ).items():
            yield artist, len(cds), *compute_price_stats(cds)

    def feed_price_upsert(self):
        catalog = self.shelf()
        action_by_status = {"applied": "repriced", "unchanged": "unchanged"}
        actions = {}
        for asin, offer in self.latest.items():
            if catalog.insert(offer):
                actions[asin] = "inserted"
            else:
                actions[asin] = action_by_status.get(
                    catalog.set_price(asin, offer.new), "refused"
                )
        return [
            (*cd, actions.get(asin, "not_offered")) for asin, cd in catalog.cds.items()
        ]

    def replace_from_feed(self):
        catalog, actions = self.shelf(), {}
        for asin, offer in self.latest.items():
            actions[asin] = "replaced" if asin in catalog.cds else "inserted"
            catalog.delete(asin)
            catalog.insert(offer)
        return [
            (*row, actions.get(row[0], "kept")) for row in catalog.one_row_per_track()
        ]

    def repair_swapped_title_label(self):
        for asin, artist, label, title, *prices in self.table("cd"):
            swapped = self.swap_evidence[asin] == "swapped"
            yield asin, artist, *(
                (title, label) if swapped else (label, title)
            ), *prices, swapped

    def maintained(
        self, catalog: InMemoryCatalog, as_of: datetime = datetime.max
    ) -> InMemoryCatalog:
        for log_name, handler in (
            ("price_changes", catalog.set_price),
            ("delete_requests", catalog.delete),
        ):
            for _, event_time, asin, payload in self.calls(log_name):
                if event_time <= as_of:
                    handler(normalize_asin(asin), payload)
        return catalog

    def catalog_refresh(self):
        catalog = self.maintained(self.loaded_shelf())
        listing = sorted(
            (cd[1], cd[3], asin)
            for asin, cd in catalog.cds.items()
            if catalog.discs[asin]
        )
        for row_no, (artist, title, asin) in enumerate(listing, 1):
            label = catalog.cds[asin][2]
            yield row_no, asin, artist, title, label, *catalog.prices(
                asin
            ), *catalog.sizes(asin)

    def refresh_changelog(self):
        before = self.shelf().all_rows()
        after = self.maintained(self.loaded_shelf()).all_rows()
        yield from (("removed", *row) for row in before - after)
        yield from (("added", *row) for row in after - before)

    def catalog_as_of(self):
        catalog = self.maintained(self.shelf(), datetime(2024, 2, 15))
        return [
            (asin, *catalog.prices(asin), *catalog.sizes(asin)) for asin in catalog.cds
        ]

    def rescale_used_price(self):
        return [entry[:-1] for entry in self.ledger]

    def stream_price_updates(self):
        status_counts = Counter(entry[1:3] for entry in self.ledger)
        for asin, *_, used, new in self.table("cd"):
            prices = self.applied[asin][-1][5:7] if self.applied[asin] else (new, used)
            reasons = ("bad_price", "zero_divisor", "used_overflow")
            rejected_counts = (status_counts[asin, reason] for reason in reasons)
            yield asin, *prices, status_counts[asin, "applied"], sum(rejected_counts)

    def price_history(self):
        for asin, *_, used, new in self.table("cd"):
            versions = [(None, None, new, used)]
            versions += [
                (entry[0], entry[7], *entry[5:7]) for entry in self.applied[asin]
            ]
            end_times = [version[1] for version in versions[1:]] + [None]
            for version_no, (change_id, start_time, *prices) in enumerate(versions):
                yield asin, version_no, change_id, start_time, end_times[
                    version_no
                ], *prices

    def used_price_drift(self):
        for asin, *_, used, new in self.table("cd"):
            if entries := self.applied[asin]:
                last_new, last_used = entries[-1][5:7]
                direct_used = cut(Fraction(used * last_new) / Fraction(new))
                drift = direct_used - last_used
                yield asin, len(
                    entries
                ), last_new, last_used, direct_used, drift, last_new == 0

    def daily_price_stats(self):
        catalog = self.shelf()
        for day, events in groupby(
            self.calls("price_changes"), lambda event: event[1].date()
        ):
            statuses = [
                catalog.set_price(normalize_asin(asin), price)
                for _, _, asin, price in events
            ]
            yield day, statuses.count("applied"), *compute_price_stats(
                list(catalog.cds.values())
            )

    def lookup_price_as_of(self):
        catalog = self.shelf()
        log_names = ("price_changes", "delete_requests", "lookup_requests")
        timeline = [
            (log_name, event)
            for log_name in log_names
            for event in self.calls(log_name)
        ]
        for log_name, event in sorted(timeline, key=lambda entry: entry[1][1]):
            if log_name == "price_changes":
                catalog.set_price(normalize_asin(event[2]), event[3])
            elif log_name == "delete_requests":
                catalog.delete(normalize_asin(event[2]), event[3])
            elif event[2] == "cd":
                asin = normalize_asin(event[3])
                if asin in catalog.cds and catalog.discs[asin]:
                    yield event[0], asin, True, *catalog.prices(asin), len(
                        catalog.discs[asin]
                    )
                else:
                    yield event[0], asin, False, None, None, None

    def export_catalog_xml(self):
        def escape_text(value):
            sanitized = re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]", "�", value)
            return escape(sanitized, {"\r": "&#13;"})

        catalog = self.shelf()
        for asin, artist, label, title, used, new in self.table("cd"):
            discs = group_by(
                sorted((t[1], t[3], t[2]) for t in catalog.tracks[asin]), lambda t: t[0]
            )
            discs_xml = "".join(
                f'<Disc Number="{disc}">'
                + "".join(
                    f'<Track Number="{number}">{escape_text(name)}</Track>'
                    for _, number, name in tracks
                )
                + "</Disc>"
                for disc, tracks in discs.items()
            )
            xml = (
                f"<Item><ASIN>{escape_text(asin)}</ASIN><ItemAttributes><Artist>{escape_text(artist)}</Artist>"
                f"<Title>{escape_text(title)}</Title><Label>{escape_text(label)}</Label>"
                f"<NumberOfDiscs>{len(discs)}</NumberOfDiscs></ItemAttributes><OfferSummary>"
                f"<LowestNewPrice><Amount>{int(new * 100)}</Amount></LowestNewPrice>"
                f"<LowestUsedPrice><Amount>{int(used * 100)}</Amount></LowestUsedPrice>"
                f"</OfferSummary><Tracks>{discs_xml}</Tracks></Item>"
            )
            if discs:
                yield asin, xml

    def release_families(self):
        stored_cds = self.shelf().cds
        asins_by_track_list = defaultdict(list)
        for (asin, _), tracks in group_by(
            self.table("track"), lambda track: track[:2]
        ).items():
            if asin in stored_cds:
                asins_by_track_list[
                    frozenset((t[3], normalize_text(t[2])) for t in tracks)
                ].append(asin)
        edges = (
            pair
            for asins in asins_by_track_list.values()
            for pair in combinations(asins, 2)
        )
        families = clusters(stored_cds, edges)
        return [(asin, min(family), len(family)) for asin, family in families.items()]

    def artist_name_clusters(self):
        cd_counts = Counter(cd[1] for cd in self.table("cd"))
        normalized_names = {
            artist: re.sub(" +", " ", normalize_text(artist)) for artist in cd_counts
        }
        edges = (
            (a, b)
            for (a, x), (b, y) in combinations(normalized_names.items(), 2)
            if x == y or (min(len(x), len(y)) >= 8 and one_edit_apart(x, y))
        )
        for artist, cluster in clusters(cd_counts, edges).items():
            canonical = min(
                cluster, key=lambda spelling: (-cd_counts[spelling], spelling)
            )
            yield artist, canonical, len(cluster), sum(
                cd_counts[spelling] for spelling in cluster
            )

    def create_catalog(self):
        catalog = self.shelf()
        cd_schema = "asin:string artist:string label:string title:string "
        cd_schema += "low_used_price:decimal(6,2) low_new_price:decimal(6,2)"
        track_schema = "cd_asin:string disc_number:int title:string number:int"
        view_row_count = sum(bool(catalog.discs[asin]) for asin in catalog.cds)
        objects = [
            ("cd", "table", cd_schema, len(catalog.cds)),
            ("disc", "table", "cd_asin:string number:int", len(self.table("disc"))),
            ("track", "table", track_schema, len(self.table("track"))),
            ("cd_with_disccnt", "view", f"{cd_schema} disccnt:bigint", view_row_count),
        ]
        for name, object_type, schema, row_count in objects:
            for ordinal, column in enumerate(schema.split(), 1):
                yield name, object_type, ordinal, *column.split(":"), row_count


@cache
def model_of(data_dir: str) -> Model:
    return Model(data_dir)
