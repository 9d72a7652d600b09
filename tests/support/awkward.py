"""Generate small synthetic test tables in which most rows cover an edge case."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from tests.support.feeds import document, xml_element, item

NON_BMP_CHAR = "\N{SAXOPHONE}"
# Sorts before NON_BMP_CHAR by code point, but after it by UTF-16 code unit.
FULLWIDTH_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
INT_MAX = 2**31 - 1
HOT_ASIN = "HOT"

STORED_ASINS = [HOT_ASIN, "", " A1", "a1", "O'NE", NON_BMP_CHAR * 10, FULLWIDTH_A]
STORED_ASINS += [f"A{n}" for n in range(33)]
NEW_ASINS = [f"N{n}" for n in range(30)]
RARE_REQUEST_TYPES = ["list", "prices", "CD", None]
REQUESTED_ASINS = [
    *STORED_ASINS,
    *NEW_ASINS[:12],
    None,
    "A2  ",
    "  ",
    "A3\t",
    "hot",
    "UNKNOWN",
]
ARTISTS = [
    *(
        "Reed & Wire",
        "reed  & wire ",
        "Reed & Wira",
        "Read & Wira",
        "Read & Wirra",
        "Red & Wirra",
    ),
    *(
        "Seventh",
        "Sevenths",
        "Sevenths!",
        f"Duo {NON_BMP_CHAR} Duo",
        f"Duo {FULLWIDTH_A} Duo",
        "ÉCOLE",
        "école",
    ),
    *(
        "",
        " ",
        "Various Artists",
        "Various Artists",
        "Various Artists",
        "Varoius Artists",
    ),
]
LABELS = ["Harbour", "Harbour", "Harbour", "harbour", "Quay <Records>", "", "null"]
TITLES = [
    *(
        "Intro",
        "Intro ",
        "INTRO",
        " ",
        "It's\tLate",
        "two\nlines",
        "a\rb",
        "<&>",
        "back\\slash $1",
    ),
    *(
        NON_BMP_CHAR * 100,
        NON_BMP_CHAR,
        FULLWIDTH_A,
        "Harbour",
        "Ebb",
        "Flood",
        "",
        "bell\x07",
    ),
]
STORED_PRICES = [
    "0.00",
    "0.01",
    "9999.99",
    "10.00",
    "5.05",
    "3.00",
    "12.99",
    "700.00",
    "19.99",
]
REQUESTED_PRICES = [
    *(
        None,
        "-0.0100",
        "-3.5190",
        "9999.9999",
        "10000",
        "9999999999.9999",
        "-9999999999.9999",
    ),
    *(
        "0.0150",
        "10",
        "10",
        "10.0049",
        "3",
        "20",
        "12.99",
        "1299",
        "7.7777",
        "5000",
        "41.30",
    ),
]
AMOUNTS = [
    *(
        None,
        "",
        " ",
        "abc",
        "12,99",
        "1299f",
        "NaN",
        "0x10",
        "1e",
        ".",
        "1_0",
        "١٢",
        "1e30",
        "-1",
    ),
    *(
        "1000000",
        "-1000000",
        "9" * 30,
        "1e" + "9" * 20,
        "0e" + "9" * 20,
        "1e-400",
        " 1299\n",
    ),
    *(
        "+1299.7",
        "1.25e3",
        "-0.4",
        "5.",
        ".5E3",
        "0",
        "999999." + "9" * 45,
        "0" * 50 + "7",
    ),
]
NUMBERS = [
    *(None, "", "A", " 1", "1.0", "1&#10;", "٣"),
    *("0", "-1", "+02", "01", str(INT_MAX), str(INT_MAX + 1)),
]
XML_TEXTS = [
    *(
        None,
        "",
        " ",
        " x ",
        "y" * 101,
        NON_BMP_CHAR * 100,
        "<![CDATA[<Author>&</Author>]]>",
        "a<!-- c -->b",
    ),
    *("in<b>ner</b> text", "<b/>", "&#233;&#x1F3B7;&#13;", "line\r\nend"),
]
# Two of these fall in daylight saving time gaps, one in the US and one in Europe.
TIMESTAMPS = [
    datetime(2024, 2, 15),
    datetime(2024, 2, 15, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2200, 1, 1),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    return (
        catalog
        | _generate_staged_tables(rng)
        | _generate_logs(rng)
        | {"feed_files": _generate_feed(rng, catalog)}
    )


def _generate_catalog(rng: random.Random) -> dict[str, list[tuple]]:
    track_lists = [
        {
            (rng.choice([1, 2, 2, 3, 4, 7, INT_MAX]), rng.choice(TITLES))
            for _ in range(size)
        }
        for size in (0, 1, 1, 2, 3, 3, 4, 5, 5, 6, 8, 8, 9, 12)
    ]
    cd, disc, track = [], [], []
    for asin in STORED_ASINS:
        prices = (
            ["850.37", "999.99"]
            if asin == HOT_ASIN
            else rng.choices(STORED_PRICES, k=2)
        )
        texts = (rng.choice(choices) for choices in (ARTISTS, LABELS, TITLES))
        cd.append((asin, *texts, *map(Decimal, prices)))
        disc_numbers = rng.choice(
            [[], [1], [1], [1], [1], [1], [1, 2], [3, 5], [2, INT_MAX]]
        )
        for disc_number in range(2, 60, 2) if asin == HOT_ASIN else disc_numbers:
            disc.append((asin, disc_number))
            tracks = rng.choice(track_lists[:3] if asin == HOT_ASIN else track_lists)
            track += [
                (asin, disc_number, title, number) for number, title in sorted(tracks)
            ]
    track += [(HOT_ASIN, 2, f"Part {i}", 1 + i // 2 * 2) for i in range(60)]
    for asin, artist, price in (
        ("E1", "Echo", 5),
        ("E2", " ECHO", 4),
        ("E3", "echo", 4),
    ):
        cd.append((asin, artist, "Harbour", asin, Decimal("1.00"), Decimal(price)))
        disc.append((asin, 1))
        track += [
            (asin, 1, title, 1)
            for title in {"Same", "same " if asin == "E2" else "Same"}
        ]
    return {"cd": cd, "disc": disc, "track": track}


def _generate_staged_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_replace(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else default

    def random_text():
        return maybe_replace(rng.choice(TITLES), [None, "x" * 101, "x" * 100 + " "])

    def random_price():
        price = maybe_replace(
            rng.choice(["-0.004", "1.519", "9999.9999", "0"]), REQUESTED_PRICES[:7]
        )
        return price and Decimal(price)

    def random_number(default):
        return maybe_replace(default, [None, 0, -2, 1, 9])

    tables = {"staged_cd": [], "staged_disc": [], "staged_track": []}
    for asin in [
        *REQUESTED_ASINS[:8],
        *REQUESTED_ASINS[-6:],
        *NEW_ASINS,
        "ELEVENCHARS",
        "TENCHARS10  ",
    ]:
        for _ in range(maybe_replace(1, [0, 2, 3])):
            tables["staged_cd"].append(
                (
                    asin,
                    random_text(),
                    random_text(),
                    random_text(),
                    random_price(),
                    random_price(),
                )
            )
        for disc in range(1, rng.randint(1, 3)):
            tables["staged_disc"].append(
                (maybe_replace(asin, [None, f"{asin} "]), random_number(disc))
            )
            for track_number in range(1, rng.randint(1, 4)):
                track = (
                    asin,
                    random_number(disc),
                    random_text(),
                    random_number(track_number),
                )
                tables["staged_track"] += [track] * maybe_replace(1, [2])
    return {
        name: [(7 * i - 20, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]
        for name, rows in tables.items()
    }


def _generate_logs(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_log(size, make_payload):
        rows = [(i - 3, random_timestamp(), *make_payload()) for i in range(size)]
        rows += rng.choices(rows, k=size // 10) + [rows[size // 2]] * (size // 10)
        return rng.sample(rows, len(rows))

    def random_timestamp():
        default = datetime(2024, 2, 10) + timedelta(hours=12 * rng.randrange(24))
        return rng.choice(TIMESTAMPS) if rng.random() < 0.2 else default

    def random_asin():
        return HOT_ASIN if rng.random() < 0.35 else rng.choice(REQUESTED_ASINS)

    def random_price_change():
        asin = random_asin()
        if asin == HOT_ASIN and rng.random() < 0.7:
            return (
                asin,
                Decimal(rng.choice([99999, 99999, rng.randrange(50000, 150000)])) / 100,
            )
        zero_prices = [] if asin == HOT_ASIN else ["0", "-0.004"]
        prices = [
            price for price in REQUESTED_PRICES if asin != HOT_ASIN or price != "0.0150"
        ]
        price = rng.choice(prices * 3 + zero_prices)
        return asin, price and Decimal(price)

    def random_delete_request():
        asin = random_asin()
        full_deletes = [] if asin == HOT_ASIN else [None, None]
        return asin, rng.choice([1, 1, 2, 3, 4, 6, 0, *full_deletes])

    def random_lookup_request():
        request_type = rng.choice(
            ["cd"] * 6 + ["disc"] * 3 + ["artist"] * 2 + RARE_REQUEST_TYPES
        )
        return (
            request_type,
            random_asin(),
            rng.choice([None, 1, 1, 2, 2]),
            rng.choice([None, "Nobody", *ARTISTS]),
        )

    return {
        "price_changes": generate_log(700, random_price_change),
        "delete_requests": generate_log(45, random_delete_request),
        "lookup_requests": generate_log(400, random_lookup_request),
    }


def _generate_feed(rng: random.Random, catalog: dict[str, list[tuple]]) -> list[tuple]:
    def maybe_replace(default, edge_cases, probability=0.06):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def random_item():
        discs = [
            (
                maybe_replace(str(disc), [*NUMBERS, "1"]),
                [
                    (
                        maybe_replace(str(track), [*NUMBERS, "1", "1"]),
                        maybe_replace("Ebb", [*XML_TEXTS, "Ebb "]),
                    )
                    for track in range(1, maybe_replace(3, [1], 0.15))
                ],
            )
            for disc in range(1, rng.choice([1, 2, 2, 2, 2, 3, 4]))
        ]
        return item(
            maybe_replace(
                rng.choice(STORED_ASINS[:16] + NEW_ASINS),
                [None, "  ", "N1  ", "ELEVENCHARS"],
            ),
            *(
                maybe_replace(text, XML_TEXTS)
                for text in ("Echo", "Low Tide", "Harbour")
            ),
            new=maybe_replace(rng.choice(["1000", "300", "999999"]), AMOUNTS, 0.15),
            used=maybe_replace("505", AMOUNTS, 0.15),
            declared=maybe_replace("1", NUMBERS, 0.2),
            discs=discs,
            before_artist=maybe_replace(
                "", ["<Author>A</Author>", "<Artist/>", "<Title>T</Title>"], 0.2
            ),
            after=maybe_replace(
                "",
                [
                    xml_element("RelatedItems", item("RELATED")),
                    '<Tracks><Disc Number="9"><Track Number="1">Bonus</Track></Disc></Tracks>',
                    "<ItemAttributes><Label>Second</Label></ItemAttributes><ASIN>SECOND</ASIN>",
                ],
                0.2,
            ),
        )

    def render_stored_item(cd, swap_title_label):
        def escape_text(text):
            return escape(text).replace("\x07", "")

        asin, artist, label, title = map(escape_text, cd[:4])
        cd_tracks = [track for track in catalog["track"] if track[0] == cd[0]]
        discs = [
            (
                str(disc),
                [
                    (f"0{track[3]}", escape_text(track[2]))
                    for track in cd_tracks
                    if track[1] == disc
                ],
            )
            for disc in sorted({track[1] for track in cd_tracks}, reverse=True)
        ]
        title_and_label = (label, title) if swap_title_label else (title, label)
        return item(
            asin,
            artist,
            *title_and_label,
            str(cd[5] * 100),
            str(cd[4] * 100),
            discs=discs,
        )

    valid_xml = document(item("LOST"))
    documents = [document(*(random_item() for _ in range(14))) for _ in range(10)]
    documents += [
        documents[0],
        document(*(item(f"P{i}", new=amount) for i, amount in enumerate(AMOUNTS))),
        document(
            *(
                render_stored_item(cd, rng.random() < 0.4)
                for cd in rng.choices(catalog["cd"], k=40)
            )
        ),
        document(
            item(
                "PADDED",
                discs=[("1", [("1", "Ebb"), ("1", "Ebb "), ("2", NON_BMP_CHAR * 100)])],
            )
        ),
        '<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE ItemSearchResponse SYSTEM "no.dtd">'
        f'<ItemSearchResponse xmlns="urn:shop">{item("OUTSIDE")}<Items>{item("X1", title="é")}'
        f"</Items><Items/><Items><Total/>{item('X2')}</Items></ItemSearchResponse><!-- end -->",
        *(
            None,
            None,
            "",
            "",
            valid_xml[:-5],
            valid_xml + valid_xml,
            valid_xml + "x",
            valid_xml.replace("&amp;", "&"),
        ),
        *(
            valid_xml.replace("ItemSearch", "itemsearch"),
            document(),
            document(item(discs=())),
        ),
    ]
    rng.shuffle(documents)
    return [
        (9 * i, "page.xml", rng.choice(TIMESTAMPS[:3]), text)
        for i, text in enumerate(documents)
    ]
