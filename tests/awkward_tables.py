"""Small input tables covering the data quality issues that the jobs must handle.

All names, prices, error messages and malformed lines are synthetic.
"""

from __future__ import annotations

import calendar
import csv
import io
import math
import random
from datetime import date, datetime, timedelta

NAN, INF = math.nan, math.inf
BIG_ID = 2**40

INDICATORS = [
    ("RENT", "Rent, all homes", "Rentals"),
    ("RENT_B", ' Rent, "smoothed" ', "Rentals"),
    ("", "", "Rentals"),
    ("HOME", "Value", "Home values"),
    ("RATE", "Days on the market", "Market activity"),
    ("BLANK", "NA", ""),
    ("LOOSE", None, None),
    ("LOWER", "Not a rent", "rentals"),
    ("UNUSED", "No prices", "Rentals"),
]

REGIONS = [
    (1, "zip", "00501"),
    (2, "zip", "94501; CA; Bay Area; Alameda County; Troy"),
    (3, "zip", "12180; NY; Albany; Rensselaer County; Troy"),
    (4, "zip", "Old Troy ;\tNY\n;CA;12180"),
    (5, "zip", "70112-1234; ny; Orleans Parish; troy"),
    (6, "zip", "1234567;; COUNTYLINE;"),
    (7, "zip", "NY; Troy; Nowhere; Nowhere"),
    (8, "zip", None),
    (9, "zip", ""),
    (10, "zip", "NA"),
    (11, "zip", "１２１８０; Peña; Peña"),
    (12, "zip", '12181; NY; RENSSELAER COUNTY; "Hill", Dale\\'),
    (13, "zip", "12182;" + " " * 3000 + "x" * 3000 + "; Albany; Albany"),
    (14, "zip", "12183; Albany "),
    (15, "zip", "12184\r\n; NY\r"),
    (16, "zip", "99999; TX; Rensselaer County"),
    (17, "zip", "55555"),
    (-18, "zip", "12185; NY"),
    (BIG_ID, "zip", "12186; NY; Bay Area"),
    (20, "ZIP", "12180; NY"),
    (21, "zip ", "12180; NY"),
    (22, None, "12180; NY"),
    (23, "city", "Troy; NY"),
    (24, "NA", " padded "),
]

ZIP_COLUMNS = (
    "zip",
    "lat",
    "lng",
    "city",
    "state_id",
    "county_name",
    "population",
    "density",
)
ZIP_GEO = [
    dict(zip(ZIP_COLUMNS, row, strict=True))
    for row in [
        (501, 40.8, -73.0, "", "NY", "Suffolk", None, 0.0),
        (94501, 37.8, -122.3, "Alameda", "NV", "Alameda", 60_000, 3000.5),
        (12180, 42.70, -73.60, "Troy", "NY", "Rensselaer", 53_000, 350.25),
        (12181, 42.71, -73.61, "NA", "NY", "Rensselaer", 1_001, 20.0),
        (12182, 42.71, -73.61, "Albany", "NY", "Rensselaer", None, 410.0),
        (12183, 42.90, -73.70, None, "NY", "Rensselaer", 2_500, 1200.0),
        (12184, 43.30, -73.70, "__unknown", "NY", None, 7_000, 55.5),
        (12185, NAN, -73.5, "Valley, Falls", "NY", "rensselaer borough", 2_000, INF),
        (12186, 42.60, -73.90, "Line\nbreak", "NY", "Albany", 6_000, 70.0),
        (70112, None, None, "New Orleans", "LA", "Orleans", 4_000, NAN),
        (12345, 42.8, -73.9, "Schenectady", "", "", 0, 12.0),
        (55555, 44.8, -93.9, None, None, None, None, None),
    ]
]

ZIP_METRO = [
    *[(12180, "Albany")] * 12,
    (12180, "Albany, NY"),
    (12180, "[not in a CBSA]"),
    (12180, None),
    (94501, "San Francisco"),
    (94501, "Oakland"),
    (12181, "Albany "),
    (12183, "Albany"),
    (12184, "Albany"),
    (12185, ""),
    (501, "[not in a CBSA]"),
    (55555, "Albany"),
    (None, "Orphan"),
]

CITIES = [
    ("Albany", "Albany"),
    ("Troy", "Old Troy"),
    ("Troy", "Old Troy"),
    ("Peña", None),
    ("Nowhere ", ""),
    (None, None),
]

METRO_NAMES = [("Albany",), ("Albany",), ("Bay Area",), ("",), (None,)]

MALFORMED_LINES = [
    "",
    "\r",
    "\r\r",
    " ",
    "indicator_id,region_id,date,value\r",
    '"indicator_id","region_id","date","value"',
    "INDICATOR_ID,REGION_ID,DATE,VALUE",
    ",,,",
    'NA,"NA","",NA',
    '"A ""B"", C",+2,2020-02-29,-1.5e3',
    'A"B,-0003,2020-01-31,NaN',
    'RENT,2,2020-01-31,"12',
    'RENT,2,2020-01-31,"12"3',
    'RENT,2,2020-01-31,"12""',
    "RENT,2,2020-01-31",
    "RENT,2,2020-01-31,1,",
    "RENT,9223372036854775807,2020-01-31,1",
    "RENT,9223372036854775808,2020-01-31,1",
    "RENT, 2,2020-01-31,1",
    "RENT,2.0,2021-02-29,x",
    "RENT,２,2020-01-31,1",
    "RENT,2,2021-02-29,1",
    "RENT,2,2021-2-3,1",
    "RENT,2,0000-01-01,1",
    "RENT,2,2020-01-31 00:00,1",
    "RENT,2,2020-01-31,$5",
    'RENT,2,2020-01-31,"1,000"',
    "RENT,2,2020-01-31,nan",
    "RENT,2,2020-01-31,Infinity",
    "RENT,2,2020-01-31,1d",
    "RENT,2,2020-01-31,1 ",
    '"' + 'ab""' * 5000 + '",2,2020-01-31,1',
]

RANKING_ROW_TEMPLATE = "<tr>\n<td>{}\n</td>\n<td><a href='/x' title=\"a>b\">{}</a>\n</td>\n<td>1,000\n</td></tr>"


def month_end(month_offset: int) -> date:
    """Return the last day of the month ``month_offset`` months after January 2017."""
    year = 2017 + month_offset // 12
    month = month_offset % 12 + 1
    return date(year, month, calendar.monthrange(year, month)[1])


def _make_series(
    rng: random.Random, indicator_id: str, region_id: int, level: float
) -> list[tuple]:
    start_month = rng.randrange(0, 20)
    end_month = rng.randrange(30, 72)
    missing_year = rng.choice([None, None, 2, 3])
    rows = []
    for month_offset in range(start_month, end_month):
        level *= (
            1.003 + 0.02 * math.sin(month_offset / 9 + region_id) + rng.gauss(0, 0.01)
        )
        value = float(round(level * (1 + 0.03 * math.cos(month_offset * math.pi / 6))))
        if rng.random() < 0.08:
            value = rng.choice([None, NAN, INF, -INF, 0.0, -1.0, value * 10])
        if month_offset // 12 != missing_year and rng.random() < 0.9:
            rows.append((indicator_id, region_id, month_end(month_offset), value))
    return rows


def _make_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for region in [region_id for region_id, _, _ in REGIONS] + [404]:
        rent_multiplier = 3 if region in (3, 12, 13, 14, 15, BIG_ID) else 1
        rows += _make_series(
            rng, "RENT", region, rent_multiplier * rng.uniform(700, 1400)
        )
        rows += _make_series(rng, "HOME", region, rng.uniform(1e5, 5e5))
    for indicator in (
        "RENT_B",
        "",
        "RATE",
        "BLANK",
        "LOOSE",
        "LOWER",
        "rent",
        "RÉ",
        "RZ",
    ):
        rows += _make_series(rng, indicator, 2, 900) + _make_series(
            rng, indicator, 4, 1100
        )
    rows += [("RATE", 1, month_end(n), 7.0) for n in range(30)]
    rows += [("RATE", 3, month_end(n), 10.0 + 2 * n) for n in range(30)]
    rows += [
        ("RATE", 5, date(2020, 1, 4) + timedelta(weeks=n), n % 7 / 8)
        for n in range(120)
    ]
    rows += [("RA", 1, month_end(0), NAN), ("RENT_B", 1, month_end(5), 0.0)]
    for row in rng.sample(rows, 120):
        null_index = rng.randrange(4)
        rows += [
            row,
            (*row[:3], 1234.5),
            (*row[:null_index], None, *row[null_index + 1 :]),
        ]
    # Add skew: one hot key with many distinct values, and one heavily duplicated row.
    rows += [("RENT", 2, month_end(40), 1000 + n / 8) for n in range(len(rows) // 4)]
    rows += [("RENT", 14, month_end(41), 3100.0)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_updates(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    def random_timestamp() -> datetime:
        return datetime(2023, 3, rng.randrange(10, 15), rng.choice([0, 2, 23]), 30)

    rows_to_update = rng.sample(sorted(set(observations), key=repr), 150)
    rows = [
        (*row[:3], rng.choice([None, NAN, INF, 950.0, 99.0]), random_timestamp())
        for row in rows_to_update
    ]
    for indicator, region, _, value in rows_to_update:
        rows.append(
            (
                indicator,
                region,
                month_end(rng.randrange(72, 78)),
                value,
                random_timestamp(),
            )
        )
    for row in rng.sample(rows, 90):
        rows += [row, (*row[:3], 5000.0, row[4]), (*row[:3], None, random_timestamp())]
    deleted_keys = {
        row[:3]
        for row in observations
        if row[1] == 12 and row[2] and row[2].year == 2018
    }
    rows += [
        (*key, None, datetime(2023, 4, 1)) for key in sorted(deleted_keys, key=repr)
    ]
    rows += [("RENT", 3, month_end(73), 99_000.0, datetime(2023, 3, 11))] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return rows


def _make_price_lines(observations: list[tuple]) -> list[tuple]:
    records = [
        ",".join("NA" if v is None else str(v) for v in row)
        for row in observations[::3]
    ]
    files = {
        "prices.csv": ["indicator_id,region_id,date,value", *records],
        "broken.csv": MALFORMED_LINES,
        "only_header.csv": ["indicator_id,region_id,date,value", "too,short"],
        "shifted.csv": ["2020-01-31,1,NA,3000000000", "2020-02-29,2.5,,7"],
    }
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def make_page_body(records: list[tuple]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return "region_id,region_type,region\n" + buffer.getvalue()


def _make_region_pages() -> list[tuple]:
    first_date = date(2023, 1, 31)
    second_date = date(2023, 3, 31)
    third_date = date(2023, 6, 30)
    invalid_lines = 'x,zip,1\nNA,zip,2\n30,zip\n31,zip,a,b\n\n9223372036854775808,zip,3\n32,zip,5" wide\\'
    pages = [
        (first_date, 1, make_page_body(REGIONS[:12])),
        (
            first_date,
            2,
            make_page_body(
                [*REGIONS[10:], (40, "zip", "12180; Troy"), (41, "zip", "94501")]
            ),
        ),
        (date(2023, 2, 28), 1, '{"error": "try again later"}'),
        (second_date, 1, make_page_body(REGIONS)),
        (second_date, 1, None),
        (second_date, 2, make_page_body(REGIONS)[:100]),
        (
            second_date,
            2,
            make_page_body([(2, "zip", "lost"), (2, "city", None), (3, "zip", "lost")]),
        ),
        (
            second_date,
            3,
            make_page_body(
                [(3, "zip", "12180; CA"), (8, "zip", "NA"), (41, "city", "Troy")]
            ),
        ),
        (
            second_date,
            4,
            make_page_body([(50, "zip", "12180")]) + '51,zip,"never closed\n',
        ),
        (second_date, 5, "52,zip,12180\n"),
        (second_date, 6, ""),
        (second_date, 7, "region_id,region_type,region"),
        (third_date, 1, make_page_body(REGIONS) + invalid_lines),
        (date(2023, 7, 31), 1, None),
    ]
    return [(page_id, *page) for page_id, page in enumerate(pages)]


def _make_metro_pages() -> list[tuple]:
    def render_table(opening_tag: str, names: list[str]) -> str:
        rows = "\n".join(
            RANKING_ROW_TEMPLATE.format(rank, name)
            for rank, name in enumerate(names, 1)
        )
        return f"{opening_tag}<tbody><tr><th>Rank</th></tr>\n{rows}</tbody></table>"

    wikitable_tag = '<table class="wikitable">'
    non_matching_tables = "".join(
        render_table(opening_tag, ["Decoy, ZZ"])
        for opening_tag in [
            '<table class="wikitable-key">',
            '<table class="Wikitable">',
            '<table data-class="wikitable">',
            "<table title=\" class='wikitable'\" class=box>",
        ]
    )
    names = [
        "Hill &amp; Dale, CA",
        "A&#8211;B&#x2013;C&nbsp;, NY",
        "&amp;lt;Once&gt; &lt;b&gt;, NY",
        "No comma",
        ", Empty",
        " Albany<sup>[1]</sup>, NY",
        "1 < 2 &unknown;, NY",
        *["Albany, NY"] * 2,
        *[f"Town {n}, TX" for n in range(6)],
    ]
    pages = [
        non_matching_tables
        + render_table(wikitable_tag, names)
        + render_table(wikitable_tag, ["Later, ZZ"]),
        render_table(
            "<TABLE id=x CLASS = 'wide wikitable\tsortable'>", names[:3]
        ).replace("tr>", "TR>"),
        f"<!-- {render_table(wikitable_tag, ['Hidden, ZZ'])} -->"
        + render_table(wikitable_tag, ["Albany<!-- <tr> -->, NY"]),
        render_table(wikitable_tag, names[-6:]).replace("<td>3", "<td>3="),
        render_table(wikitable_tag, []),
        non_matching_tables,
        "<h1>Service unavailable</h1>",
        "",
        None,
    ]
    pages.append(pages[0])
    return [
        (n, datetime(2022, 1 + n, 28, 23, 59), html) for n, html in enumerate(pages)
    ]


def build_tables() -> dict[str, list]:
    """Build the rows of every input table deterministically, keyed by table name."""
    rng = random.Random(5)
    observations = _make_observations(rng)
    return {
        "observations": observations,
        "observation_updates": _make_updates(rng, observations),
        "price_lines": _make_price_lines(observations),
        "indicators": INDICATORS,
        "regions": REGIONS,
        "region_pages": _make_region_pages(),
        "zip_geo": ZIP_GEO,
        "zip_metro": ZIP_METRO,
        "cities": CITIES,
        "metro_names": METRO_NAMES,
        "metro_pages": _make_metro_pages(),
    }
