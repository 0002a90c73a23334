"""Small raw tables for tests. All countries, respondents and data quality issues are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wagemart.sources.tables import ANSWERS, LANGUAGE_LIST, PAY, SCHEMAS

START = datetime(2025, 2, 3)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

GENERIC_COUNTRIES = [f"Land {letter}" for letter in "ABCDEFGHIJKL"]

COUNTRY_MASTER = [
    ("GEO", "Georgia", "Highlands", "Asia"),
    ("KOR", "Korea, Republic of", "Coast", "Asia"),
    ("PRK", "South Korea", "Coast", "Asia"),
    ("XKX", "Kosovo", "Coast", "Europe"),
    ("PAD", "\u2003Île Padée\t", "Coast", "Europe"),
    ("ZER", "Zeroland", "Isles", "Oceania"),
    ("NAN", "Nanland", "Isles", "Oceania"),
    ("ICE", "Officeland", "Floes", "Polar"),
    ("OLD", "Old Name", "Isles", "Oceania"),
    ("NOR", "No Region", "Isles", None),
    ("NOS", "No Sub-Region", None, "Oceania"),
    *[
        (
            f"LA{name[-1]}",
            name,
            ("Coast", "Plains")[i % 2],
            ("Europe", "Europe", "Asia")[i % 3],
        )
        for i, name in enumerate(GENERIC_COUNTRIES)
    ],
]

ALIASES = [
    ("Sakartvelo", "survey", "Georgia"),
    ("Kartli", "survey", "Sakartvelo"),
    ("Old Name", "survey", "Land A"),
    ("Republic of Korea", "survey", "Korea, Republic of"),
    ("South Korea", "cost", "Korea, Republic of"),
    ("Lost", "cost", "Nowhere"),
]


def make_cost_row(country, cost_index):
    other_indices = [
        None if cost_index is None else round(cost_index + offset, 2)
        for offset in (-20, -9, 3, 7, 11)
    ]
    return (country, cost_index, *other_indices)


COSTS = [
    make_cost_row("Georgia", 40.0),
    make_cost_row("South Korea", 60.25),
    make_cost_row("Kosovo (Disputed Territory)", 28.0),
    make_cost_row(" Île Padée\u00a0", 20.45),
    make_cost_row("Zeroland", 0.0),
    make_cost_row("Nanland", math.nan),
    make_cost_row("Officeland", 100.0),
    make_cost_row("Lost", None),
    *[make_cost_row(name, 50 + 1.15 * i) for i, name in enumerate(GENERIC_COUNTRIES)],
]

LANGUAGES = ["Ada", "Basic", "C#", "C++", "Go", "SQL", "µ-lang", "ＡPL", "\U0001d538PL"]

_COMMON_ANSWERS = {
    "years_code_pro": ["1", "2", "4", "5", "7", "10", "11", "25", "Less than 1 year"],
    "dev_type": ["Developer, full-stack"] * 3 + ["Tester", 'Analyst, "insights"'],
    "ed_level": ["School", "Degree"],
    "org_size": ["2-7 people", "120-599 people"],
    "remote_work": ["Remote", "In-person"] * 2 + ["Mixed"],
    "employment": ["Employed, full-time"] * 3 + ["Employed, full-time;Student"],
    "industry": ["Retail", "Banks", None],
    "age": ["20 to 26", "27 to 34"],
}

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Unknown",
    "\tUnknown",
    "NA",
    "(all)",
    "remote",
    "\u3000Remote\u00a0",
]

_EDGE_CASE_ANSWERS = {
    **dict.fromkeys(_COMMON_ANSWERS, _EDGE_CASE_STRINGS),
    "country": [
        *(
            None,
            "",
            "Nomadic",
            " Nomadic",
            "Kosovo",
            "Kosovo ",
            "georgia",
            "Gorgia",
            "Atlantis",
        ),
        *(
            "Sakartvelo",
            "Kartli",
            "Old Name",
            "Republic of Korea",
            "South Korea",
            "North Korea",
        ),
        *(
            "Île Padée",
            "I\u0302le Padée",
            "Zeroland",
            "Nanland",
            "No Region",
            "No Sub-Region",
        ),
    ],
    "years_code_pro": [
        *(
            None,
            "",
            "2.7",
            "-0.5",
            "-3",
            " 007\t",
            "1e1",
            "+.5",
            "32767.9",
            "32768",
            "1e999",
        ),
        *("ten", "5+", "2,5", "NaN", "5d", "More than 50 years", " Less than 1 year"),
    ],
    LANGUAGE_LIST: [
        None,
        "",
        " ; ",
        "Go; SQL;;Go",
        "go;Unknown",
        "\u2003Ada",
        ";".join(LANGUAGES),
    ],
    "remarks": [" padded ", "word " * 3000],
}

_EDGE_CASE_PAY = [
    0.0,
    -0.0,
    -500.0,
    0.125,
    7.7e15,
    math.inf,
    -math.inf,
    *[None, math.nan] * 40,
]


def make_response(response_id, country="Georgia", pay=50_000.0, **answers):
    return {"response_id": response_id, "country": country, PAY: pay, **answers}


def make_delivery(delivery_id, response_id, hour, withdrawn=None, **answers):
    received_at = START + timedelta(days=60, hours=hour)
    metadata = {
        "delivery_id": delivery_id,
        "received_at": received_at,
        "withdrawn": withdrawn,
    }
    return {**make_response(response_id, **answers), **metadata}


def generate_edge_case_responses(count=2400, seed=1):
    """Generate responses with country skew, tied pay, edge cases and one heavily duplicated row."""
    rng = random.Random(seed)
    rows = []
    for row_index in range(count):
        row = {name: rng.choice(choices) for name, choices in _COMMON_ANSWERS.items()}
        row["country"] = (
            "Georgia" if rng.random() < 0.35 else rng.choice(GENERIC_COUNTRIES)
        )
        row[LANGUAGE_LIST] = ";".join(rng.sample(LANGUAGES, rng.randint(1, 5)))
        row[PAY] = round(rng.lognormvariate(11, 0.5), rng.choice([-4, -3, 0, 2, 3]))
        for name, choices in _EDGE_CASE_ANSWERS.items():
            if rng.random() < 0.08:
                row[name] = rng.choice(choices)
        if row_index % 60 == 0:
            row.update(country="Officeland", remote_work="In-person")
        if row_index < len(_EDGE_CASE_PAY):
            row[PAY] = _EDGE_CASE_PAY[row_index]
        row["response_id"] = row_index * 3 + rng.choice([-(10**6), 0, 0, 2**62])
        if row_index % 50:
            row["submitted_at"] = START + timedelta(minutes=rng.randrange(5 * 24 * 60))
        rows.append(row)

    hot_key_row = make_response(
        10**7 + 1, pay=61_000.0, submitted_at=START, **{LANGUAGE_LIST: "Go;SQL"}
    )
    resubmissions = [
        {**row, "response_id": 10**8 + i} for i, row in enumerate(rows[200:210])
    ]
    rows += [hot_key_row] * 300 + resubmissions + rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def generate_edge_case_deliveries(responses, count=300, seed=2):
    """Generate updates, inserts and withdrawals with timestamp ties, duplicates and one hot key."""
    rng = random.Random(seed)
    existing_ids = [row["response_id"] for row in responses[:80]]
    response_ids = (
        existing_ids + [existing_ids[0]] * 50 + [5 * 10**8 + i for i in range(30)]
    )
    rows = [
        {
            **make_delivery(
                i,
                rng.choice(response_ids),
                rng.randrange(4),
                rng.choice([None, False, True]),
            ),
            **{
                name: value
                for name, value in rng.choice(responses).items()
                if name in ANSWERS
            },
        }
        for i in range(count)
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


FILES = [
    (1, "hinted", "b_public.csv", "x"),
    (2, "hinted", "Z_PUBLIC.csv", ""),
    (3, "hinted", "all.csv", "x" * 50),
    (4, "by size", "a.csv", "1234"),
    (5, "by size", "c.csv", "ééé"),
    (6, "by size", "b.csv", "123456"),
    (7, "by size", ".public.csv", "hidden"),
    (8, "no data", "public.CSV", "x"),
    (9, "no data", "public.csv.bak", "x"),
]


def write_table(path: Path, table: str, rows) -> None:
    """Write rows (dicts, or tuples in column order) as a single Parquet file of a raw table."""
    column_types = dict(column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(folder: Path, **tables) -> str:
    """Write a source folder. Tables not given are the country tables above, or else empty."""
    defaults = {
        "country_master": COUNTRY_MASTER,
        "cost_indices": COSTS,
        "country_aliases": ALIASES,
    }
    for table in SCHEMAS:
        rows = tables.get(table, defaults.get(table, []))
        write_table(folder / f"{table}.parquet" / "part-0.parquet", table, rows)
    return str(folder)
