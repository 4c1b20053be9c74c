"""Test data builders. All codes and values are synthetic, and malformed lines are intentional."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from placekin.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
OBSERVATION_SCHEMA = "indicator_id string, locale string, interval_id string, dimension_id string, value double"
ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Balanced, ragged and constant indicators. Values are yearly from 2001; None marks a missing observation.
SMALL_SERIES = [
    ("T:BAL", "US:ST:AA", "S>a", [10, 20, 30, 10, 30]),
    ("T:BAL", "US:ST:BB", "S>a", [20, 30, 10, 30, 20]),
    ("T:BAL", "US:ST:CC", "S>a", [30, 10, 20, 20, 10]),
    ("T:BAL", "US:ST:AA", "S>b", [30, 10, 20, 30, 10]),
    ("T:BAL", "US:ST:BB", "S>b", [10, 20, 30, 20, 30]),
    ("T:BAL", "US:ST:CC", "S>b", [20, 30, 10, 10, 20]),
    ("T:BAL", "US", "S>a", [999, 999, 999, 999, 999]),
    ("T:RAG", "US:ST:AA", "S>a", [1, 2, 4, 3, 6, 5]),
    ("T:RAG", "US:ST:BB", "S>a", [2, 1, 5, 7, 4]),
    ("T:RAG", "US:ST:CC", "S>a", [9, 4, 1, 2]),
    ("T:RAG", "US:ST:DD", "S>a", [None, None, None, None, None, None, 8]),
    ("T:RAG", "US:ST:DD", "S>b", [7]),
    ("T:RAG", "US:ST:EE", "S>c", [3]),
    ("T:RAG", "US:ST:AA:CO:001", "S>a", [20]),
    ("T:CON", "US:ST:AA", "S>a", [5, 5, 5, 5, 5]),
    ("T:CON", "US:ST:BB", "S>a", [5, 5, 5, 5, 5]),
]
EDGE_CASE_LOCALES = [
    "us",
    "USA",
    "US:ST",
    "US::BK",
    " US:ST:AA",
    "US:ST:\uff21",
    "US:ST:\U0001f3d4",
    'US:ST:"q", ',
    "::",
]
EDGE_CASE_INTERVALS = [
    "y1:2003",
    "2003",
    "Y5:2003",
    "Y1:2003\n",
    "Y1:\u0662\u0660\u0660\u0663",
    "Y1:20030",
]
EDGE_CASE_DIMENSIONS = [
    "S>a,b",
    'S>"q"',
    "S>{x}",
    "S>b\\c",
    " S>a ",
    "nUlL",
    "S>",
    "a",
    "S>\u00e9",
    "S>e\u0301",
    "S>x\ny",
]
EDGE_CASE_VALUES = [
    "n/a",
    "NaN",
    "inf",
    "<5",
    "12.5d",
    "1e999",
    " 1e3 ",
    "+.5",
    "5.",
    "2E-04",
    ".",
    "0x10",
    "\u0663",
    "",
]


def make_small_panels() -> list[tuple]:
    return [
        (indicator, locale, f"Y1:{year}", dimension, float(value))
        for indicator, locale, dimension, values in SMALL_SERIES
        for year, value in enumerate(values, start=2001)
        if value is not None
    ]


def make_random_panel(
    indicator: str,
    locales: list[str],
    dimensions=("S>a", "S>b"),
    n_years=8,
    fill=0.85,
    noise=0.5,
    digits=3,
) -> list[tuple]:
    """Generate a ragged panel with a random level and linear trend for each locale."""
    rng = random.Random(indicator)
    coefficients = {locale: (rng.gauss(0, 3), rng.gauss(0, 1)) for locale in locales}
    return [
        (
            indicator,
            locale,
            f"Y1:{year}",
            dimension,
            round(rng.gauss(level + trend * (year - 2005), noise), digits),
        )
        for locale, (level, trend) in coefficients.items()
        for dimension in dimensions
        for year in range(2001, 2001 + n_years)
        if rng.random() < fill
    ]


def make_state_codes(count: int) -> list[str]:
    return ["US:ST:MN", *(f"US:ST:{number:03}" for number in range(1, count))]


def to_tsv_lines(rows: list[tuple]) -> list[str]:
    return ["\t".join(map(str, row)) for row in rows]


def to_csv_lines(rows: list[tuple]) -> list[str]:
    return [
        "indicator_id,locale,interval,dimension_id,value",
        *(",".join(map(str, row)) for row in rows),
    ]


def write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def _make_edge_case_observations() -> list[tuple]:
    rng = random.Random(7)
    counties = [f"US:ST:MN:CO:{number}" for number in range(6)]
    rows = make_small_panels()
    rows += make_random_panel("D.x:RATE", ["US", *make_state_codes(14), *counties])
    rows += make_random_panel(
        "D.x:COUNT", make_state_codes(9), dimensions=("S>a", "S2>a", "S>b"), fill=0.6
    )
    rows += make_random_panel(
        "D.x:FLAG", make_state_codes(14), n_years=3, fill=0.4, digits=-1
    )
    rows += make_random_panel(
        "nameless",
        [*make_state_codes(6), *EDGE_CASE_LOCALES],
        dimensions=EDGE_CASE_DIMENSIONS,
        n_years=6,
        fill=0.7,
    )
    rows += [
        ("D.x:RATE", locale, interval, "S>a", rng.random())
        for locale in make_state_codes(3)
        for interval in EDGE_CASE_INTERVALS
    ]
    rows += [
        ("D.x:RATE", "US:ST:001", "Y1:1990", "S>a", 8206500.1),
        ("D.x:RATE", "US:ST:002", "Y1:2002", "S>b", 9e3),
    ]
    rows += [
        ("LARGE", locale, f"Y1:{year}", "S>a", 8206500.1)
        for locale in make_state_codes(3)
        for year in range(2001, 2008)
    ]
    rows += [
        ("ZERO", locale, "Y1:2001", "S>a", zero)
        for locale in ("US", "US:ST:MN")
        for zero in (0.0, -0.0)
    ]
    rows += [
        ("NATION", "US", "Y1:2001", "S>a", 1.0),
        ("UNUSABLE", "US:ST:MN", "Y1:2001", "S>a", None),
    ]
    valid_row = ("D.x:RATE", "US:ST:MN", "Y1:2009", "S>a", 1.0)
    rows += [
        (*valid_row[:i], invalid_key, *valid_row[i + 1 :])
        for i in range(4)
        for invalid_key in (None, "")
    ]
    rows += [(*valid_row[:4], value) for value in (None, NAN, INF, -INF)]
    duplicates = rng.sample([row for row in rows if row[0] == "D.x:COUNT"], 30)
    rows += (
        duplicates
        + duplicates[:10]
        + [(*row[:4], row[4] + 1) for row in duplicates[5:20]]
    )
    return [(*row, rng.randint(1, 8)) for row in rows] + [
        ("WITHDRAWN", "US:ST:MN", "Y1:2001", "S>a", 1.0, 1)
    ]


def _number_lines(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    tsv_panel = make_random_panel("TSV:A", make_state_codes(5))
    csv_panel = make_random_panel("CSV_A", make_state_codes(5))
    tsv_files = {
        11: [
            *to_tsv_lines(tsv_panel[::2]),
            "",
            " \t ",
            "only\tthree\tfields",
            "TSV:A US:ST:MN Y1:2001 S>a 1",
        ],
        12: [
            *to_tsv_lines(tsv_panel[1::2]),
            '#I\t"US\tY1:2001\ta\\b\t1\textra\tmore',
            "\tUS\tY1:2001\tS>a\t1",
        ],
        13: [f"D.x:RATE\tUS:ST:MN\tY1:2001\tS>a\t{value}" for value in EDGE_CASE_VALUES]
        * 2,
        14: [""],
        15: to_tsv_lines(tsv_panel[:3]),
        16: ["\ufeffI\tUS\tY1:2001\ta\u2028b\t1"],
    }
    csv_files = {
        21: [
            *to_csv_lines(csv_panel[::2]),
            "",
            " \t",
            "a,b",
            "a,b,c,d,1,f",
            'a,b,c,"d,1',
            'a,b,c,"d"x,1',
            'a,b,c"c,"",1',
        ],
        22: [
            '"value",dimension_id,interval,locale,value',
            *to_csv_lines([row[::-1] for row in csv_panel[1::2]])[1:],
        ],
        23: [
            "locale,interval,dimension_id,value",
            *(f'US,Y1:2001,"a,""b""\\",{value}' for value in EDGE_CASE_VALUES),
        ],
        24: [
            "indicator_id,locale,dimension_id,value,,n",
            "I,US,a,1, , -7 ",
            "I,US,a,1234567890123456789,,+8",
        ],
        25: ["locale,value"],
        26: ["", "I,US,Y1:2001,a,1"],
        27: ['"indicator_id,locale', "I,US"],
    }
    source_files = [
        (1, "archive/a.tsv", datetime(2024, 3, 2)),
        (2, "archive/a.tsv", datetime(2024, 3, 21, 23, 59)),
        (3, "archive/v1.2/b.tsv", datetime(2024, 3, 5)),
        (4, "archive/v1.2/b.tsv", datetime(2024, 3, 5)),
        (5, None, datetime(2024, 3, 20)),
        (6, "c.tsv", datetime(2024, 3, 1)),
        (7, "d.tsv", datetime(2024, 3, 3)),
        (9, "d.tsv", datetime(2024, 3, 25)),
        (10, "archive/", datetime(2024, 3, 1)),
        (11, "in/TSV.A.tsv", datetime(2024, 3, 4)),
        (12, "in/TSV.A.more.tsv", datetime(2024, 3, 24)),
        (13, "in/figures.tsv", datetime(2024, 3, 4)),
        (21, "out/first.csv", datetime(2024, 3, 4)),
        (22, "r\u00e9vision 2.1/CSV_A.update.csv", datetime(2024, 3, 24)),
        (23, "out/.hidden.csv", datetime(2024, 3, 6)),
        (24, None, datetime(2024, 3, 6)),
    ]
    request_params = [
        ("D.x:RATE", "US:ST:MN", count) for count in (3, 3, None, 0, -1, 12, 2**31 - 1)
    ]
    request_params += [
        ("T:CON", "US:ST:AA", 5),
        ("T:BAL", "US", 5),
        ("other", "US:ST:MN", 5),
    ]
    request_params += [(None, "US:ST:MN", 5), ("T:BAL", "", 5), ("T:BAL", None, None)]
    requests = [
        (i, datetime(2024, 3, 28 - i), *params)
        for i, params in enumerate(request_params)
    ]
    return {
        "observations": _make_edge_case_observations(),
        "tsv_lines": _number_lines(tsv_files),
        "csv_lines": [
            *_number_lines(csv_files),
            (28, 2, "locale,value"),
            (28, 3, "US,1"),
        ],
        "source_files": source_files,
        "peer_requests": requests * 3,
        "locales": [
            ("US", "Nation"),
            ("US:ST:MN", 'Lac "\u00e9", North'),
            ("US:ST:001", None),
            ("US:ST:ZZ", "Unused"),
        ],
    }


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the schema of table ``name``."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
