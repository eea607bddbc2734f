"""Generates a small dataset sampled from pools of edge-case values.

All names, notes and malformed lines are synthetic. The pools are deliberately small to produce
duplicate keys, tied dates and null-to-null comparisons.
"""

import random
from datetime import date

from salesmart.sources.feeds import FEEDS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

CUSTOMER_IDS = [None, 0, -3, 2**62, *range(1, 25)]
CUSTOMER_NUMBERS = [
    None,
    "",
    "  ",
    "kn1",
    " KN2",
    *(f"KN{number}" for number in range(1, 30)),
]
NAMES = [
    None,
    "",
    " ",
    "Ana",
    " Ana ",
    "ana",
    "\tBo",
    "\u00a0Bo",
    "Éva",
    "E\u0301va",
    "～",
    "😀",
]
CATEGORY_IDS = ["AA-BB", "AA-CC", "DD-EE", "ZZ-ZZ", "AA_BB"]
PRODUCT_NUMBERS = ["", "p-1", "P-1 ", *(f"P-{number}" for number in range(1, 9))]
DAYS = [
    None,
    date(1500, 3, 1),
    date(2020, 2, 29),
    date(2022, 1, 1),
    date(2023, 1, 31),
    date(2024, 2, 28),
    date(9999, 12, 31),
]
BIRTH_DAYS = [
    None,
    date(1, 1, 1),
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(1976, 1, 15),
    date(1976, 1, 16),
    date(1992, 2, 29),
    date(2006, 1, 15),
    date(2006, 1, 16),
    date(2026, 1, 15),
    date(2026, 1, 16),
]
VALID_INT_DATES = [
    20210131,
    20220101,
    20220131,
    20230131,
    20230228,
    20240229,
    20241231,
    20250101,
    20250228,
    20251216,
]
EDGE_CASE_INT_DATES = [
    None,
    0,
    -20240101,
    INT_MIN,
    INT_MAX,
    2024011,
    202401311,
    20230229,
    20231301,
    20230100,
    19000229,
    10000101,
    15821010,
    18991231,
    20260214,
    20260215,
    20500102,
    99991231,
]
MEASURES = [None, 0, -1, -7, 1, 1, 2, 2, 3, 5, 25, 50, 5000]
MALFORMED_FIELDS = [
    "",
    " ",
    "n/a",
    "12.50",
    "+07",
    " 12 ",
    "\t12",
    "1 2",
    "+",
    "--1",
    "1e3",
    "12\u2028",
    "١٢",
    "2147483648",
    "-2147483648",
    "9223372036854775808",
    "0000-00-00",
    "0000-01-01",
    "2024-02-30",
    "2024-2-3",
    "2024",
    " 2024-02-29 ",
    "2024-02-29 10:00",
    "31/12/2024",
    '"a,b"',
    'a"b\\',
    "#\x00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for the six extracts and a line archive."""
    rng = random.Random(seed)
    tables = _generate_feeds(rng, scale=4)
    tables["crm_sales_details"] += [
        ("O-1", "P-1", 1, 20230131, 20230131, 20230131, INT_MIN, -1, 0),
        ("O-1", "P-2", 2, 20230131, 20230131, 20230131, INT_MAX, 70_001, 40_004),
        ("O-2", "P-3", 3, 20230131, 20230131, 20230131, 7, INT_MIN, None),
        ("O-2", "P-4", 4, 20230131, 20230131, 20230131, None, 3, INT_MIN),
    ]
    tables["feed_lines"] = [("notes/readme.txt", 2, "other", date(2026, 1, 8), "1,2,3")]
    for day in (8, 9, 11):
        rows_by_feed = _generate_feeds(rng, scale=1)
        for feed in FEEDS:
            folder = {
                8: "_in box",
                9: "Выгрузка стран клиентов за январь" * 2,
                11: "x" * 300,
            }[day]
            path = f"{folder}/{day}=100%+ü/../{feed.name}~[1].csv"
            lines = _to_csv_lines(rng, feed.raw_schema.names, rows_by_feed[feed.name])
            # Day 9 files have an empty header; day 11 files are missing the header (line 1).
            if day == 9:
                lines[0] = ""
            numbered_lines = enumerate(lines, start=3 if day == 11 else 1)
            tables["feed_lines"] += [
                (path, line_no, feed.name, date(2026, 1, day), line)
                for line_no, line in numbered_lines
            ]
    tables["feed_lines"].append(
        ("", 1, "erp_loc_a101", date(2026, 1, 12), "only,a header")
    )
    rng.shuffle(tables["feed_lines"])
    return tables


def _generate_feeds(rng: random.Random, scale: int) -> dict[str, list[tuple]]:
    def generate_rows(count: int, *value_pools: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, value_pools)) for _ in range(count * scale)]
        return rows + rng.sample(rows, len(rows) // 8)

    customer_numbers = [number for number in CUSTOMER_NUMBERS if number is not None]
    product_keys = [None, "", "AA", "AA-BB-"]
    product_keys += [
        f"{rng.choice(CATEGORY_IDS)}-{number}" for number in PRODUCT_NUMBERS * 2
    ]
    int_dates = VALID_INT_DATES * 8 + EDGE_CASE_INT_DATES
    labels = [None, "", "Tents", "tents", " Tents ", "Boats"]
    return {
        "crm_cust_info": generate_rows(
            12,
            CUSTOMER_IDS,
            CUSTOMER_NUMBERS,
            NAMES,
            NAMES,
            [None, "", "M", " s ", "Married", "S\t"],
            [None, "m", "F ", "Male", "F\n"],
            DAYS,
        ),
        "crm_prd_info": generate_rows(
            15,
            [None, 0, *range(1, 40)],
            product_keys,
            NAMES,
            [None, -5, 0, 99, 100, 500, 501, 1000, 1001],
            [None, "R ", "m", " s", "T", "X"],
            DAYS,
            DAYS,
        ),
        "crm_sales_details": generate_rows(
            60,
            [None, "", " O-1", *(f"O-{number}" for number in range(1, 90))],
            [None, "P-0", *PRODUCT_NUMBERS],
            [99, *CUSTOMER_IDS],
            int_dates,
            int_dates,
            int_dates,
            MEASURES,
            MEASURES,
            MEASURES,
        ),
        "erp_cust_az12": generate_rows(
            10,
            [None]
            + [
                prefix + number
                for prefix in ("", "NAS", "nAs", " NAS")
                for number in customer_numbers
            ],
            BIRTH_DAYS,
            [None, "", "M", "female ", "MALE", "\u00a0F", "unknown"],
        ),
        "erp_loc_a101": generate_rows(
            10,
            [None]
            + [
                key.replace("N", variant)
                for variant in ("N-", "-N-", "N–")
                for key in customer_numbers
            ],
            [None, "", " ", "us", "USA ", "DE", " Norway", "n/a", "Poland\t", "日本"],
        ),
        "erp_px_cat_g1v2": generate_rows(
            2, [None, "", "AA_BB", "AA_CC", "DD_EE", "XX_YY"], labels, labels, labels
        ),
    }


def _to_csv_lines(
    rng: random.Random, columns: list[str], rows: list[tuple]
) -> list[str]:
    def format_field(value: object) -> str:
        if rng.random() < 0.1:
            return rng.choice(MALFORMED_FIELDS)
        return "" if value is None else str(value).replace("\n", " ")

    header = ",".join(columns)
    lines = [",".join(map(format_field, row)) for row in rows] + [
        "",
        "  ",
        "\t",
        ",",
        "7",
        header,
    ]
    rng.shuffle(lines)
    return [header, *lines]
