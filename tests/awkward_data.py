"""Generators for small test tables with a high density of edge cases.

All values, including the corrupt CSV lines, are synthetic.
"""

import random
from datetime import datetime, timedelta

from forecourt.schema import DEALER, DIMENSIONS, SALES_COLUMNS
from tests.support import make_sale

# The last two sort differently by code point than by UTF-16 code unit.
NAMES = [None, "", " ", "Ace", "ace", " ACE  ", "Café", "Café", 'a,"b"', "～", "🚗"]
REVENUES = [None, 0, -300, 100, 100, 120, 400, 401, 25, 24, 5_000_000_000]
UNITS = [None, 0, -1, 1, 1, 1, 2, 3]
YEARS = [None, 2022, 2023, 2023, 2024, 2024, 2024, 1899, 3000, -5, 2**31 - 1, -(2**31)]
MONTHS = [None, 0, 1, 1, 2, 2, 12, 12, 13]
DAYS = [None, 0, 1, 1, 4, 28, 28, 29, 31]

CORRUPT_LINES = [
    "",
    " ",
    "\r",
    "end of export",
    ",,,,,,,,,,,",
    ",,,,,,,,,,,,",
    '"","","","","","","","","","","",""',
    'B1,D1,M1,5,1,T1,1,1,2024,20" wheels,n,p',
    'B1,D1,M1,5,1,T1,1,1,2024,n,n,"cut off',
    'B1,D1,M1,5,1,T1,1,1,2024, "padded",n,p',
    'B1,D1,M1,"-007","1",T1,1,1,2024,"back\\","""",""""""',
    "B1,D1,M1,+5,1,T1,1,1,2024,n,n,p",
    "B1,D1,M1, 5,1,T1,1,1,2024,n,n,p",
    "B1,D1,M1,5.0,1,T1,1,1,2024,n,n,p",
    "B1,D1,M1,-,1,T1,1,1,2024,n,n,p",
    "B1,D1,M1,٥,1,T1,1,1,2024,n,n,p",
    "B1,D1,M1,9223372036854775808,1,T1,1,1,2024,n,n,p",
    "B1,D1,M1,5,2147483648,T1,1,1,2024,n,n,p",
    "#B1, D1 ,M1,5,-2147483648,T1,1,1,2024,a\rb,\\N,null",
    "﻿B9,D9,M9,5,1,T9,1,1,2024,n,n,p ",
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every table in a data folder. A third of the sales and facts share ids."""
    rng = random.Random(seed)
    members_by_dim = {dim: _generate_members(rng, dim) for dim in DIMENSIONS}
    return {
        "bronze_car_sales": _generate_sales(rng, 300),
        "incremental_car_sales": _generate_sales(rng, 300),
        "landing_files": _generate_files(rng),
        "stored_fact_sales": _generate_facts(rng, members_by_dim, 300),
        **{f"stored_{dim.table}": rows for dim, rows in members_by_dim.items()},
    }


def _generate_ids(dimension):
    base_id = make_sale()[dimension.id]
    return [
        base_id,
        base_id[:-1] + "2",
        base_id[:-1] + "3",
        "",
        None,
        base_id.lower(),
        " ",
        f"-{base_id}",
    ]


def _generate_sales(rng, count):
    rows = []
    for i in range(count):
        row = make_sale(
            revenue=rng.choice(REVENUES),
            units_sold=rng.choice(UNITS),
            sale_year=rng.choice(YEARS),
            sale_month=rng.choice(MONTHS),
            sale_day=rng.choice(DAYS),
            product_name=rng.choice([None, "Axo", "Axo", "AXO", "Bex"]),
            batch_no=rng.randint(1, 6),
            landed_at=datetime(2025, 1, 1) + timedelta(hours=8 * rng.randrange(6)),
        )
        if i % 9 >= 3:
            for dim in DIMENSIONS:
                row[dim.id] = rng.choices(_generate_ids(dim), [9, 9, 4, 1, 1, 1, 1, 1])[
                    0
                ]
            for id_column, name_column in (
                ("branch_id", "branch_name"),
                ("dealer_id", "dealer_name"),
            ):
                has_fixed_name = row[id_column] and row[id_column].endswith("2")
                row[name_column] = (
                    f"Name of {row[id_column]}" if has_fixed_name else rng.choice(NAMES)
                )
        rows.append(row)
    return rows + rng.choices(rows, k=count // 10) + [make_sale()] * (count // 10)


def _generate_members(rng, dimension):
    ids = [*_generate_ids(dimension)[:5], _generate_ids(dimension)[1], None, "unused"]
    keys = [-4, 0, 1, 2, 3, 7, 2**33, 2**33 + 5]
    rng.shuffle(keys)
    attributes = dimension.member_columns[1:]
    return [
        {dimension.key: key, dimension.id: member_id}
        | {name: rng.choice(NAMES) for name in attributes}
        for key, member_id in zip(keys, ids)
    ]


def _generate_facts(rng, members_by_dim, count):
    rows = []
    for i in range(count):
        row = {
            "revenue": rng.choice(REVENUES[:5]),
            "units_sold": rng.choice([None, 1, 1, 1]),
        }
        row["rev_per_unit"] = rng.choice([None, 100.0, 100.0, 100.0])
        for dim, members in members_by_dim.items():
            keys = [member[dim.key] for member in members]
            # The orphaned foreign key equals the next surrogate key a naive load would assign.
            choices = [*keys[:6], None, max(keys) + 1]
            use_hot_key = i % 9 < 3
            row[dim.key] = (
                keys[0]
                if use_hot_key
                else rng.choices(choices, [6, 6, 2, 1, 1, 6, 1, 1])[0]
            )
        rows.append(row)
    dealer_key, duplicate_dealer_key = (
        members_by_dim[DEALER][i][DEALER.key] for i in (1, 5)
    )
    duplicate_facts = [
        row | {DEALER.key: duplicate_dealer_key}
        for row in rows
        if row[DEALER.key] == dealer_key
    ]
    return rows + duplicate_facts + rng.choices(rows, k=count // 5)


def _generate_files(rng):
    header = ",".join(SALES_COLUMNS)
    lines = [_to_csv_line(row) for row in _generate_sales(rng, 120)]
    texts = [
        "",
        header,
        lines[0],
        "\n" + lines[1],
        "﻿" + "\r\n".join([header, *lines[:60], header, *CORRUPT_LINES]) + "\r\n",
        "\n".join([header, *CORRUPT_LINES, *lines[60:]]),
        f"{header}\n{lines[2]}\r",
        f"{header}\n{lines[2]}\r",
    ]
    return [
        (f"export_{i}.csv", datetime(2025, 4, 1), text) for i, text in enumerate(texts)
    ]


def _to_csv_line(row):
    fields = ["" if row[name] is None else str(row[name]) for name in SALES_COLUMNS]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if "," in text else text for text in fields
    )
