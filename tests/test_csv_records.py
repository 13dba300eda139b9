"""Test CSV parsing against a character-level reference parser. All malformed lines are synthetic."""

import os
import random
from collections import Counter
from datetime import datetime

from forecourt.schema import LANDING_SCHEMA
from forecourt.sources.landing import (
    get_rejected_records,
    parse_valid_records,
    read_csv_folder,
    extract_record_lines,
)
from tests.awkward_data import CORRUPT_LINES
from tests.support import (
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

NUMBER_BITS = {3: 64, 4: 32, 6: 32, 7: 32, 8: 32}
SPECIAL_CHARACTERS = "a \t\r\\#'\x00\x0b\x85 ﻿￿🚗"


def split_fields(line):
    """Split a CSV line into unquoted fields, or return None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def parse(line):
    """Parse a CSV line into typed values, or return the rejection reason."""
    fields = split_fields(line)
    if fields is None:
        return "quoting"
    if len(fields) != 12:
        return "field_count"
    values = [text or None for text in fields]
    for index, bits in NUMBER_BITS.items():
        if values[index] is not None:
            digits = values[index].removeprefix("-")
            if not (digits.isascii() and digits.isdigit()):
                return "number"
            values[index] = int(values[index])
            if not -(2 ** (bits - 1)) <= values[index] < 2 ** (bits - 1):
                return "number"
    return tuple(values)


def random_line(rng):
    def random_numeric_field(bits):
        offset = rng.choice([-1, -1, -1, 0, 1]) * 10 ** rng.randrange(bits // 4)
        near_limit = 2 ** (bits - 1) + offset
        digits = "0" * rng.choice([0, 0, 25]) + str(
            rng.choice([0, 7, 2024, near_limit])
        )
        return rng.choice(["", digits, digits, f"-{digits}"])

    fields = []
    for index in range(12):
        is_quoted = rng.random() < 0.4
        alphabet = SPECIAL_CHARACTERS + '""",,' if is_quoted else SPECIAL_CHARACTERS
        text = "".join(rng.choices(alphabet, k=rng.randrange(4)))
        text = (
            random_numeric_field(NUMBER_BITS[index]) if index in NUMBER_BITS else text
        )
        fields.append('"' + text.replace('"', '""') + '"' if is_quoted else text)
    line = ",".join(fields)
    if rng.random() < 0.4:
        index = rng.randrange(len(line))
        line = (
            line[:index]
            + rng.choice(['"', ",", "", " ", "+", "-"])
            + line[index + rng.randrange(2) :]
        )
    return line


def make_lines_df(spark, text):
    return extract_record_lines(
        make_df(spark, LANDING_SCHEMA, [("a.csv", datetime(2025, 1, 1), text)])
    )


def test_random_lines_match_reference_parser(spark):
    rng = random.Random(1)
    lines = [*CORRUPT_LINES, *(random_line(rng) for _ in range(20_000))]
    parsed = [
        (line_no, line, parse(line)) for line_no, line in enumerate(lines, 2) if line
    ]
    expected_valid = Counter(
        ("a.csv", *result) for _, _, result in parsed if isinstance(result, tuple)
    )
    expected_rejected = Counter(
        ("a.csv", *row) for row in parsed if isinstance(row[2], str)
    )
    assert {row[3] for row in expected_rejected} == {"quoting", "field_count", "number"}
    assert expected_valid.total() > 5000

    lines_df = make_lines_df(spark, "\r\n".join(["header", *lines]))
    assert collect_multiset(parse_valid_records(lines_df)) == expected_valid
    assert collect_multiset(get_rejected_records(lines_df)) == expected_rejected


def test_long_fields_are_not_truncated(spark):
    name = 'a,"' * 200_000
    line = 'B,D,M,1,1,T,1,1,2024,"' + name.replace('"', '""') + '",n,p'
    lines_df = make_lines_df(
        spark, "\n".join(["header", line, line + '"', "," * 500_000])
    )
    assert collect_rows(parse_valid_records(lines_df).select("branch_name")) == [
        (name,)
    ]
    assert collect_multiset(get_rejected_records(lines_df).select("reason")) == {
        ("quoting",): 1,
        ("field_count",): 1,
    }


def test_large_file_is_repartitioned_before_validation(spark):
    rejected_df = get_rejected_records(make_lines_df(spark, "broken\n" * 100_000))
    post_shuffle_plan, _, pre_shuffle_plan = get_physical_plan(rejected_df).partition(
        "Exchange"
    )
    assert "RLIKE" in post_shuffle_plan and "RLIKE" not in pre_shuffle_plan
    assert rejected_df.count() == 99_999


def test_csv_folder_is_read_with_landing_schema(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        b'head\r\nB,D,M,9,3,T,1,2,2024,"a, b",n,p\r\n\r\nbroken'
    )
    files_df = read_csv_folder(spark.read, str(tmp_path))
    assert files_df.dtypes == make_df(spark, LANDING_SCHEMA, []).dtypes
    lines_df = extract_record_lines(files_df)
    assert collect_rows(parse_valid_records(lines_df)) == [
        ("one.csv", "B", "D", "M", 9, 3, "T", 1, 2, 2024, "a, b", "n", "p")
    ]
    assert collect_rows(get_rejected_records(lines_df)) == [
        ("one.csv", 4, "broken", "field_count")
    ]


def test_landed_at_is_utc_regardless_of_session_time_zone(spark, tmp_path):
    (tmp_path / "one.csv").write_text("head")
    os.utime(tmp_path / "one.csv", (86_400, 86_400))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        landed_at_df = read_csv_folder(spark.read, str(tmp_path)).select("landed_at")
        assert collect_rows(landed_at_df) == [(datetime(1970, 1, 2),)]


def test_zero_byte_files_are_included(spark, tmp_path):
    for name, text in {"one.csv": "head", "empty.csv": "", "_SUCCESS": ""}.items():
        (tmp_path / name).write_text(text)
    files_df = read_csv_folder(spark.read, str(tmp_path)).drop("landed_at")
    assert sorted(collect_rows(files_df)) == [("empty.csv", ""), ("one.csv", "head")]
