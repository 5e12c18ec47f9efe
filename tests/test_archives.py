"""Tests for CSV archive ingestion. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from eventweir.session import create_local_df
from eventweir.sources.archives import parse_archive_lines
from tests.builders import values


def make_csv_line(target: str = "1", last: str = "28") -> str:
    return ",".join([target, *map(str, range(1, 28)), last])


def test_accepts_only_lines_of_finite_decimal_numbers(spark):
    valid_cases = {
        make_csv_line("1.000e+00"): (1, 28.0),
        make_csv_line("1.7", " -.5 "): (1, -0.5),
        make_csv_line("-0.9", '"2e3"'): (0, 2000.0),
        make_csv_line(' "-17e-1" ', "+3."): (-1, 3.0),
        make_csv_line("9223372036854775807.9"): (2**63 - 1, 28.0),
        make_csv_line(".5", '28,more,"fields'): (0, 28.0),
    }
    invalid_lines = [
        "",
        "1,2,3",
        make_csv_line("label"),
        make_csv_line("9223372036854775808"),
        make_csv_line("1e19"),
        make_csv_line('"1,5"'),
    ]
    invalid_lines += [
        make_csv_line(last=field)
        for field in ("", "NaN", "inf", "1e999", "1.5f", "0x10", "1 2", '"1')
    ]
    lines_df = create_local_df(
        spark,
        ({"line_text": text} for text in [*valid_cases, *invalid_lines]),
        "line_text string",
    )
    parsed_rows = parse_archive_lines(lines_df).collect()
    assert {
        row.line_text: (row.target, row.vector[-1]) for row in parsed_rows if row.good
    } == valid_cases
    assert [row.line_text for row in parsed_rows if row.good is False] == invalid_lines
