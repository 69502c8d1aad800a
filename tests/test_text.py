"""Tests for parsing and formatting numbers and CSV text."""

from __future__ import annotations

import csv
import itertools
import logging
import math
import re

import pytest

from crashlens.functions import parsing
from crashlens.functions.formatting import format_three_decimals
from crashlens.functions.literals import constant, literal
from crashlens.jobs.ingest import load_combined
from crashlens.plans import ingest
from crashlens.sources.csv_files import read_csv, write_csv
from crashlens.sources.tables import create_local_table
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import sorted_rows


def evaluate_expression(
    spark, expression: str, values, sql_type: str = "string"
) -> dict:
    input_df = create_local_table(
        spark, [(value,) for value in values], f"value {sql_type}"
    )
    return dict(sorted_rows(input_df.selectExpr("value", expression)))


def test_parse_whole_number_accepts_only_exact_integers(spark):
    expected = {
        " +03 ": 3,
        "3.": 3,
        "-3.000": -3,
        "2.5e1": 25,
        "300e-2": 3,
        "0e999999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["3." + "0" * 40 + "1", "1e-400", "1e400", "9223372036854775808.0"]
        ),
        **dict.fromkeys(
            ["", ".", "e3", "3e", "0x3", "3\n", "\t3", "٣", "1,000", "NaN"]
        ),
    }
    assert (
        evaluate_expression(spark, parsing.parse_whole_number("value"), expected)
        == expected
    )


def test_parse_csv_cells_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"', repeat=n)
    ]
    is_well_formed = re.compile(r'("([^"]|"")*"|a*)(,("([^"]|"")*"|a*))*').fullmatch
    expected = {
        line: next(csv.reader([line])) if is_well_formed(line) else None
        for line in lines
    }
    assert (
        evaluate_expression(spark, parsing.parse_csv_cells("value"), lines) == expected
    )


def test_parse_csv_cells_handles_very_long_quoted_cell(spark):
    line = '1,"' + 'a""' * 100_000 + '"'
    assert evaluate_expression(spark, parsing.parse_csv_cells("value"), [line])[
        line
    ] == ["1", 'a"' * 100_000]


def test_format_three_decimals_matches_python_rounding(spark):
    midpoints = [n / 2000 for n in range(-2001, 4001, 2)]
    values = [
        *midpoints,
        *(math.nextafter(v, 0) for v in midpoints),
        1e-9,
        1234567.8915,
        1e15,
    ]
    expected = {value: f"{value:.3f}" for value in values}
    assert (
        evaluate_expression(spark, format_three_decimals("value"), values, "double")
        == expected
    )


def test_literals_round_trip_edge_case_values(spark):
    values = [*EDGE_CASE_STRINGS, "\\u0041", 0.1 + 0.2, -math.inf, -(2**63)]
    result_df = spark.range(1).selectExpr(
        constant(EDGE_CASE_STRINGS, "array<string>"), *map(literal, values)
    )
    assert list(result_df.first()) == [EDGE_CASE_STRINGS, *values]


def test_read_csv_validates_header(spark, tmp_path):
    df = create_local_table(spark, [(1, 2)], "a int, b int")
    for _ in range(2):
        write_csv(df, str(tmp_path))
    assert sorted_rows(read_csv(spark, str(tmp_path), df.schema)) == [(1, 2)]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "b int, a int").collect()


def test_load_combined_derives_schema_from_external_csv_header(spark, tmp_path):
    records = [("LOCATION_NOTE", "Shaa", "HUMRAT_TEUNA", "SHAA", "year_source")]
    records += [('two\n"lines"', 1, 2.9, "7.0", 2024), ("", 1, "NA", "", 2023)]
    with (tmp_path / "combined.csv").open("w", newline="") as file:
        csv.writer(file).writerows(records)
    typed_df = load_combined(
        spark, str(tmp_path / "combined.csv"), str(tmp_path / "typed")
    )
    assert typed_df.columns == [
        "row_id",
        "humrat_teuna",
        "shaa",
        "location_note",
        "year_source",
    ]
    assert sorted_rows(typed_df.drop("row_id")) == [
        (None, None, None, 2023),
        (2, 7, 'two\n"lines"', 2024),
    ]
    assert typed_df.select("row_id").distinct().count() == 2


def test_load_combined_warns_with_invalid_cell_counts(spark, tmp_path, caplog):
    # The invalid cells are synthetic test data.
    valid_csv = "HUMRAT_TEUNA,SHAA,X\n1,7.0,NA\nNA,,2.5\n"
    invalid_lines = "two,1.5,3\n3,3000000000,\n"
    for name, text in {
        "clean": valid_csv,
        "damaged": valid_csv + invalid_lines,
    }.items():
        (tmp_path / f"{name}.csv").write_text(text)
        load_combined(spark, str(tmp_path / f"{name}.csv"), str(tmp_path / name))
    (warning,) = [message for message in caplog.messages if "read as null" in message]
    assert "damaged.csv" in warning
    assert warning.endswith("{'humrat_teuna': 1, 'shaa': 2}")


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="csv_lines is missing"):
        ingest.csv_scan(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="CSV input is missing"):
        read_csv(spark, str(tmp_path / "nothing"), "a int")


def test_csv_scan_logs_rejected_row_count(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "crashlens"):
        ingest.csv_scan(spark, awkward_dir)
    assert f"left out: {ingest.csv_rejects(spark, awkward_dir).count()}" in caplog.text
