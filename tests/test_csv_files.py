"""Tests for ingesting CSV files from disk. The malformed records are synthetic."""

from __future__ import annotations

import random
import re
from contextlib import contextmanager

import pandas as pd
import pytest

from crashlens import cli
from crashlens.jobs.ingest import load_combined
from crashlens.operators.preparation import get_labelled_rows
from crashlens.operators.split import stratified_holdout
from tests.support import sorted_rows


def reference_split_records(text: str) -> list[str]:
    """Split CSV text into records sequentially, falling back to the physical line on invalid quoting."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\n]*?)'
    return re.findall(rf"({field_pattern}(?:,{field_pattern})*|[^\n]*?)\r?\n", text)


@contextmanager
def divided(spark, split_bytes: int, n_partitions: int):
    overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.shuffle.partitions": n_partitions,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def test_load_command_validates_types_and_writes_records_for_downstream_job(
    spark, tmp_path
):
    (source_dir := tmp_path / "in/year_source=2021").mkdir(parents=True)
    (source_dir / "a.csv").write_bytes(
        b'HUMRAT_TEUNA,LOCATION_NOTE,Z\r\n2,"two\r\nlines",\r\n3.0,NA,\nhigh,,\n\n1,"open,\n1\n3,,'
    )
    (source_dir / "b.csv").write_text('BROKEN"\n1\n')
    output_dir = tmp_path / "out"
    cli.main(["load", str(tmp_path / "in"), str(output_dir)])

    assert sorted_rows(spark.read.parquet(str(output_dir / "files")).drop("file")) == [
        (
            1,
            3,
            4,
            1,
            10,
            ["HUMRAT_TEUNA", "LOCATION_NOTE", "Z"],
            ["string", "string", "empty"],
        ),
        (2, 0, 1, 0, 0, [], []),
    ]
    reasons = (
        pd.read_parquet(output_dir / "quarantine")
        .sort_values(["file", "line_no"])
        .reason
    )
    assert reasons.tolist() == [
        "bad_number",
        "blank",
        "bad_quotes",
        "cell_count",
        "no_header",
    ]
    accidents = pd.read_parquet(output_dir / "accidents.parquet").sort_values("row_id")
    assert (accidents.row_id - 2**36).tolist() == [1, 3, 8]
    assert accidents.location_note.tolist() == ["two\r\nlines", None, None]
    assert set(accidents.year_source) == {2021}

    cli.main(["report", str(output_dir), str(tmp_path / "report")])
    with pytest.raises(FileNotFoundError, match="CSV input is missing"):
        cli.main(["load", str(tmp_path / "nothing"), str(output_dir)])


def test_combined_csv_holdout_is_independent_of_partitioning(spark, tmp_path):
    records = [f"{n % 150},{n % 3 + 1}\n" for n in range(200)] + [
        "7,3000000000\n",
        "8,-1e400\n",
    ]
    holdouts = []
    for n_files, n_partitions in ((1, 2), (5, 7)):
        (input_dir := tmp_path / f"in-{n_files}").mkdir()
        for n in range(n_files):
            lines = ["ACCIDENT_ID,HUMRAT_TEUNA\n", *records[n::n_files]]
            (input_dir / f"{n}.csv").write_text("".join(lines))
        with divided(spark, 2**10, n_partitions):
            labelled_df = get_labelled_rows(
                load_combined(spark, str(input_dir), str(tmp_path / f"out-{n_files}"))
            )
            holdouts.append(sorted_rows(stratified_holdout(labelled_df).test))
    assert holdouts[0] == holdouts[1]
    assert labelled_df.select("row_id").distinct().count() == len(records)
    outliers_df = labelled_df.where("abs(humrat_teuna) > 3").select(
        "accident_id", "label"
    )
    assert sorted_rows(outliers_df) == [(7, 0), (8, 1)]
