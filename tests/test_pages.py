from __future__ import annotations

import csv
import json
import random
from pathlib import Path

import pytest

from crashlens import cli
from crashlens.jobs import ingest
from crashlens.operators import paging
from crashlens.sources import csv_files
from crashlens.sources.download import Download
from crashlens.sources.portal import Portal, download_resources
from crashlens.sources.tables import SCHEMAS, create_local_table
from crashlens.sources.year_store import YearPartitionedStore
from tests.awkward_tables import NOON, make_sequential_records, payload
from tests.support import assert_same_rows, get_file_mtimes, sorted_rows


def make_single_page_download(
    spark, payloads: dict[str, str], years=None, kinds=None
) -> Download:
    """Build a Download with one page per resource."""
    pages = [
        (n, name, 0, NOON, text) for n, (name, text) in enumerate(payloads.items())
    ]
    resource_rows = [
        (n, (kinds or {}).get(n, "accidents"), (years or {}).get(n, 2024))
        for n in payloads
    ]
    return Download(
        create_local_table(spark, pages, SCHEMAS["api_pages"]),
        create_local_table(spark, resource_rows, SCHEMAS["resource_list"]),
    )


def read_csv_records(directory: Path) -> tuple[set[tuple], list[list[str]]]:
    """Read the distinct headers and sorted records from a CSV directory without Spark."""
    headers, records = set(), []
    for path in directory.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    return headers, sorted(records)


def test_json_number_literals_are_preserved_verbatim(spark):
    rng = random.Random(1)
    numbers = [
        "1.50",
        "1e3",
        "1E+3",
        "-0",
        "-0.0",
        "3.0",
        "0.001",
        "0.0001",
        "12345678.5",
    ]
    numbers.append("1" * 25)
    for _ in range(300):
        fraction = "".join(rng.choices("0123456789", k=rng.randint(1, 18)))
        numbers.append(f"{rng.randrange(10 ** rng.randint(1, 9))}.{fraction}")
    json_like_text = '":1.50,"A":2e3 \\'
    record = '{"A": %s ,"B":' + json.dumps(json_like_text) + "}"
    envelope = (
        '{"result":{"fields":[{"id":"A"},{"id":"B"}],"records":[' + record + "]}}"
    )
    download = make_single_page_download(
        spark, {number: envelope % number for number in numbers}
    )
    actual = dict(sorted_rows(download.own_cells().select("resource_id", "cells")))
    assert actual == {number: [number, json_like_text] for number in numbers}


def test_pagination_is_resolved_across_segments(spark, small_table_limit):
    rng = random.Random(2)
    pages = {
        (f"resource {resource}", offset): (rng.choice([1, 1, 2, 3, 9]), 150)
        for resource in range(12)
        for offset in range(200)
        if rng.random() > resource / 400
    }
    expected = set()
    for resource in {resource for resource, _ in pages}:
        offset = 0
        while offset < 150 and (resource, offset) in pages:
            expected.add((resource, offset))
            offset += pages[resource, offset][0]

    small_table_limit(0)
    index_df = create_local_table(
        spark,
        [(*page_key, *counts) for page_key, counts in pages.items()],
        "resource_id string, page_offset bigint, n_records bigint, declared_total bigint",
    )
    read_pages_df = paging.resolve_pagination(index_df, segment_pages=8).where(
        "is_read"
    )
    assert sorted_rows(read_pages_df.select("resource_id", "page_offset")) == sorted(
        expected
    )


def test_ingest_aligns_all_years_to_latest_schema(spark, tmp_path):
    payloads = {
        "new": payload([{"A": 1, "B": "x,y"}], 1, ["A", "B"]),
        "old": payload([{"C": 3, "B": 2}] * 2, 2, ["C", "B"]),
        "book": payload([{"CODE": 1, "LABEL": "קלה"}], 1, ["CODE", "LABEL"]),
    }
    stale = make_single_page_download(
        spark, {"gone": payload(make_sequential_records(0, 3), 3)}, {"gone": 1999}
    )
    ingest.ingest(stale, str(tmp_path))
    ingest.ingest(
        make_single_page_download(spark, payloads, {"old": 2020}, {"book": "codebook"}),
        str(tmp_path),
    )

    assert read_csv_records(tmp_path / "combined") == (
        {("A", "B", "year_source")},
        [["", "2", "2020"], ["", "2", "2020"], ["1", "x,y", "2024"]],
    )
    assert read_csv_records(tmp_path / "yearly/year_source=2020") == (
        {("A", "B")},
        [["", "2"]] * 2,
    )
    assert not (tmp_path / "yearly/year_source=1999").exists()
    codebook = read_csv_records(tmp_path / "codebook/resource_id=book")
    assert codebook == ({("CODE", "LABEL")}, [["1", "קלה"]])
    counts = json.loads((tmp_path / "row_counts.json").read_text())
    assert counts == {"2020": 2, "2024": 1, "total": 3}


def test_export_handles_partition_column_collisions_and_empty_resources(
    spark, tmp_path
):
    fields = ["YEAR_SOURCE", "year_source"]
    payloads = {
        "new": payload([{"YEAR_SOURCE": "own", "year_source": "too"}], 1, fields),
        "old": payload([], 0, ["A"]),
        "book": payload([{"RESOURCE_ID": 'a,"b"\r\n'}, {}], 2, ["RESOURCE_ID"]),
        "blank": payload([], 0, ["CODE", "LABEL, LONG"]),
    }
    kinds = dict.fromkeys(("book", "blank"), "codebook")
    download = make_single_page_download(spark, payloads, {"old": 2020}, kinds)
    assert sorted_rows(ingest.ingest(download, str(tmp_path))) == [
        (["own", "too"], 2024)
    ]
    assert read_csv_records(tmp_path / "yearly/year_source=2024") == (
        {(*fields,)},
        [["own", "too"]],
    )
    assert read_csv_records(tmp_path / "yearly/year_source=2020") == ({(*fields,)}, [])
    codebook_dir = tmp_path / "codebook"
    assert read_csv_records(codebook_dir / "resource_id=book") == (
        {("RESOURCE_ID",)},
        [[""], ['a,"b"\r\n']],
    )
    assert read_csv_records(codebook_dir / "resource_id=blank") == (
        {("CODE", "LABEL, LONG")},
        [],
    )
    exported_df = ingest.export_codebooks(download, str(codebook_dir))
    assert sorted_rows(exported_df) == [
        ("book", ["RESOURCE_ID"], [c]) for c in (None, 'a,"b"\r\n')
    ]

    malformed = make_single_page_download(spark, {"book": "<html>"}, kinds=kinds)
    assert ingest.export_codebooks(malformed, str(codebook_dir)).isEmpty()
    assert not list(codebook_dir.glob("resource_id=*"))


def test_codebook_export_writes_header_to_every_part_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 2)
    page = payload([{"N": n} for n in range(21)], 21, ["N"])
    ingest.export_codebooks(
        make_single_page_download(spark, {"b": page}, kinds={"b": "codebook"}),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("*/part-*"))) == 11
    records = sorted([str(n)] for n in range(21))
    assert read_csv_records(tmp_path / "resource_id=b") == ({("N",)}, records)


def test_ingest_reports_truncated_resources(spark, tmp_path, caplog):
    payloads = {
        name: payload(make_sequential_records(0, 1), n)
        for name, n in (("cut", 500), ("all", 1))
    }
    ingest.ingest(make_single_page_download(spark, payloads), str(tmp_path))
    assert "not read up to their declared total: 1" in caplog.text
    _, incomplete_rows = read_csv_records(tmp_path / "incomplete")
    assert incomplete_rows == [["cut", "1", "1", "500", "missing_page", "0"]]


def test_declared_total_truncates_numbers_and_parses_integer_strings(spark):
    totals = {"53": 53, "53.9": 53, "-2.5": -2, "1e3": 1000, '" +53 "': 53}
    totals[str(2**63 - 1)] = 2**63 - 1
    totals |= dict.fromkeys(
        ['"53.0"', '"many"', "true", "null", "[1]", "{}", str(2**63), "1e30"]
    )
    envelope = '{"result":{"fields":[],"total":%s,"records":[]}}'
    download = make_single_page_download(
        spark, {text: envelope % text for text in totals}
    )
    assert (
        dict(sorted_rows(download.index.select("resource_id", "declared_total")))
        == totals
    )


def test_ingest_requires_valid_first_page(spark, tmp_path):
    with pytest.raises(ValueError, match="usable first page"):
        ingest.ingest(
            make_single_page_download(spark, {"only": "<html>"}), str(tmp_path)
        )


def test_restart_skips_completed_year_partitions(spark, tiny_dir, tmp_path):
    download = Download.in_folder(spark, tiny_dir)
    store = YearPartitionedStore(spark, str(tmp_path))

    def interrupt_at_2022(year: int, years_left: int) -> None:
        if year == 2022:
            assert sorted_rows(store.read().select("year_source").distinct()) == [
                (2020,),
                (2021,),
            ]
            raise InterruptedError

    with pytest.raises(InterruptedError):
        ingest.store_records(download, store, interrupt_at_2022)
    assert store.finished_years() == [2020, 2021]
    mtimes_before = get_file_mtimes(tmp_path)

    ingest.store_records(download, store)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(store.read(), download.of_kind("accidents").records())


def test_download_handles_short_pages_failures_and_missing_totals(spark, tmp_path):
    class FlakyPortal(Portal):
        """Fake portal that returns up to three records (one at offset 3) and fails once at offset 6."""

        def request(self, resource_id, offset, limit):
            failure_marker = tmp_path / f"refused-{resource_id}"
            if resource_id == "down" or (offset == 6 and not failure_marker.exists()):
                failure_marker.touch()
                return None
            stop = min(11, offset + min(limit, 1 if offset == 3 else 3))
            result = {
                "fields": [{"id": "N"}],
                "records": [{"N": n} for n in range(offset, stop)],
            }
            total = {"total": 11} if resource_id == "sized" else {}
            return json.dumps({"result": result | total})

    resource_rows = [(name, "accidents", 2024) for name in ("sized", "endless", "down")]
    resources_df = create_local_table(spark, resource_rows, SCHEMAS["resource_list"])
    portal = FlakyPortal("", page_size=5, pause_seconds=0, connections=2)
    download = download_resources(resources_df, portal, str(tmp_path / "pages"))

    sized_df = (
        download.own_cells().where("resource_id = 'sized'").select("record_no", "cells")
    )
    assert sorted_rows(sized_df) == [(n, [str(n)]) for n in range(11)]
    totals_df = download.index.groupBy("resource_id").sum("n_records")
    assert sorted_rows(totals_df) == [("endless", 11), ("sized", 11)]

    is_reachable = "resource_id != 'down'"
    rerun = download_resources(resources_df, portal, str(tmp_path / "pages"))
    assert (
        rerun.pages.where(is_reachable).count()
        == download.pages.where(is_reachable).count()
    )
    assert rerun.pages.select("page_id").distinct().count() == rerun.pages.count()


def test_download_command_writes_pages_for_ingest(spark, tmp_path):
    (tmp_path / "a-0.json").write_text(payload(make_sequential_records(0, 2), 3))
    (tmp_path / "a-2.json").write_text(payload(make_sequential_records(2, 1), 3))
    resources_df = create_local_table(
        spark, [("a", "accidents", 2024)], SCHEMAS["resource_list"]
    )
    resources_df.write.parquet(str(tmp_path / "resource_list.parquet"))
    url = tmp_path.as_uri() + "/{resource_id}-{offset}.json"
    cli.main(["download", str(tmp_path), str(tmp_path), "--url", url])
    records_df = Download.in_folder(spark, str(tmp_path)).own_cells()
    assert sorted_rows(records_df.selectExpr("cells[0]")) == [("0",), ("1",), ("2",)]


def test_download_command_accepts_resource_ids_and_fails_if_incomplete(spark, tmp_path):
    (tmp_path / "a-0.json").write_text(payload(make_sequential_records(0, 2), 2))
    url = tmp_path.as_uri() + "/{resource_id}-{offset}.json"
    command = [
        "download",
        str(tmp_path),
        "--url",
        url,
        "--resource",
        "2023=a",
        "--codebook",
        "b",
    ]
    with pytest.raises(SystemExit, match="Incomplete resources: 1"):
        cli.main(command)
    (tmp_path / "b-0.json").write_text(payload([{"CODE": 1}], 1, ["CODE"]))
    cli.main(command)
    resources_df = Download.in_folder(spark, str(tmp_path)).resources
    assert sorted_rows(resources_df) == [
        ("a", "accidents", 2023),
        ("b", "codebook", 2023),
    ]


def test_request_formats_url_template(tmp_path):
    (tmp_path / "a b-7-3.json").write_text("עמוד", encoding="utf-8")
    portal = Portal(tmp_path.as_uri() + "/{resource_id}-{limit}-{offset}.json")
    assert portal.request("a b", offset=3, limit=7) == "עמוד"
    assert portal.request("a b", offset=4, limit=7) is None
