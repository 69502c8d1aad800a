"""The smallest sample tables, extended with edge-case rows for every rule.

All added rows, including the malformed JSON and CSV text, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crashlens.accidents import CODE_COLUMNS

NOON = datetime(2026, 1, 15, 12, tzinfo=UTC)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    '"',
    '""',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends\r",
    "\nstarts",
    "back\\slash\\",
    '\\"',
    "\ttabbed ",
    "#not a comment",
    "צומת é 🚧",
    "${env:HOME} 'quoted'",
]


def payload(records, total=None, fields=("ACCIDENT_ID", "HUMRAT_TEUNA")) -> str:
    result = {"fields": [{"id": name} for name in ("_id", *fields)], "records": records}
    return json.dumps(
        {"result": result if total is None else {**result, "total": total}}
    )


def make_sequential_records(start: int, count: int) -> list[dict]:
    return [
        {"ACCIDENT_ID": n, "HUMRAT_TEUNA": n % 3 + 1}
        for n in range(start, start + count)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    accident = (
        pq.read_table(source_dir / "accidents.parquet").slice(0, 1).to_pylist()[0]
    )
    resources, pages = _make_resources_and_pages()
    rows_by_table = {
        "accidents": _make_accidents(accident),
        "new_accidents": _make_new_accidents(accident),
        "accident_updates": _make_updates(accident),
        "resource_list": resources,
        "api_pages": pages,
        "csv_lines": _make_csv_lines(),
        "holdout_scores": _make_predictions(),
        "model_comparisons": _make_comparisons(),
        "model_specs": [],
        "code_labels": _make_code_labels(),
        "linear_weights": _make_weights(),
    }
    for name, rows in rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        columns = source_table.schema.names
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target_dir / f"{name}.parquet",
        )


def _make_accidents(template: dict) -> list[dict]:
    overrides = [
        *({"location_note": note} for note in EDGE_CASE_STRINGS),
        *({"humrat_teuna": code} for code in (None, -1, 0, 4, 9)),
        *({"x": value, "y": -value} for value in (nan, inf, -0.0, 1e-7, 0.1 + 0.2)),
        dict.fromkeys(CODE_COLUMNS),
        dict.fromkeys(CODE_COLUMNS, -(2**31)),
        {"accident_id": None, "shnat_teuna": None},
        {
            "accident_id": 7,
            "shnat_teuna": 1999,
            "year_source": 1999,
            "humrat_teuna": None,
        },
        {"year_source": 2025},
        *[{"semel_yishuv": 77_040}] * 40,
        *[{"semel_yishuv": 77_039}] * 39,
    ]
    return [
        {**template, "row_id": -n, **override}
        for n, override in enumerate(overrides, 1)
    ]


def _make_new_accidents(template: dict) -> list[dict]:
    overrides = [
        dict.fromkeys(CODE_COLUMNS, 2**31 - 1),
        dict.fromkeys((*CODE_COLUMNS, "humrat_teuna", "shnat_teuna", "x", "y")),
        {"semel_yishuv": 77_040, "x": inf, "y": nan},
        {"semel_yishuv": 77_039, "year_source": 2026},
    ]
    return [
        {**template, "row_id": -n, "year_source": 2025, **override}
        for n, override in enumerate(overrides, 1)
    ]


def _make_updates(template: dict) -> list[dict]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    midnight = NOON.replace(hour=0)
    overrides = [
        {"revised_at": None, "humrat_teuna": 1},
        {"humrat_teuna": 3, "location_note": "same second, higher id"},
        {"humrat_teuna": None},
        {"accident_id": 7, "revised_at": None, "humrat_teuna": None},
        {"accident_id": 8, "revised_at": NOON - day, "mahoz": None},
        {"accident_id": 8, "revised_at": NOON - day - microsecond, "x": nan},
        {"accident_id": None, "revised_at": midnight},
        {"accident_id": None, "revised_at": midnight - microsecond},
        {"accident_id": 9, "revised_at": datetime(1969, 12, 31, 23, tzinfo=UTC)},
    ]
    base = {**template, "revised_at": NOON, "received_at": NOON}
    return [
        {**base, "update_id": -n, **override} for n, override in enumerate(overrides, 1)
    ] * 2


def _make_resources_and_pages() -> tuple[list[tuple], list[tuple]]:
    def make_page(offset, count, total=None):
        return offset, payload(make_sequential_records(offset, count), total)

    values = [
        " 3 ",
        "3.0",
        "03",
        "+3",
        "3.5",
        "1e2",
        "x",
        "",
        None,
        True,
        2**31,
        -(2**31),
        "3\n",
    ]
    valid_json = payload(make_sequential_records(0, 2), 2)
    responses = {
        "overlap": [
            make_page(0, 3, 9),
            make_page(2, 4, 9),
            make_page(3, 2, 9),
            make_page(5, 4, 9),
            make_page(6, 3, 9),
        ],
        "gap": [make_page(0, 2, 9), make_page(3, 2, 9)],
        "no first page": [make_page(2, 2, 4), make_page(-2, 2, 4)],
        "no total": [make_page(0, 2), make_page(2, 2, 4)],
        "text total": [make_page(0, 2, "many"), make_page(2, 2, 4)],
        "low total": [make_page(0, 3, 2), make_page(3, 3, 2)],
        "emptied": [make_page(0, 2, 4), make_page(2, 2, 4), make_page(2, 0, 4)],
        "retried": [
            (0, valid_json[:-1]),
            make_page(0, 2, 2),
            (0, valid_json + " x"),
            (0, f"[{valid_json}]"),
        ],
        "broken": [
            (0, text)
            for text in (
                None,
                "",
                " ",
                "null",
                "5",
                "{}",
                valid_json.replace('"', "'"),
                '{"result":[]}',
            )
        ],
        "not arrays": [(0, '{"result":{"fields":{"id":"A"},"records":{"A":1}}}')],
        "odd entries": [(0, payload([1, None, [2], {"ACCIDENT_ID": 5}], 4))],
        "odd values": [
            (0, payload([{"SHAA": v, "X": v, "shaa": 1} for v in values], 1))
        ],
        "odd fields": [
            (0, payload([{"X": 1, "x": 2}], 1, ("X", "x", "X", "ACCIDENT_ID")))
        ],
        "notes": [
            (0, payload([{"LOCATION_NOTE": note} for note in EDGE_CASE_STRINGS], 1))
        ],
        "never asked": [],
        "code/book=2": [
            (0, payload([{"A": note} for note in (*EDGE_CASE_STRINGS, None)], 1, ["A"]))
        ],
        "007": [
            (
                0,
                payload(
                    [{"a b": 1, "A,B": "2", "a,b": 3}, {}], 1, ["a b", "A,B", "a,b"]
                ),
            )
        ],
        "unlisted": [make_page(0, 1, 1), make_page(0, 1, 1), (1, "")],
    }
    kinds = {"code/book=2": "codebook", "007": "codebook"}
    resources = [(name, kinds.get(name, "accidents"), 2019) for name in responses][:-1]
    response_rows = [
        (name, offset, NOON, text)
        for name, resource_pages in responses.items()
        for offset, text in resource_pages
    ]
    pages = [(10**6 + n, *response) for n, response in enumerate(response_rows)]
    return resources, pages + pages[::3]


def _make_csv_lines() -> list[tuple]:
    hours = ('"3"', " 03 ", "3.0", "3e1", "3.5", "2147483648", " ")
    records = [
        *(f"1,{cell},1.5,note,4" for cell in hours),
        *(
            f"1,2,{cell},note,4"
            for cell in (".5", "5.", "-1E+2", "1d", "Infinity", '"NA"', "nan")
        ),
        *(
            f"1,2,3,{cell},4"
            for cell in ('"a,""b""\nc"', "a\\", " NA", '""', 'a"b', '"a"b', '"a')
        ),
        "9223372036854775807,,,,",
        "9223372036854775808,,,,",
        "1,2,3,note,second copy of a column",
        "1,2,3,note",
        "1,2,3,note,4,5",
        "",
    ]
    files = {
        101: ['ACCIDENT_ID,"SHAA",X,LOCATION_NOTE,SHAA', *records],
        102: ['"SHAA,X', "1,2", ""],
        103: ["shaa,,X "],
        104: ["SHAA", "", "7"],
    }
    lines = [
        (file_id, n, 2019, text)
        for file_id, texts in files.items()
        for n, text in enumerate(texts)
    ]
    return [*lines, (105, 1, 2019, "1,2")]


def _make_predictions() -> list[tuple]:
    predictions_by_model = {
        "zeros": [
            (1, 1, None, 0.0),
            (0, 0, nan, -0.0),
            (0, 1, None, -inf),
            (1, 0, None, inf),
        ],
        "one probability": [(1, 1, 0.5, 1.0), (0, 0, None, -1.0), (None, 0, 0.1, 0.0)],
        "unlabelled probability": [
            (2, 1, 0.5, 0.0),
            (1, 1, None, 2.0),
            (0, -1, None, 1.0),
        ],
        "no scores": [(1, 1, None, None), (0, 1, nan, nan)],
        "only light": [(0, 0, 0.2, None), (0, 0, 0.3, None)],
        "Only light": [(0, 0, 0.2, None)],
        "only wrong": [(1, 0, 0.2, None), (1, None, 0.3, None)],
    }
    rows = [
        (-1, model, 10**9 + n, *values, NOON)
        for model, predictions in predictions_by_model.items()
        for n, values in enumerate(predictions)
    ]
    return [*rows, *rows[::2], (-2, "majority_baseline", 1, 1, 0, 0.0, None, NOON)]


def _make_comparisons() -> list[tuple]:
    runs = {
        -1: [
            ("majority_baseline", 0.9),
            ("b", nan),
            ("c", 0.0625),
            ("a", 0.0625),
            ("c", None),
        ],
        -2: [("majority_baseline", 0.5)],
        -3: [(" majority_baseline", 0.0005), ('a,"b"\n', -inf), ("trailing ", inf)],
        -5: [("", 1234.5675)],
        -4: [("1 " + "🌲" * 20, nan), ("linear_svm", None), ("naive_logreg", 0.0015)],
    }
    return [
        (run_id, n, model, "", None, *[score] * 6)
        for run_id, model_scores in runs.items()
        for n, (model, score) in enumerate(model_scores, 1)
    ]


def _make_code_labels() -> list[tuple]:
    return [
        *(("shaa", hour, note) for hour, note in enumerate(EDGE_CASE_STRINGS)),
        ("semel_yishuv", 77_040, None),
        ("SEMEL_YISHUV", 77_039, "other case"),
        ("mahoz", None, "no code"),
        (None, 1, "no field"),
    ]


def _make_weights() -> list[tuple]:
    return [
        ("undefined", "logit", "x", None, 2.0, 1.0, 1.0, 0.0),
        ("undefined", "logit", "y", None, 2.0, 1.0, None, 1.0),
        ("undefined", "logit", "casualties", "1", 2.0, None, None, None),
        ("undefined", "logit", "shaa", None, 2.0, None, None, None),
        ("it's mixed", "logit", "intercept", "", 0.25, None, None, None),
        ("it's mixed", "none", "intercept", None, -0.5, None, None, None),
        ("it's mixed", "none", "x", None, 2.0, None, 3e5, 1e5),
        ("it's mixed", "none", "x", "", -1.0, 4e5, 2e5, 5e4),
        ("it's mixed", "none", "mahoz", "01", 7.0, None, None, None),
        ("it's mixed", "none", "MAHOZ", "1", 7.0, None, None, None),
        ("it's mixed", "none", "mahoz", "__MISSING__", 3.0, None, None, None),
    ]
