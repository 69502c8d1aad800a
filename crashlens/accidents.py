"""Accident record schema, severity codes and the study's feature sets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

ROW_KEY = "row_id"
SEVERITY = "humrat_teuna"
YEAR = "shnat_teuna"

# The publisher's severity codes. Fatal and severe accidents together form the serious class.
SEVERITY_NAMES = {1: "fatal", 2: "severe", 3: "light"}
LIGHT_CODE = 3

# The publisher's coded scene attributes, in table order. All are categorical, not numeric.
CODE_COLUMNS = (
    "sug_dereh",  # road type
    "thum_geografi",  # geographic domain
    "hodesh_teuna",  # month
    "shaa",  # hour
    "sug_yom",  # day type
    "yom_layla",  # day or night
    "yom_bashavua",  # weekday
    "sug_teuna",  # accident type
    "had_maslul",  # single carriageway
    "rav_maslul",  # multiple carriageway
    "mehirut_muteret",  # speed limit
    "tkinut",  # road condition
    "rohav",  # road width
    "simun_timrur",  # signs and markings
    "teura",  # lighting
    "mezeg_avir",  # weather
    "pne_kvish",  # road surface
    "mahoz",  # district
    "nafa",  # subdistrict
    "ezor_tivi",  # natural region
    "maamad_minizipali",  # municipal status
    "zurat_ishuv",  # settlement type
    "yehida",  # police unit
    "status_igun",  # geocoding status
    "semel_yishuv",  # locality
)
NUMERIC_COLUMNS = (YEAR, "x", "y")

# Schema of a published record. The portal and its CSV files use upper-case column names.
RECORD_TYPES = {
    "accident_id": "bigint",
    SEVERITY: "int",
    **dict.fromkeys(CODE_COLUMNS, "int"),
    YEAR: "int",
    "x": "double",
    "y": "double",
    "casualties": "int",
    "location_note": "string",
}


@dataclass(frozen=True)
class FeatureSet:
    """Allow-list of model input columns, which prevents target leakage from outcome columns.

    Column names must be plain SQL identifiers.
    """

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    @classmethod
    def union(cls, feature_sets: Sequence[FeatureSet]) -> FeatureSet:
        return cls(
            tuple(
                dict.fromkeys(name for fs in feature_sets for name in fs.categorical)
            ),
            tuple(dict.fromkeys(name for fs in feature_sets for name in fs.numeric)),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def among(self, columns: Iterable[str]) -> FeatureSet:
        """Return the features present in ``columns``, so extracts that lack some remain usable."""
        available = set(columns)
        return FeatureSet(
            tuple(name for name in self.categorical if name in available),
            tuple(name for name in self.numeric if name in available),
        )

    def without(self, columns: Iterable[str]) -> FeatureSet:
        return self.among(set(self.columns) - set(columns))


ALL_FEATURES = FeatureSet(CODE_COLUMNS, NUMERIC_COLUMNS)

# Baseline features, chosen a priori: where and when the accident happened.
BASELINE_FEATURES = FeatureSet(
    ("sug_dereh", "shaa", "yom_layla", "yom_bashavua", "mahoz"), (YEAR,)
)

# Features grouped by topic. Every feature belongs to exactly one group.
FEATURE_GROUPS = {
    "type": ("sug_teuna",),
    "time": ("hodesh_teuna", "shaa", "sug_yom", "yom_layla", "yom_bashavua", YEAR),
    "road": (
        "sug_dereh",
        "had_maslul",
        "rav_maslul",
        "mehirut_muteret",
        "tkinut",
        "rohav",
        "simun_timrur",
        "teura",
        "mezeg_avir",
        "pne_kvish",
    ),
    "place": (
        "thum_geografi",
        "mahoz",
        "nafa",
        "ezor_tivi",
        "maamad_minizipali",
        "zurat_ishuv",
        "yehida",
        "status_igun",
        "semel_yishuv",
        "x",
        "y",
    ),
}
