"""Test the nearest safe language search against brute-force pairwise distances."""

import numpy as np
import pytest

from langcensus.operators import nearest
from langcensus.plans.geography import find_nearest_safe, nearest_safe_language
from langcensus.session import TASK_ROWS_KEY
from tests.support import collect_dicts, make_dataframe, rows, settings, read_records


def assert_nearest(result_df, entries):
    valid_entries = [
        entry
        for entry in entries
        if None not in (entry["latitude"], entry["longitude"], entry["status"])
        and abs(entry["latitude"]) <= 90
        and abs(entry["longitude"]) <= 180
    ]
    radians_by_code = {
        entry["glottocode"]: np.radians([entry["latitude"], entry["longitude"]])
        for entry in valid_entries
    }
    safe_codes = [
        entry["glottocode"]
        for entry in valid_entries
        if entry["status"] == "not endangered"
    ]
    safe_lat, safe_lon = (
        np.array([radians_by_code[code] for code in safe_codes]).reshape(-1, 2).T
    )
    actual = collect_dicts(result_df)
    assert sorted(row["glottocode"] for row in actual) == sorted(
        set(radians_by_code) - set(safe_codes)
    )
    for row in actual:
        origin = radians_by_code[row["glottocode"]]
        lon_term = (
            np.cos(safe_lat)
            * np.cos(origin[0])
            * np.sin((safe_lon - origin[1]) / 2) ** 2
        )
        haversine = np.sin((safe_lat - origin[0]) / 2) ** 2 + lon_term
        distances_km = 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))
        assert row["distance_km"] == pytest.approx(distances_km.min(), abs=1e-6)
        assert row["distance_km"] == pytest.approx(
            distances_km[safe_codes.index(row["nearest_glottocode"])], abs=1e-6
        )


def make_entries_at(status, coordinates):
    return [
        {
            "glottocode": f"{status} {i}",
            "status": status,
            "latitude": float(lat),
            "longitude": float(lon),
        }
        for i, (lat, lon) in enumerate(coordinates)
    ]


def test_nearest_safe_language_matches_brute_force(spark, data_dir):
    assert_nearest(
        nearest_safe_language(spark, data_dir), read_records(data_dir, "languages")
    )


def test_handles_dense_clusters_distant_points_poles_and_antimeridian(spark):
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal((10, 20), 1e-4, (1500, 2))
    antimeridian_points = np.c_[rng.uniform(-5, 5, 300), rng.uniform(179, 180, 300)]
    random_points = np.c_[rng.uniform(-90, 90, 1500), rng.uniform(-180, 180, 1500)]
    safe = [
        *dense_cluster[:1000],
        *antimeridian_points,
        *[(-40, -70)] * 500,
        (90, 15),
        (-89.9, 100),
    ]
    endangered = [
        *dense_cluster[900:],
        *(antimeridian_points * (1, -1)),
        *random_points,
        *[(-40, -70)] * 700,
        (90, -120),
        (-90, 0),
    ]
    entries = make_entries_at("not endangered", safe) + make_entries_at(
        "extinct", endangered
    )
    with settings(spark, {TASK_ROWS_KEY: "100"}):
        assert_nearest(
            find_nearest_safe(make_dataframe(spark, "languages", entries)), entries
        )


def test_oversized_tiles_are_searched_in_chunks(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_TILES", 3)
    with settings(spark, {TASK_ROWS_KEY: "100"}):
        assert_nearest(
            nearest_safe_language(spark, sample_dir),
            read_records(sample_dir, "languages"),
        )


def test_finds_antipodal_safe_language(spark):
    entries = make_entries_at("not endangered", [(0, 180)]) + make_entries_at(
        "", [(0, 0)]
    )
    assert_nearest(
        find_nearest_safe(make_dataframe(spark, "languages", entries)), entries
    )


def test_returns_null_neighbour_and_distance_without_safe_languages(spark):
    entries = make_entries_at("extinct", [(1, 2)]) + make_entries_at(
        "not endangered", [(91, 0)]
    )
    assert rows(find_nearest_safe(make_dataframe(spark, "languages", entries))) == [
        ("extinct 0", None, None)
    ]


def test_returns_no_rows_without_endangered_languages(spark):
    assert (
        rows(
            find_nearest_safe(
                make_dataframe(
                    spark, "languages", make_entries_at("not endangered", [(1, 2)])
                )
            )
        )
        == []
    )
