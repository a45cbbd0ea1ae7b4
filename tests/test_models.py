"""Test that models beat a constant baseline on holdout rows, avoid label leakage, and handle dirty or empty input."""

import math
import random

import numpy as np
import pytest

from langcensus.models import (
    country_effects,
    endangerment,
    features,
    hotspots,
    macroareas,
    speaker_counts,
)
from langcensus.plans.codes_sql import KNOWN_CODES
from langcensus.plans.speakers_sql import SPEAKER_TOTALS
from langcensus.sources.tables import read_table, read_tables
from tests.support import (
    collect_dicts,
    make_dataframe,
    rows,
    run_sql,
    read_records,
    write_tables,
)


def is_held_out(entry):
    return entry["glottocode"][-1] in "01"


def get_label(entry):
    return None if entry["status"] is None else entry["status"] != "not endangered"


def mean_squared_error(pairs):
    return np.mean(
        [(actual - predicted) ** 2 for actual, predicted in pairs if actual is not None]
    )


def unit_vectors(coordinates):
    lat, lon = np.radians(np.array(coordinates, dtype=float)).T
    return np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]


def test_endangerment_model_beats_baseline_without_label_leakage(
    spark, sample_dir, warehouse
):
    entries = read_records(sample_dir, "languages")
    people_groups_df = read_table(spark, sample_dir, "people_groups")
    scored = rows(endangerment.predict_endangerment(spark, sample_dir, warehouse.root))
    base_rate = np.mean(
        [
            get_label(entry)
            for entry in entries
            if entry["status"] is not None and not is_held_out(entry)
        ]
    )
    model_mse = mean_squared_error(row[1:] for row in scored)
    baseline_mse = mean_squared_error((row[1], base_rate) for row in scored)
    assert model_mse < 0.7 * baseline_mse
    metadata = warehouse.note(endangerment.MODEL_METADATA_KEY)
    assert (metadata["error"], metadata["constant_error"]) == pytest.approx(
        (model_mse, baseline_mse)
    )

    saved_model_scores_df = endangerment.score_entries(
        make_dataframe(spark, "languages", entries), people_groups_df, warehouse
    )
    assert set(scored) <= set(rows(saved_model_scores_df))

    relabelled = [
        entry | {"status": "extinct"} if is_held_out(entry) else entry
        for entry in entries
    ]
    rescored = rows(
        endangerment.train_endangerment_model(
            make_dataframe(spark, "languages", relabelled), people_groups_df, warehouse
        )
    )
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=2e-6
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_scores_all_holdout_and_unlabelled_entries(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_entries = [
        entry
        for entry in read_records(data_dir, "languages")
        if is_held_out(entry) or entry["status"] is None
    ]
    scored = rows(endangerment.predict_endangerment(spark, data_dir))
    assert [row[:2] for row in scored] == sorted(
        (entry["glottocode"], get_label(entry)) for entry in expected_entries
    )
    assert all(0 <= row[2] <= 1 for row in scored)


@pytest.mark.parametrize(
    "taught, lowest, highest",
    [([], 0.5, 0.5), (["extinct"] * 8, 0.6, 1), (["not endangered"] * 8, 0, 0.4)],
)
def test_handles_single_class_or_empty_training_set(
    spark, tmp_path, taught, lowest, highest
):
    entries = [
        {"glottocode": "new5"},
        *({"glottocode": f"{n}7", "status": status} for n, status in enumerate(taught)),
    ]
    ((*_, probability),) = rows(
        endangerment.predict_endangerment(
            spark, write_tables(tmp_path, languages=entries)
        )
    )
    assert lowest <= probability <= highest


def test_macroarea_imputation_is_accurate_without_label_leakage(
    spark, sample_dir, warehouse, request
):
    imputed = rows(macroareas.impute_macroarea(spark, sample_dir, warehouse.root))
    accuracy = np.mean(
        [actual == predicted for _, actual, predicted in imputed if actual]
    )
    assert (
        warehouse.note(macroareas.MODEL_NOTE)["accuracy"] == pytest.approx(accuracy)
        and accuracy > 0.95
    )

    label_overrides = {
        glottocode: {"macroareas": "Atlantis"}
        for glottocode, actual, _ in imputed
        if actual
    }
    relabelled = [
        entry | label_overrides.get(entry["glottocode"], {})
        for entry in read_records(sample_dir, "languages")
    ]
    request.getfixturevalue("as_if_huge")
    reimputed = rows(
        macroareas.fill_macroareas(
            make_dataframe(spark, "languages", relabelled), warehouse
        )
    )
    assert [row[2] for row in reimputed] == [row[2] for row in imputed]


def test_isolated_location_falls_back_to_most_common_label(spark, warehouse):
    def impute(catalogue):
        return rows(
            macroareas.fill_macroareas(
                make_dataframe(spark, "languages", catalogue), warehouse
            )
        )

    labels = {
        "a5": " North ",
        "b0": "South",
        "c0": "North,South",
        "d5": None,
        "e5": "",
        "f5": " ",
    }
    entries = [
        {
            "glottocode": glottocode,
            "macroareas": label,
            "latitude": 80.0 if glottocode == "a5" else -80.0,
            "longitude": 180.0,
        }
        for glottocode, label in labels.items()
    ]
    entry_without_coordinates = {"glottocode": "g5"}
    assert impute([*entries, entry_without_coordinates]) == [
        ("b0", "South", "North"),
        ("d5", None, "North"),
        ("e5", None, "North"),
    ]
    assert {row[2] for row in impute(entries[1:])} == {None}


def speaker_labels(data_dir):
    totals = rows(
        run_sql(
            data_dir, f"FROM ({KNOWN_CODES}) LEFT JOIN ({SPEAKER_TOTALS}) USING (code)"
        )
    )
    return {
        code: math.log10(total) if (total or 0) > 0 else None for code, total in totals
    }


def test_speaker_count_model_beats_baseline_without_label_leakage(
    spark, sample_dir, warehouse
):
    estimated = rows(speaker_counts.estimate_speakers(spark, sample_dir))
    labels = speaker_labels(sample_dir)
    train_mean = np.mean(
        [
            label
            for code, label in labels.items()
            if label is not None and code[-1] > "e"
        ]
    )
    assert mean_squared_error(row[1:] for row in estimated) < 0.75 * mean_squared_error(
        (row[1], train_mean) for row in estimated
    )

    catalogue_df, people_groups_df = read_tables(
        spark, sample_dir, "languages", "people_groups"
    )
    holdout_outliers = [
        {"rol3": code, "population_pgac": "1e9"}
        for code, *_ in estimated
        if code[-1] <= "e"
    ]
    with_outliers_df = people_groups_df.union(
        make_dataframe(spark, "people_groups", holdout_outliers)
    )
    reestimated = rows(
        speaker_counts.predict_speaker_counts(catalogue_df, with_outliers_df, warehouse)
    )
    assert [row[2] for row in reestimated] == pytest.approx(
        [row[2] for row in estimated], abs=2e-6
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_holdout_and_unlabelled_codes_get_finite_estimates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_labels = {
        code: label
        for code, label in speaker_labels(data_dir).items()
        if label is None or code[-1] <= "e"
    }
    estimated = rows(speaker_counts.estimate_speakers(spark, data_dir))
    assert {code: label for code, label, _ in estimated} == pytest.approx(
        expected_labels
    )
    assert all(math.isfinite(row[2]) for row in estimated)


def assert_hotspots(members, centres, entries, expected_count):
    """Validate the clustering and return its sum of squared distances relative to a single-cluster baseline."""
    members = collect_dicts(members)
    coordinates = {
        entry["glottocode"]: (entry["latitude"], entry["longitude"])
        for entry in entries
    }
    centres = sorted(rows(centres))
    assert [centre[0] for centre in centres] == list(range(expected_count))
    assert [centre[3] for centre in centres] == list(
        np.bincount([row["hotspot"] for row in members])
    )
    assert {tuple(row.values())[1:] for row in members} == {
        centre[:3] for centre in centres
    }
    points = unit_vectors([coordinates[row["glottocode"]] for row in members])
    distances = np.linalg.norm(
        points[:, None] - unit_vectors([centre[1:3] for centre in centres]), axis=2
    )
    assigned_distances = distances[
        np.arange(len(members)), [row["hotspot"] for row in members]
    ]
    assert (assigned_distances - distances.min(axis=1)).max() < 1e-9
    return (assigned_distances**2).sum() / max(
        2 * len(points) - 2 * np.linalg.norm(points.sum(axis=0)), 1e-9
    )


def test_twenty_hotspots_explain_most_spatial_variance(spark, sample_dir, warehouse):
    members_df = hotspots.endangerment_hotspots(spark, sample_dir, warehouse.root)
    sql = """SELECT glottocode FROM languages
             WHERE status <> 'not endangered' AND abs(latitude) <= 90 AND abs(longitude) <= 180"""
    assert rows(members_df.select("glottocode")) == rows(run_sql(sample_dir, sql))
    assert (
        assert_hotspots(
            members_df,
            warehouse.read(hotspots.CENTRES_TABLE),
            read_records(sample_dir, "languages"),
            20,
        )
        < 0.03
    )


@pytest.mark.parametrize(
    "places, count",
    [
        ([(5, 5)] * 3, 1),
        ([(90, 0), (90, 77), (0, 180), (0, -180), (0, 0)], 3),
        ([(0, 0)] * 500 + [(1, step * 1e-9) for step in range(25)], 20),
    ],
)
def test_hotspot_count_is_capped_by_distinct_locations(spark, places, count):
    entries = [
        {
            "glottocode": str(i),
            "status": "",
            "latitude": float(lat),
            "longitude": float(lon),
        }
        for i, (lat, lon) in enumerate(places)
    ]
    assert (
        assert_hotspots(
            *hotspots.find_hotspots(make_dataframe(spark, "languages", entries)),
            entries,
            count,
        )
        < 1e-6
    )


def test_empty_input_returns_no_hotspots(spark, empty_dir):
    assert rows(hotspots.endangerment_hotspots(spark, empty_dir)) == []


def test_recovers_simulated_country_effects_controlling_for_speaker_count(spark):
    rng, entries, records = random.Random(6), [], []
    sizes_and_effects = {
        "LARGE": (5.5, 0),
        "SMALL": (2.5, 0),
        "CARING": (3, 1.5),
        "HARSH": (5, -1.5),
        "PLAIN": (4, 0),
    }
    for country, (mean_log_speakers, effect) in sizes_and_effects.items():
        for _ in range(600):
            code = "".join(
                chr(97 + len(entries) // 26**position % 26) for position in range(3)
            )
            log_speakers = rng.gauss(mean_log_speakers, 0.7)
            is_safe = rng.random() < 1 / (
                1 + math.exp(-1.2 * (log_speakers - 4) - effect)
            )
            status = "not endangered" if is_safe else "shifting"
            entries.append({"iso639_3": code, "countries": country, "status": status})
            records.append({"rol3": code, "population_pgac": str(10**log_speakers)})
    entries.append({"iso639_3": "aaa", "countries": "TINY", "status": "extinct"})

    catalogue_df = make_dataframe(spark, "languages", entries)
    effects_df = country_effects.estimate_effects(
        catalogue_df, make_dataframe(spark, "people_groups", records)
    )
    by_country = {row["country"]: row for row in collect_dicts(effects_df)}
    assert (
        by_country["LARGE"]["preservation_share"]
        > by_country["CARING"]["preservation_share"] + 0.2
    )
    assert (
        by_country["CARING"]["own_effect"] > 0.2
        and by_country["HARSH"]["own_effect"] < -0.2
    )
    assert all(
        abs(by_country[country]["own_effect"]) < 0.07
        for country in ("LARGE", "SMALL", "PLAIN")
    )
    assert (
        abs(by_country["TINY"]["own_effect"]) < 2 * by_country["TINY"]["standard_error"]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_country_effects_are_finite_on_dirty_or_empty_input(spark, request, tables):
    effects = rows(
        country_effects.country_preservation_effects(
            spark, request.getfixturevalue(tables)
        )
    )
    assert all(math.isfinite(value) for row in effects for value in row[1:])


@pytest.mark.parametrize(
    "job",
    [
        endangerment.predict_endangerment,
        country_effects.country_preservation_effects,
        hotspots.endangerment_hotspots,
    ],
)
def test_raises_when_fit_does_not_converge(spark, sample_dir, monkeypatch, job):
    monkeypatch.setattr(features, "MAX_STEPS", 2)
    with pytest.raises(features.ConvergenceError):
        job(spark, sample_dir)
