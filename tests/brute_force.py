"""The metadata tree read file by file with the standard library, to compare the jobs with."""

import configparser
import io
import math
from collections import Counter

UNREADABLE = object()

_KEYS = {
    **{
        key: ("core", key)
        for key in ("name", "level", "countries", "macroareas", "latitude", "longitude")
    },
    "iso639_3": ("core", "iso639-3"),
    "status": ("endangerment", "status"),
}
_LIMITS = {
    "glottocode": 8,
    "iso639_3": 3,
    "name": 100,
    "countries": 150,
    "macroareas": 50,
    "status": 20,
}


def parse_ini(content):
    """``{section: {key: (raw value, value)}}``, or None for a malformed document."""
    parser = configparser.ConfigParser()
    try:
        parser.read_file(io.StringIO(content or "", newline=None))
    except configparser.Error:
        return None

    def both(section, key):
        try:
            value = parser.get(section, key)
        except configparser.InterpolationError:
            value = None
        return parser.get(section, key, raw=True), value

    return {
        section: {key: both(section, key) for key in parser[section]}
        for section in parser.sections()
    }


def documents(files):
    return {
        file["path"]: parse_ini(file["content"])
        for file in files
        if file["path"].split("/")[-1] == "md.ini"
    }


def extract_columns(document, unreadable=None):
    found = {
        column: document.get(section, {}).get(key)
        for column, (section, key) in _KEYS.items()
    }
    return {
        column: pair and (unreadable if pair[1] is None else pair[1])
        for column, pair in found.items()
    }


def classify_document(document):
    if document is None:
        return "malformed"
    values = extract_columns(document, UNREADABLE)
    verdicts = [
        ("no_core", "core" not in document),
        ("unreadable", values["level"] is UNREADABLE),
        ("not_language", values["level"] != "language"),
        ("no_code", not values["iso639_3"]),
        ("unreadable", UNREADABLE in values.values()),
    ]
    return next((outcome for outcome, applies in verdicts if applies), "extracted")


def extracted(files):
    """The catalogue rows as text, by path."""
    entries = {}
    for path, document in documents(files).items():
        if classify_document(document) == "extracted":
            entries[path] = entry = {
                "glottocode": [None, *path.split("/")][-2],
                **extract_columns(document),
            }
            for column in ("countries", "macroareas"):
                entry[column] = ",".join(
                    filter(None, map(str.strip, (entry[column] or "").split("\n")))
                )
    return entries


def loaded(files):
    """The rows that pass validation, by path."""
    good = {}
    for path, entry in extracted(files).items():
        try:
            place = {
                axis: float(entry[axis])
                for axis in ("latitude", "longitude")
                if entry[axis] is not None
            }
        except ValueError:
            continue
        fits = all(
            len(entry[column] or "") <= limit for column, limit in _LIMITS.items()
        )
        if (
            fits
            and None not in (entry["name"], entry["glottocode"])
            and all(map(math.isfinite, place.values()))
        ):
            good[path] = entry | place
    uses = Counter(entry["glottocode"] for entry in good.values())
    return {
        path: entry for path, entry in good.items() if uses[entry["glottocode"]] == 1
    }
