"""DuckDB reference SQL for the catalogue's CSV round trip."""

CATALOGUE_CSV_HANDOFF = """
SELECT nullif(glottocode, '') AS glottocode, nullif(name, '') AS name, nullif(level, '') AS level,
       coalesce(countries, '') AS countries, coalesce(macroareas, '') AS macroareas, latitude, longitude,
       nullif(iso639_3, '') AS iso639_3, nullif(status, '') AS status
FROM languages
"""
