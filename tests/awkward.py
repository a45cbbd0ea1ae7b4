"""Generators for small input tables of mostly dirty data, each skewed by one hot key.

All data here is synthetic, including the corrupted files and API responses.
"""

import json
import random

from tests.support import at

CODES = ["aaa", "bbb", "ccc", "ddd", "eee", "fff", "ggg", "hhh", "nan", "zzz"]
HOT_CODES = ["aaa"] * 8 + CODES
BAD_CODES = [
    None,
    "",
    " ",
    "AAA",
    " bbb",
    "ccc\xa0",
    "\x1cddd\t",
    "eee\n",
    "ab",
    "abcd",
    "a1a",
    "äaa",
    "NULL",
]
NAMES = [
    None,
    "",
    " ",
    "Alpha",
    "alpha ",
    "Alphä",
    "Alpa",
    "Alphas",
    "Lapha",
    "𝔸lpha",
    "Ａ",
    "𝔸",
    "a",
    "NA",
    "ΟΔΟΣ",
]
TEXTS = [
    'say "x", y',
    "back\\",
    "two\nlines",
    "cr\rlf\r\n",
    " padded ",
    "#hash",
    "NULL",
    "nan",
    "x" * 101,
    "é" * 100,
]
STATUSES = ["not endangered"] * 4 + [
    "threatened",
    "shifting",
    "moribund",
    "nearly extinct",
    "extinct",
]
ODD_STATUSES = [None, "", "Extinct", "not endangered ", "awakening after long silence"]
COUNTRIES = [
    None,
    "",
    " ",
    ",",
    "PG",
    "PG",
    "PG",
    "PG,ID",
    "ID, PG,PG,",
    "AU,\tPG",
    "pg",
    "NA",
    "NA,AU,ID",
    "𝔸,Ａ",
]
MACROAREAS = [
    None,
    "",
    " ",
    "North",
    "North",
    "North ",
    "South",
    "North,South",
    "M" * 51,
]
LATITUDES = [
    None,
    90.0,
    -90.0,
    0.0,
    -0.5,
    12.25,
    1e-5,
    91.0,
    float("nan"),
    float("inf"),
]
LONGITUDES = [None, 180.0, -180.0, 179.9, -0.5, 0.0, 33.125, -181.0]
POPULATIONS = [
    *[
        None,
        "",
        " ",
        "100",
        " 7 ",
        "1.6",
        "-2.5",
        "+40",
        "1e3",
        "2.5E-1",
        ".5",
        "5.",
        "-0",
        "3000000000",
    ],
    *[
        "1,200",
        "12d",
        "NaN",
        "Infinity",
        "unknown",
        "\t9",
        "9\n",
        "1e",
        ".",
        "٣",
        "0x10",
        "1 2",
    ],
]
LABELS = [
    None,
    "",
    " ",
    "Latin",
    "latin",
    "Ａ",
    "𝔸",
    "a; b",
    "http://x/y",
    "httpish",
    "Http",
    "Q5",
]
URIS = [None, "", "http://x/Q1", "http://x/Q2", "http://x/", "Q3"]
TIMES = [
    *map(
        at,
        [
            "2023-12-31 23:59:59",
            "2024-01-01",
            "2024-01-31 23:59:59.999999",
            "2024-02-01",
            "2024-02-29 13:00",
        ],
    ),
    *map(at, ["2025-06-15 11:30", "2025-12-31 23:00", "2026-01-01"]),
]

INI_LINES = [
    *[
        "[core]",
        "[endangerment]",
        "[DEFAULT]",
        "[Core]",
        "  [extra]  ",
        "[a]b] tail",
        "[]",
        "[open",
    ],
    *[
        "level = language",
        "Level: language",
        "level = %(kind)s",
        "kind = language",
        "iso639-3 = aaa",
        "iso639-3 =",
    ],
    *[
        "name = Alpha # 1",
        "name=5%%",
        "name = 5% off",
        "name = %(Alt)s!",
        "alt = %(name)s",
        "alt : a=b",
        "x = %(alt)s",
    ],
    *[
        "countries =",
        "status = extinct",
        "status = %(nowhere)s",
        "latitude = 4,5",
        "longitude = -1e1",
        "y = %()s",
    ],
    *[
        "\tPG",
        "    ID\xa0",
        "\xa0 AU",
        "  deep = 1",
        "\t[core]",
        "\x1cA B",
        "",
        "",
        "  \t",
        "# note",
        "\t; note",
    ],
    *["= no key", "no separator", "\N{BYTE ORDER MARK}[core]", "ÄB\xa0=\xa0c\x85d"],
    *["z = 100%", "w = %%(name)s%(x)s%(x)s"],
]


def generate_random_ini(chance):
    """Return a few random INI lines, usually preceded by a section header."""
    lines = ["[core]"] * (chance.random() < 0.9) + chance.choices(
        INI_LINES, k=chance.randint(0, 7)
    )
    return "".join(line + chance.choice(["\n", "\n", "\r\n", "\r"]) for line in lines)[
        : chance.choice([None, -1])
    ]


def generate_edge_case_tables(seed=1):
    chance = random.Random(seed)
    builders = [
        tree_files,
        languages,
        language_revisions,
        group_pages,
        people_groups,
        lookup_responses,
        lookup_bindings,
        graph_triples,
        entity_labels,
    ]
    tables = {builder.__name__: builder(chance) for builder in builders}
    for records in tables.values():
        chance.shuffle(records)
    return tables


def add_duplicates(chance, records):
    return (
        records
        + chance.choices(records, k=len(records) // 8)
        + [chance.choice(records)] * 20
    )


def tree_files(chance):
    folders = [
        "",
        "tree/",
        "tree/_old/",
        "tree/.drafts/",
        "tree/50% + more/",
        "tree/huge0001/",
    ]
    for i in range(220):
        parent = chance.choice(
            ["tree/huge0001/", chance.choice(folders), chance.choice(folders)]
        )
        name = "same0001" if i % 4 == 0 else f"lang{i:04}" + " copy" * (i % 19 == 0)
        folders.append(f"{parent}{name}/")

    def generate_metadata():
        core = {
            "name": chance.choice(
                ["Alpha"] * 9 + ["", "5% off", "5%%", "two\n\tlines", "x" * 101]
            ),
            "level": chance.choice(
                ["language"] * 5 + ["family", "dialect"] * 2 + ["Language", "%"]
            ),
            "iso639-3": chance.choice([*HOT_CODES, "", "AAA", "abcd", "%(gone)s"]),
            "latitude": chance.choice(
                ["12.25", "-0.5", "1e1"] * 4 + ["", "4,5", "NaN"]
            ),
            "longitude": "33.125",
            "countries": chance.choice(
                ["", "PG", "\n\tPG\n\n\tID\xa0", "\n PG\n PG\n AU, NA"]
            ),
            "macroareas": chance.choice(["North", "\n\tNorth\n\tSouth"]),
        }
        text = "[core]\n" + "".join(
            f"{key} = {value}\n"
            for key, value in core.items()
            if chance.random() < 0.95
        )
        status = chance.choice(STATUSES + ODD_STATUSES)
        return text if status is None else f"{text}[endangerment]\nstatus = {status}\n"

    contents = {
        folder
        + chance.choice(["md.ini"] * 20 + ["old_md.ini", "MD.INI"]): (
            generate_metadata()
            if chance.random() < 0.85
            else chance.choice(
                [None, "", generate_random_ini(chance), generate_random_ini(chance)]
            )
        )
        for folder in folders
    }
    return [{"path": path, "content": content} for path, content in contents.items()]


def generate_entry(chance, index):
    return {
        "glottocode": f"lang{index:04}",
        "name": chance.choice(
            [None, "", " ", "Alpha", "ALPHA\xa0", "Lapha", "Ａ", *TEXTS]
        ),
        "level": chance.choice(["language"] * 8 + [None, "", "macrolanguage"]),
        "countries": chance.choice(COUNTRIES),
        "macroareas": chance.choice(MACROAREAS),
        "latitude": chance.choice([chance.uniform(-90, 90), chance.choice(LATITUDES)]),
        "longitude": chance.choice(
            [chance.uniform(-180, 180), chance.choice(LONGITUDES)]
        ),
        "iso639_3": chance.choice(HOT_CODES[:-1] + BAD_CODES + ["iii", "jjj"]),
        "status": chance.choice(STATUSES + ODD_STATUSES),
    }


def languages(chance):
    return [generate_entry(chance, i) for i in range(160)]


def language_revisions(chance):
    revisions = []
    for revision_id in range(240):
        entry = generate_entry(
            chance,
            chance.choice([7, chance.randrange(140, 180), chance.randrange(140, 180)]),
        )
        is_deleted = chance.random() < 0.2
        random_timestamp = at(
            f"202{chance.choice('45')}-{chance.randint(1, 12):02}-{chance.randint(1, 4):02}"
        )
        revisions.append(
            {
                "revision_id": revision_id,
                "revised_at": chance.choice([chance.choice(TIMES), random_timestamp]),
            }
            | {"deleted": is_deleted, "glottocode": entry["glottocode"]}
            | (
                {}
                if is_deleted
                else entry
                | {"status": chance.choice([None, "extinct", "not endangered"])}
            )
        )
    return add_duplicates(chance, revisions)


def group_pages(chance):
    def generate_page_body(record_count):
        fields = {
            "ROL3": HOT_CODES + BAD_CODES,
            "PrimaryLanguageName": NAMES + ['a":1.50,'],
            "PopulationPGAC": POPULATIONS + [12, 1.6, -3, 12000000.5],
            "Remarks": [{"ROL3": "zzz"}, [1.5]],
        }
        return json.dumps(
            [
                {
                    name: chance.choice(values)
                    for name, values in fields.items()
                    if chance.random() < 0.9
                }
                for _ in range(record_count)
            ]
        )

    full_page = lambda: (200, generate_page_body(100))
    partial_page = lambda: (200, generate_page_body(7))
    invalid_pages = [
        (None, None),
        (502, "<html>"),
        (500, "[]"),
        (200, None),
        (200, ""),
        (200, '{"error": "quota"}'),
    ]
    invalid_pages += [
        (200, body) for body in ("[{}", "[{}] x", "[{}]]", "[1]", "[null]", "[[]]")
    ]
    invalid_pages += [(200, body) for body in ("[{'a': 1}]", "null", "[],[]")]
    crawls = [
        {page: full_page() for page in range(1, 30)} | {30: partial_page()},
        {1: (200, " [ ] ")},
        {1: full_page(), 2: (200, "[]")},
        {
            1: (200, generate_page_body(101)),
            2: partial_page(),
            3: full_page(),
            5: invalid_pages[1],
        },
        {1: full_page()},
        {2: partial_page()},
        {1: full_page(), 3: partial_page(), 4: invalid_pages[0]},
        *({1: full_page(), 2: page, 3: partial_page()} for page in invalid_pages),
    ]
    pages = [
        {
            "crawl_id": crawl_id,
            "page": page,
            "http_status": status,
            "body": body,
            "fetched_at": chance.choice(TIMES),
        }
        for crawl_id, crawl in enumerate(crawls)
        for page, (status, body) in crawl.items()
    ]
    return add_duplicates(chance, pages)


def people_groups(chance):
    records = [
        {
            "record_id": chance.randrange(200),
            "rol3": chance.choice(HOT_CODES + BAD_CODES),
            "primary_language_name": chance.choice(NAMES),
            "population_pgac": chance.choice(POPULATIONS),
            "reported_at": chance.choice([None, at("1969-12-31 23:59:59.5"), *TIMES]),
        }
        for _ in range(400)
    ]
    return add_duplicates(chance, records) + [
        {"record_id": 1, "rol3": "iii", "population_pgac": "-3000000000.9"}
    ]


def binding(chance):
    return {
        "iso": chance.choice(HOT_CODES + BAD_CODES),
        "wd": chance.choice(URIS),
        **{
            name: chance.choice(LABELS)
            for name in (
                "wd_label",
                "egids_label",
                "writing_system_label",
                "family_label",
            )
        },
    }


def lookup_responses(chance):
    def generate_response_body():
        variables = [
            "iso",
            "wd",
            "wdLabel",
            "egidsLabel",
            "writingSystemLabel",
            "familyLabel",
        ]
        bindings = [
            {
                name: {"value": value}
                for name, value in zip(variables, binding(chance).values())
                if value is not None
            }
            for _ in range(chance.randint(0, 12))
        ]
        oversized_binding = {"iso": {"value": "iii"}, "wdLabel": {"value": "x" * 201}}
        invalid_bindings = [
            oversized_binding,
            {"iso": {"type": "uri"}},
            None,
            5,
            {"iso": "a"},
        ]
        return json.dumps(
            {
                "head": {},
                "results": {
                    "bindings": bindings
                    + chance.sample(invalid_bindings, chance.randint(0, 2))
                },
            }
        )

    failures = [
        (None, None),
        (429, "slow down"),
        (500, generate_response_body()),
        (503, "<html>"),
        (200, None),
        (200, "[]"),
    ]
    invalid_bodies = [
        '{"error": 1}',
        '{"results": {"bindings": {}}}',
        generate_response_body()[:-1],
        generate_response_body() + "}",
    ]
    failures += [(200, body) for body in invalid_bodies]
    responses = []
    for batch_id in range(50):
        for attempt in chance.sample([1, 2, 3, 4], chance.randint(1, 4)):
            status, body = (
                (200, generate_response_body())
                if chance.random() < 0.4
                else chance.choice(failures)
            )
            codes = chance.choices([*CODES, None, "", "AAA"], k=chance.randint(0, 9))
            responses.append(
                {
                    "batch_id": batch_id,
                    "attempt": attempt,
                    "codes": codes,
                    "http_status": status,
                    "body": body,
                }
                | {"fetched_at": chance.choice(TIMES)}
            )
    return add_duplicates(chance, responses)


def lookup_bindings(chance):
    bindings = [
        {"batch_id": 60 + i // 12, "pos": i % 12, **binding(chance)} for i in range(150)
    ]
    oversized_binding = {
        "batch_id": 99,
        "pos": 0,
        "iso": "jjj",
        "wd": "Q" * 21,
        "family_label": "𝔸" * 200,
    }
    return add_duplicates(chance, bindings) + [oversized_binding]


def graph_triples(chance):
    classes = [f"C{i}" for i in range(14)]
    families = [f"F{i}" for i in range(40)]
    entities = [f"E{i}" for i in range(60)]
    values = [f"V{i}" for i in range(30)]
    edges = [
        (child, parent) for child, parent in zip(classes[:11], ["Q34770", *classes])
    ]
    edges += [
        ("Q34770", "C3"),
        ("C9", "C1"),
        ("C12", "C13"),
        ("C13", "C13"),
        ("E0", "Q34770"),
        ("E1", "E1"),
    ]
    edges += list(zip(families[:16], families[1:16] + ["F0"])) + [
        ("F20", "E2"),
        ("E2", "F20"),
        ("𝔸", "Ａ"),
        ("Ａ", "𝔸"),
    ]
    edges += [
        (chance.choice(families[16:] + entities), chance.choice(families))
        for _ in range(90)
    ]
    triples = [(child, "P279", parent) for child, parent in edges]
    triples += [
        (chance.choice(entities), "P31", chance.choice(["Q34770"] * 7 + classes))
        for _ in range(80)
    ]
    triples += [
        (entity, "P220", chance.choice(HOT_CODES + BAD_CODES[1:5]))
        for entity in entities + entities[:9]
    ]
    triples += [
        tuple(
            map(
                chance.choice,
                (entities, ["P282", "P3823", "P2200"], values + ["http://x/unknown"]),
            )
        )
        for _ in range(150)
    ]
    triples += [("E3", "P282", value) for value in values] + [
        ("E3", "P31", "C10"),
        ("E3", "P220", "bbb"),
    ]
    return add_duplicates(chance, [dict(zip("spo", triple)) for triple in triples])


def entity_labels(chance):
    labels = [
        {
            "entity": f"{prefix}{i}",
            "lang": lang,
            "label": chance.choice(LABELS[1:] + [f"name {i}"] * 3),
        }
        for prefix in "EFV"
        for i in range(50)
        for lang in ("en", "en-gb", "EN")
        if chance.random() < 0.7
    ]
    return add_duplicates(chance, labels) + [
        {"entity": "E55", "lang": "en", "label": "𝕫" * 201}
    ]
