"""Helpers for building test extracts. All names, tax IDs and corrupted values are synthetic."""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from arrears.sources.csv_extracts import NUMBERED_FILES
from arrears.sources.extracts import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(name: str) -> pa.Schema:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )


def as_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an extract's Arrow table. Omitted columns are null, and ``src_pos`` defaults to the 1-based row index."""
    return pa.Table.from_pylist(
        [{"src_pos": index, **row} for index, row in enumerate(rows, 1)],
        arrow_schema(name),
    )


def write_extracts(output_dir: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            as_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv_extracts(output_dir: Path, **tables: list[dict]) -> str:
    output_dir.mkdir()
    for name in NUMBERED_FILES:
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file,
                arrow_schema(name).names[1:],
                extrasaction="ignore",
                lineterminator="\n",
            )
            writer.writeheader()
            writer.writerows(tables.get(name, []))
    return str(output_dir)


def make_certificate(
    number: int | None, balance: float | None = 100.0, **columns
) -> dict:
    defaults = {
        "anoinscricao": 2020,
        "idnaturezadivida": 1,
        "codsituacaocda": 1,
        "codfasecobranca": 1,
    }
    dates = {"datsituacao": "2020-03-01", "datcadastramento": "2020-02-28"}
    return {"numcda": number, "valsaldo": balance, **defaults, **dates, **columns}


def update(
    position: int, number: int | None, status_date: str | None, **columns
) -> dict:
    return make_certificate(
        number,
        src_pos=position,
        datsituacao=status_date,
        received_at=datetime(2026, 1, 1),
        **columns,
    )


def links(*pairs: tuple[int | None, int | None]) -> list[dict]:
    return [{"numcda": number, "idpessoa": person} for number, person in pairs]


def scores(*pairs: tuple[int | None, float | None]) -> list[dict]:
    return [{"numcda": number, "probrecuperacao": score} for number, score in pairs]


def natures(*names: str | None) -> list[dict]:
    return [
        {"idnaturezadivida": code, "nomnaturezadivida": name}
        for code, name in enumerate(names, 1)
    ]


def statuses(*names: str | None) -> list[dict]:
    return [
        {"codsituacaocda": code, "nomsituacaocda": name}
        for code, name in enumerate(names, 1)
    ]


def individual(person: int | None, name: str | None, cpf: int | None = None) -> dict:
    return {"idpessoa": person, "descnome": name, "numcpf": cpf}


def company(person: int | None, name: str | None, cnpj: int | None = None) -> dict:
    return {"idpessoa": person, "descnome": name, "numcnpj": cnpj}


_EDGE_CASE_BALANCES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    1e16,
    9999999999999998.0,
    0.0,
    -0.0,
    1.005,
    -1.005,
    -0.004,
    5e-5,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2020",
    "01/02/2020",
    "2021-02-29",
    "2020-01-01 24:00:00",
    " 2020-01-01",
    "2020-01-01\n",
    "2020-01-01 10:00",
    "9999-12-31",
    "0201-06-14",
    "2018-11-04",
    "2025-03-31T23:59:59.9999991",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "x",
    "xy",
    "José  da Silva",
    "JOSÉ DA SILVA ",
    "jose da silvas",
    "Jose da Sylva",
    'Vila "Nova", Ltda\\',
    "😀" * 255,
    "😀" * 254,
    "ab" * 200,
    "ab" * 100 + "c" + "ab" * 100,
]
_CSV_FILES = {
    "plain.csv": [
        '"numCDA","anoInscricao","ValSaldo","DatSituacao"',
        "1,2020,10.5,2020-01-01",
        "",
        "2,2020",
        "3,2020,1,x,extra",
        '"4","NA","1e3","a, ""b"" \\"',
        "5,20.5,1,x",
        "6,3000000000,1,x",
        "7,2020,1d,x",
        "8,2020,inf,x",
        "9,2020,1e999,",
        "+10,-1,.5,null",
        ",,,",
        '"numCDA","anoInscricao","ValSaldo","DatSituacao"',
        "9223372036854775808,1,1,x",
    ],
    "more + reversed.csv": [
        "",
        '"Nota","VALSALDO","numcda"',
        f'"{"long, " * 2000}",1.,11',
        *["x,2,12"] * 40,
    ],
    "header only.csv": ['"numCDA"'],
}
_REQUESTS = [
    {},
    {"sort_by": "valor", "page_limit": 7, "page_offset": 3},
    {"sort_by": "valor", "sort_order": "asc", "page_limit": 500, "page_offset": 900},
    {"sort_order": "asc", "page_limit": 1, "minano": 2019, "maxano": 2021},
    {"minsaldo": 0.0, "maxsaldo": 0.0},
    {"minsaldo": -INFINITY, "maxsaldo": 1.005},
    {"page_offset": 2**31 - 1},
    *[{"numcda": text} for text in ("1", " 002 ", "", " ", "1.0", "abc", "9" * 20)],
    *[
        {"natureza": text, "page_limit": 5}
        for text in ("", "%", "_", "i_s", "ÇÃO", "cao", ".*")
    ],
    *[
        {"natureza": escaped, "page_limit": 5}
        for escaped in ("\\iptu", "1\\%", "a\\\\b")
    ],
    *[
        {"page_limit": 0},
        {"page_limit": 501},
        {"page_offset": -1},
        {"sort_by": ""},
        {"sort_order": "DESC"},
    ],
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small extracts with every data quality issue the jobs must handle, and a hot key in each large table.

    Certificate 1 accounts for a third of the extract and the update feed, 2 has the most links and 3 the most scores.
    Certificate 4 is frequent in all three tables. Person 7 has a third of the links, and person IDs from 1000 up form
    one long chain in the debtor graph.
    """
    rng = random.Random(seed)

    def maybe_replace(default, *alternatives, rate: float = 0.15):
        return rng.choice(alternatives) if rng.random() < rate else default

    def make_timestamp_string(first_year: int, years: int) -> str:
        timestamp = datetime(first_year, 1, 1) + timedelta(
            hours=12 * rng.randrange(730 * years)
        )
        return maybe_replace(
            timestamp.strftime(rng.choice(["%F", "%FT%T", "%F %T.000"])),
            *_EDGE_CASE_DATES,
        )

    def sample_numcda(*hot_keys: int) -> int | None:
        return maybe_replace(
            maybe_replace(rng.randrange(5, 330), None, -5, 2**63 - 1),
            *hot_keys,
            rate=0.4,
        )

    def make_certificate_row(numcda: int | None, status_year: int) -> dict:
        return {
            "numcda": numcda,
            "anoinscricao": maybe_replace(
                rng.randrange(2019, 2022), None, 2026, 2010, -(2**31), 2**31 - 1
            ),
            "idnaturezadivida": maybe_replace(1, None, 99, *range(2, 12), rate=0.6),
            "codsituacaocda": maybe_replace(
                rng.randrange(1, 4), None, 99, 4, 5, rate=0.3
            ),
            "datsituacao": make_timestamp_string(status_year, 3),
            "datcadastramento": make_timestamp_string(2020, 5),
            "codfasecobranca": maybe_replace(1, None, 2, 3),
            "valsaldo": maybe_replace(
                maybe_replace(round(rng.lognormvariate(7, 3), 3), 500.0, rate=0.35),
                *_EDGE_CASE_BALANCES,
            ),
        }

    def make_person_row(row_factory) -> dict:
        name = maybe_replace(
            "".join(rng.choices("abã ", k=rng.randrange(3, 9))),
            *_EDGE_CASE_NAMES,
            rate=0.4,
        )
        tax_id = maybe_replace(
            rng.randrange(1, 40) * 10**6 + rng.randrange(3), None, 0, -3, 77, rate=0.6
        )
        return row_factory(maybe_replace(rng.randrange(150), None, 7, -1), name, tax_id)

    def assign_positions(rows: list[dict]) -> list[dict]:
        positions = rng.sample(
            [-(2**63), 2**63 - 1, *range(-50, 3 * len(rows))], len(rows)
        )
        return [{**row, "src_pos": position} for row, position in zip(rows, positions)]

    chain_ids = range(1000, 1040)
    person_ids = [
        maybe_replace(maybe_replace(rng.randrange(170), None, -1), 7, rate=0.33)
        for _ in range(600)
    ]
    recovery_scores = [
        maybe_replace(
            rng.randrange(11) / 10, None, NAN, INFINITY, -1.0, 55.0, 0.8999999999999999
        )
        for _ in range(200)
    ]
    arrival_times = [
        {"received_at": datetime(2025, 1, 1, 3) + timedelta(rng.randrange(365))}
        for _ in range(500)
    ]
    updates = assign_positions(
        [
            make_certificate_row(
                maybe_replace(sample_numcda(1), *range(330, 340)), 2024
            )
            | row
            for row in arrival_times
        ]
    )
    nature_names = [
        "IPTU",
        "iss - Multa",
        "ITBI Multa",
        "ITBI",
        "Taxa de Inspeção",
        " IPTU",
        "IPTU",
        None,
        "Juros 1%",
        "a\\b",
        "",
    ]
    tables = {
        "certificates": assign_positions(
            [
                make_certificate_row(numcda, 2023)
                for numcda in [
                    *chain_ids,
                    *(sample_numcda(1, 1, 1, 1, 1, 4) for _ in range(700)),
                ]
            ]
        ),
        "recovery_scores": assign_positions(
            scores(
                *[(sample_numcda(3, 3, 3, 3, 4), score) for score in recovery_scores],
                (331, 0.5),
            )
        ),
        "debtor_links": assign_positions(
            links(*[(sample_numcda(2, 2, 2, 2, 4), person) for person in person_ids])
            + links((1, 8), (1, 9), (331, 7), (331, 8), (1000, 7))
            + links(
                *[
                    (numcda, numcda + offset)
                    for numcda in chain_ids
                    for offset in (0, 1)
                ]
            )
        ),
        "individuals": assign_positions(
            [make_person_row(individual) for _ in range(160)]
        ),
        "companies": assign_positions([make_person_row(company) for _ in range(160)]),
        "debt_natures": natures(*nature_names)
        + natures("repeated " * 20)
        + [{"nomnaturezadivida": "Sem código"}],
        "debt_statuses": statuses("Cobrança", "Paga", "Cancelada", "PAGA", None)
        + statuses("Paga"),
        "certificate_updates": rng.sample(
            updates + updates[:30] + updates[:1] * 60, 590
        ),
        "certificate_csv": [
            {"file_name": name, "raw_line": line}
            for name in _CSV_FILES
            for line in _CSV_FILES[name]
        ],
        "search_requests": [
            {"request_id": index, **request} for index, request in enumerate(_REQUESTS)
        ],
    }
    # The prior extract omits some rows, duplicates a few, and has changed or null values in some.
    prior_rows = [
        {
            key: maybe_replace(
                value, None, rng.choice(tables[name]).get(key), rate=0.03
            )
            for key, value in row.items()
        }
        | {"source_table": name}
        for name in NUMBERED_FILES
        for row in tables[name]
        for _ in range(maybe_replace(1, 0, 0, 2))
    ]
    deleted_rows = [
        {"source_table": "debtor_links", "numcda": 5000, "idpessoa": 5000},
        {"source_table": "Certificates"},
    ]
    return tables | {
        "prior_extract": assign_positions(
            [
                *prior_rows,
                *deleted_rows,
                make_certificate(5000, source_table="certificates"),
            ]
        )
    }
