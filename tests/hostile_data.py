"""Generate small source tables that are much dirtier and more skewed than real data.

All data is synthetic, including the malformed JSON. Values are sampled from short lists, so ties, duplicates
and null keys are common. One student and one municipality are hot keys, each covering a third of the rows.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from cartilha.domain import TARGET_YEARS, target_column

KNOWN_MUNICIPALITY_IDS = [
    "hot",
    "",
    "é",
    "\U0001f600",
    "～",
    *(f"{n:03}" for n in range(30)),
]
MUNICIPALITY_IDS = [*KNOWN_MUNICIPALITY_IDS, "001.0", " 002", "unlisted", None]
STATES = ["AA", "AA", "AA", "BB", "CC", "ZZ", None]
NETWORKS = [
    *["municipal"] * 8,
    "estadual",
    "estadual",
    "privada",
    " Estadual",
    "PRIVADA",
    "",
    "outra",
    None,
]
YEARS = [*[2022, 2023, 2024, 2025, 2026] * 6, 2019, None]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
WEIGHTS = [1.0, 1.0, 1.0, 0.5, 2.0, 0.0, -1.0, 25.0, *NOT_FINITE]
EDGE_CASE_SCORES = [
    "743",
    "743.",
    " 743.0 ",
    "7.43e2",
    "+742.999",
    ".5",
    "-1",
    "0",
    "1200",
    "768",
    "718",
]
INVALID_SCORES = [
    None,
    "",
    "  ",
    "NaN",
    "Infinity",
    "1e999",
    "743,5",
    "750d",
    "0x1p9",
    "750\n",
    "\t750",
    "٧٥٠",
    ".",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026-10-01",
    "2026-10-01 12:00:00",
    "2026-02-30T12:00:00Z",
    "01/10/2026 12:00",
]
INVALID_JSON_OBJECTS = [
    "",
    " \n",
    "null",
    "[]",
    '[{"ano": 2026}]',
    "plain text",
    '{"ano": 2026} x',
    "{}{}",
    "{'ano': 1}",
]
INVALID_FIELD_VALUES = [None, True, 7, 2026.5, 2**40, "2026", "", [1], {"ano": 1}]

_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()


def write_hostile_tables(folder, seed=0):
    rng = random.Random(seed)
    choice = rng.choice

    def skewed(hot_key, other_keys):
        return lambda: hot_key if rng.random() < 1 / 3 else choice(other_keys)

    def with_edge_cases(sampler, edge_cases):
        return lambda: sampler() if rng.random() < 0.8 else choice(edge_cases)

    def one_of(values):
        return lambda: choice(values)

    def write_table(name, n_rows, add_duplicates=True, **columns):
        table = pa.table(
            {
                c: pa.array([sampler() for _ in range(n_rows)], dtype)
                for c, (dtype, sampler) in columns.items()
            }
        )
        parts = [table, table.slice(0, n_rows // 10)] if add_duplicates else [table]
        pq.write_table(pa.concat_tables(parts), f"{folder}/{name}.parquet")

    def sample_timestamp():
        offset = timedelta(
            days=choice([0, 1, 7, 8, 22]), minutes=15 * choice(range(14))
        )
        return datetime(2026, 9, 28, 22, tzinfo=UTC) + offset

    def sample_iso_timestamp():
        ts = sample_timestamp() + timedelta(microseconds=choice([0, 0, 0, 1]))
        naive = ts.replace(tzinfo=None).isoformat()
        return choice(
            [
                ts.isoformat(),
                ts.astimezone(timezone(timedelta(hours=-3))).isoformat(),
                naive,
                naive + "Z",
            ]
        )

    student_ids = [*(f"{n:012}" for n in range(900)), "", None, None]
    municipality = (_TEXT, skewed("hot", MUNICIPALITY_IDS))
    year = (_WHOLE, one_of(YEARS))
    network = (_TEXT, one_of(NETWORKS))
    state = (_TEXT, one_of(STATES))
    percentage = (
        _REAL,
        with_edge_cases(
            one_of([25.0, 40.0, 50.0, 60.0, 66.67, 75.0, 100.0]),
            [0.0, -5.0, 130.0, *NOT_FINITE],
        ),
    )
    indicator_cols = {
        "ano": year,
        "rede": network,
        "serie": (_WHOLE, one_of([2, 2, 2, 3, None])),
        "taxa_alfabetizacao": percentage,
        "media_portugues": (_REAL, one_of([740.0, 750.0, *NOT_FINITE])),
    }
    target_cols = {
        "ano": (_WHOLE, one_of([2023, 2024, 2025, None])),
        "rede": network,
        "taxa_alfabetizacao": percentage,
    }
    target_cols |= {
        target_column(target_year): percentage for target_year in TARGET_YEARS
    }
    event_cols = {
        "id_aluno": (_TEXT, skewed(student_ids[0], student_ids[700:])),
        "id_municipio": municipality,
        "ano": (pa.int32(), one_of([2026, 2026, 2026, 2025, 2031, None])),
        "rede": network,
        "proficiencia": (
            _REAL,
            with_edge_cases(one_of([700.0, 742.9, 743.0, 800.0, 990.0]), NOT_FINITE),
        ),
        "peso_aluno": (_REAL, one_of(WEIGHTS)),
        "timestamp_evento": (
            _TEXT,
            with_edge_cases(sample_iso_timestamp, INVALID_TIMESTAMPS),
        ),
    }
    received_at = (pa.timestamp("us", "UTC"), sample_timestamp)

    def sample_event_json():
        event = {name: sampler() for name, (_, sampler) in event_cols.items()}
        fields = {
            name: value for name, value in event.items() if value not in NOT_FINITE[1:]
        }
        if rng.random() < 0.4:
            fields[choice([*event_cols, "Rede", "a.b", ""])] = choice(
                INVALID_FIELD_VALUES
            )
        text = json.dumps(fields, indent=choice([None, 1]))
        return text if rng.random() < 0.9 else text[: rng.randrange(len(text))]

    write_table(
        "alunos",
        6000,
        id_aluno=(_TEXT, skewed(student_ids[0], student_ids)),
        ano=year,
        id_municipio=municipality,
        id_escola=(_WHOLE, one_of([*range(30), None])),
        rede=network,
        proficiencia=(
            _TEXT,
            with_edge_cases(
                lambda: str(rng.randint(700, 790)), EDGE_CASE_SCORES + INVALID_SCORES
            ),
        ),
        peso_aluno=(_REAL, one_of(WEIGHTS)),
    )
    write_table("alunos_streaming", 900, **event_cols, recebido_em=received_at)
    write_table(
        "landing_eventos",
        600,
        add_duplicates=False,
        arquivo=(_TEXT, (f"file_{n}.json" for n in range(600)).__next__),
        recebido_em=(received_at[0], lambda: sample_timestamp() + timedelta(days=56)),
        conteudo=(_TEXT, with_edge_cases(sample_event_json, INVALID_JSON_OBJECTS)),
    )
    write_table(
        "municipio", 500, id_municipio=municipality, **indicator_cols, sigla_uf=state
    )
    write_table(
        "municipio_recarga",
        500,
        id_municipio=municipality,
        **indicator_cols,
        sigla_uf=state,
        percentual_participacao=percentage,
    )
    write_table(
        "uf",
        200,
        sigla_uf=state,
        **indicator_cols,
        regiao=(_TEXT, one_of(["North", "stale", None])),
    )
    write_table("meta_municipio", 400, id_municipio=municipality, **target_cols)
    write_table("meta_uf", 60, sigla_uf=state, **target_cols)
    write_table(
        "meta_brasil",
        20,
        **(target_cols | {target_column(2030): (_WHOLE, one_of([80, None]))}),
    )
    write_table(
        "diretorio_municipio",
        len(KNOWN_MUNICIPALITY_IDS) + 1,
        add_duplicates=False,
        id_municipio=(_TEXT, iter([*KNOWN_MUNICIPALITY_IDS, "without data"]).__next__),
        nome=(
            _TEXT,
            one_of(['Olho d\'Água, "Velho"', " padded ", "two\nlines", "", None]),
        ),
        id_uf=(_TEXT, one_of(["01"])),
        sigla_uf=state,
        nome_uf=(_TEXT, one_of(["State", None])),
        nome_regiao=(_TEXT, one_of(["North", "North", "South", None])),
    )
    write_table(
        "diretorio_uf",
        3,
        add_duplicates=False,
        sigla=(_TEXT, iter(["AA", "BB", "CC"]).__next__),
        id_uf=(_TEXT, one_of(["01"])),
        nome=(_TEXT, iter(["First", "Second", None]).__next__),
        regiao=(_TEXT, one_of(["North", "South"])),
    )
    write_table(
        "landing_correcoes",
        900,
        add_duplicates=False,
        id_correcao=(_WHOLE, iter(rng.sample(range(900), 900)).__next__),
        arquivo=(
            _TEXT,
            with_edge_cases(
                lambda: f"file_{rng.randrange(200)}.json",
                [None, "FILE_1.JSON", "unknown"],
            ),
        ),
        recebido_em=(
            received_at[0],
            one_of([sample_timestamp() + timedelta(days=56) for _ in range(4)]),
        ),
        conteudo=(_TEXT, with_edge_cases(sample_event_json, INVALID_JSON_OBJECTS)),
    )
