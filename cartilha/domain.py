"""Domain constants for the literacy assessment, shared by all layers.

Source columns keep their Portuguese names: ``id_aluno`` (student), ``ano`` (year), ``id_municipio``
(municipality), ``sigla_uf`` (state), ``id_escola`` (school), ``rede`` (school network), ``serie`` (grade),
``proficiencia`` (score), ``peso_aluno`` (sampling weight) and ``meta`` (target).
"""

# Minimum score for a student to be classified as literate.
LITERACY_CUTOFF = 743

# Expected score range.
SCORE_SCALE = (400, 950)

# School grade that takes the assessment.
ASSESSED_GRADE = 2

ASSESSMENT_YEARS = range(2022, 2027)
TARGET_YEARS = range(2024, 2031)

# Target columns in the source tables are named with this prefix followed by the year.
TARGET_PREFIX = "meta_alfabetizacao_"

NETWORKS = ("municipal", "estadual", "privada")

# Maps each ``abrangencia`` value (the geographic level of a target) to its location key columns.
TARGET_LEVELS = {"brasil": (), "uf": ("sigla_uf",), "municipio": ("id_municipio",)}

STUDENT_KEY = ("id_aluno", "ano")

# Bronze measurement event tables: one migrated from a legacy deployment as a batch source,
# and one appended to by event ingestion.
LEGACY_EVENTS = "alunos_streaming"
LANDED_EVENTS = "eventos"
EVENT_TABLES = (LEGACY_EVENTS, LANDED_EVENTS)

# Expected primary key of each table. The sources do not enforce these keys.
EXPECTED_KEYS = {
    "uf": ("sigla_uf", "ano", "rede", "serie"),
    "municipio": ("id_municipio", "ano", "rede", "serie"),
    "meta_brasil": ("ano", "rede"),
    "meta_uf": ("sigla_uf", "ano", "rede"),
    "meta_municipio": ("id_municipio", "ano", "rede"),
    "alunos": STUDENT_KEY,
    "diretorio_uf": ("sigla",),
    "diretorio_municipio": ("id_municipio",),
    "alunos_streaming": STUDENT_KEY,
}


def target_column(year: int) -> str:
    """Return the name of the source column that holds the target for ``year``."""
    return f"{TARGET_PREFIX}{year}"


def target_table(level: str) -> str:
    """Return the name of the source table that holds the targets for ``level``."""
    return f"meta_{level}"
