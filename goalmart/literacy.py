"""Sources, columns, years and policy constants for the child literacy dataset.

Column names and labels are in Portuguese, matching the published data. See the README for a glossary.
"""

from dataclasses import dataclass

# The national commitment: 80 percent of children literate by 2030, with a target for every year.
GOAL_RATE = 80
GOAL_YEAR = 2030
TARGET_YEARS = tuple(range(2024, GOAL_YEAR + 1))

# Default comparison years for reports, and the earliest plausible assessment year.
BASE_YEAR = 2023
REPORT_YEAR = 2024
FIRST_YEAR = 2019

# School network codes. Network 5 combines networks 2 and 3; municipal targets apply to network 3.
RANKED_NETWORKS = (2, 3, 5)
TARGETED_NETWORK = 3
POOLED_NETWORK = 5

RATE = "taxa_alfabetizacao"
SCORE = "media_portugues"
PARTICIPATION_RATE = "percentual_participacao"
LEVEL_SHARES = tuple(f"proporcao_aluno_nivel_{level}" for level in range(9))
TARGET_COLUMNS = {year: f"meta_alfabetizacao_{year}" for year in TARGET_YEARS}

CODES = ("ano", "serie", "rede")
RESULT_MEASURES = (RATE, SCORE, *LEVEL_SHARES)
TARGET_MEASURES = (RATE, *TARGET_COLUMNS.values(), PARTICIPATION_RATE)
MUNICIPAL_YEAR = ("id_municipio", "ano")
RESULT_KEY = (*MUNICIPAL_YEAR, "serie", "rede")

# The two event types, and the five fields that form an event's composite key.
MEASUREMENT = "nova_medicao_desempenho"
TARGET_UPDATE = "atualizacao_meta"
EVENT_RATE = "taxa_alfabetizacao_atualizada"
EVENT_FIELDS = ("event_id", "event_timestamp", "event_type", "id_municipio", EVENT_RATE)

EVENT_SCHEMA = f"""
    event_id string, event_timestamp string, event_type string, id_municipio string, {EVENT_RATE} double,
    _ingestion_timestamp string, _source_file string, _job_version string"""

REGISTRY_SCHEMA = """
    id_municipio string, nome string, sigla_uf string, regiao string,
    populacao bigint, renda_per_capita double, pct_rural double, gasto_por_aluno double"""


@dataclass(frozen=True)
class Source:
    """Definition of a CSV source and its column types."""

    name: str
    csv_name: str
    entity: str | None
    numbers: tuple[str, ...]
    minimum_rows: int
    whole_numbers: tuple[str, ...] = CODES

    @property
    def key(self) -> list[str]:
        """Required key columns. The key is not necessarily unique."""
        return [self.entity, "ano"] if self.entity else ["ano"]


MUNICIPAL_RESULTS = Source(
    "indicador_municipio",
    "indicador_municipio.csv",
    "id_municipio",
    RESULT_MEASURES,
    1000,
)
STATE_RESULTS = Source(
    "indicador_uf", "indicador_uf.csv", "sigla_uf", RESULT_MEASURES, 50
)
MUNICIPAL_TARGETS = Source(
    "meta_municipio",
    "meta_alfabetizacao_municipio.csv",
    "id_municipio",
    TARGET_MEASURES,
    1000,
)
STATE_TARGETS = Source(
    "meta_uf", "meta_alfabetizacao_uf.csv", "sigla_uf", TARGET_MEASURES, 20
)
NATIONAL_TARGETS = Source(
    "meta_brasil", "meta_alfabetizacao_brasil.csv", None, TARGET_MEASURES, 1
)
SOURCES = (
    MUNICIPAL_RESULTS,
    STATE_RESULTS,
    MUNICIPAL_TARGETS,
    STATE_TARGETS,
    NATIONAL_TARGETS,
)


@dataclass(frozen=True)
class AreaLevel:
    """An administrative level that has both results and targets."""

    name: str
    entity: str
    results: Source
    targets: Source

    @property
    def key(self) -> list[str]:
        """Join key between results and targets."""
        return [self.entity, "ano"]

    @property
    def consolidated(self) -> str:
        """Name of the table that joins results with targets."""
        return f"{self.name}_consolidado"


MUNICIPALITIES = AreaLevel(
    "municipio", "id_municipio", MUNICIPAL_RESULTS, MUNICIPAL_TARGETS
)
STATES = AreaLevel("uf", "sigla_uf", STATE_RESULTS, STATE_TARGETS)
AREA_LEVELS = (MUNICIPALITIES, STATES)
