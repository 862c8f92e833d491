"""Defaults of the indicator mart: service codes, sheet layout, report metric and groups.

Every operator takes these as parameters; the values here are only defaults.
"""

from __future__ import annotations

# Service codes recognised in workbook names, in the order they are tried,
# with the name each one gets in the service dimension.
SERVICES: tuple[tuple[str, str], ...] = (
    ("SCM", "Banda Larga Fixa"),
    ("SMP", "Serviço Móvel Pessoal"),
    ("STFC", "Serviço Telefônico Fixo Comutado"),
)
SERVICE_CODES: tuple[str, ...] = tuple(code for code, _ in SERVICES)

# Zero-based row of a first sheet that holds the column headers.
HEADER_ROW = 8

# Text that marks a repeated header row inside the data (case-sensitive).
HEADER_MARKER = "GRUPO ECONÔMICO"

# Folders of the workbook listing: where downloads land, and the manual fallback.
LANDING_FOLDER = "landing"
FALLBACK_FOLDER = "fallback"

# Metric of the variance report, and the overall service-quality indicator.
REPORT_METRIC = "Taxa de reclamações respondidas em até 5 dias úteis"
INDICATOR_METRIC = "Indicador de desempenho no atendimento"

# Company groups that get a column of their own in the variance report, in column order.
REPORT_GROUPS: tuple[str, ...] = (
    "NOVAVOZ",
    "ALTIVA",
    "CORALTEL",
    "DUNAS",
    "ESTRELA MÓVEL",
    "FAROL",
    "GAIVOTA",
    "HORIZONTE",
    "IPÊ TELECOM",
    "JANGADA",
)

# Longest text, in characters, that each mart column accepts.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "dim_month": {"year_month": 7},
    "dim_group": {"group_name": 255},
    "dim_service": {"service_code": 10, "service_name": 255},
    "dim_metric": {"metric_name": 500},
}

# Title prefix of an indicator resource in the open-data catalog, and the label of its access link.
RESOURCE_TITLE_PREFIX = "Índice de Desempenho no Atendimento"
ACCESS_LINK_LABEL = "Acessar o recurso"
