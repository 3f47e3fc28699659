"""Defaults and value lists shared by the jobs.

The label values below are data: dashboards and exports match on them, so they
are kept exactly as the programme spells them.
"""

from __future__ import annotations

import datetime as dt

# Cohort cutoff of the dashboard: participants created at or after this instant.
DEFAULT_CUTOFF = dt.datetime(2026, 1, 28, tzinfo=dt.timezone.utc)

# Reference day the activity rules are evaluated against, in place of the clock.
DEFAULT_AS_OF = dt.date(2026, 5, 13)
DEFAULT_AS_OF_TS = dt.datetime(2026, 5, 13, 12, tzinfo=dt.timezone.utc)

# Cities that mark a test or demo account (compared trimmed and upper-cased).
TEST_CITIES = ["FAKE CITY", "TEST", "TESTE", "TESTCITY", "TESTE CITY"]

# Substrings of a lower-cased city that the audit policy treats as a test marker.
AUDIT_CITY_MARKERS = ["test", "fake", "load", "carga", "break", "quebra"]

UNKNOWN_UNIT = "UNK_UHS"
NO_MATCH_UNIT = "NO_MATCH"
UNKNOWN_JOURNEY = "UNK"
RESOLVED = "RESOLVED_DOCUMENT"

# Curated gender mapping (input trimmed and upper-cased).
GENDER_FEMALE = ["F", "FEMININO", "FEMALE", "MULHER"]
GENDER_MALE = ["M", "MASCULINO", "MALE", "HOMEM"]
GENDER_UNINFORMED = ["", "N/A", "NAO INFORMADO"]

# Web-form gender mapping (input trimmed and upper-cased).
FORM_GENDER_FEMALE = ["F", "FEMININO", "FEMALE"]
FORM_GENDER_MALE = ["M", "MASCULINO", "MALE"]

# Risk mapping (input trimmed and upper-cased).
RISK_LOW = ["BAIXO", "LOW", "B"]
RISK_MODERATE = ["MODERADO", "MODERATE", "M", "MED"]
RISK_HIGH = ["ALTO", "HIGH", "A", "H"]

# Journey type mapping (input trimmed and upper-cased).
JOURNEY_ANXIETY = ["GAD", "ANXIETY", "ANSIEDADE"]
JOURNEY_DEPRESSION = ["PHQ", "DEPRESSION", "DEPRESSAO", "DEPRESSÃO"]

# Journey score type mapping (input upper-cased, not trimmed).
SCORE_JOURNEY_GAD = ["GAD", "ANXIETY"]
SCORE_JOURNEY_PHQ = ["PHQ", "DEPRESSION", "DEPRESSAO", "DEPRESSÃO"]

# Instrument families of the score log.
PHQ_FAMILY = ["PHQ", "PHQ_JOURNEY"]
GAD_FAMILY = ["GAD", "GAD_JOURNEY"]

SCORE_RULE_VERSION = "d2_v1"
USERS_SCORE_SOURCE = "users_raw_latest"
JOURNEYS_SCORE_SOURCE = "journeys_raw_latest"

# Dashboard severity bands, in display order.
PHQ_BANDS = ["Sem depressão", "Leve", "Moderada", "Moderadamente grave", "Grave"]
GAD_BANDS = ["Mínima", "Leve", "Moderada", "Grave"]
PHQ_SEVERE_BANDS = ["Moderada", "Moderadamente grave", "Grave"]
GAD_SEVERE_BANDS = ["Moderada", "Grave"]
NOT_AVAILABLE = "N/D"

# Age bands, in display order.
AGE_BANDS = ["< 18", "18–29", "30–39", "40–49", "50–59", "60–69", "70–79", "80+", "Não informado"]

# Dashboard labels.
ADHERENT = "Aderiu"
NON_ADHERENT = "Não Aderiu"
UNIT_INFORMED = "UBS/município informado"
UNIT_NOT_INFORMED = "Sem UBS/município informado"
NOT_ANSWERED = "Não respondeu"

# Column names an export may never carry (compared lower-cased, whole names).
EXPORT_DENY_LIST = [
    "cpf", "email", "user_name", "name", "phone", "telefone", "address", "endereco",
    "whatsapp", "risk_alert", "human_followup", "user_id", "participant_id", "patient_id",
    "birth_seconds", "birthdate", "json", "payload", "participant_master_id",
    "source_document_id", "source_document_name", "source_user_id", "source_respondent_id",
    "whatsapp_id",
]

# Column names the dashboard domains must not carry (compared lower-cased).
DOMAIN_SENSITIVE_COLUMNS = ["cpf", "phone", "telefone", "whatsapp", "address", "endereco"]

# Baseline variables the web-form cohort reports by default.
DEFAULT_BASELINE_VARIABLES = ["ms4", "psychtr", "psychhosp"]

# Lineage text of the marts.
UNIT_MART_NOTE = (
    "Sessões não trazem data própria, por isso o atraso não é medido aqui. "
    "Sem dados de IGI, notificações, chatbot e pedidos de ajuda."
)
MANAGEMENT_MART_NOTE = (
    "Dias até o aplicativo: do cadastro ao primeiro acesso registrado em uma jornada. "
    "Sem dados de IGI, notificações, chatbot e pedidos de ajuda."
)
EXPORT_MART_NOTE = (
    "Linhas INDISPONIVEL marcam métricas sem fonte de dados: IGI, notificações, chatbot e pedidos de ajuda."
)
UNAVAILABLE_METRICS = [
    "igi_distribution_global", "notifications_global", "chatbot_global", "help_request_global",
]
