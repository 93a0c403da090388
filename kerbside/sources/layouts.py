"""Schemas of the six extracts, as mappings from normalised column name to data type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Layout = Mapping[str, str]

# Record id, person link id and quarter. Later quarters have higher record ids; all walk-ins share one link id.
PATIENT_KEYS = ("patientid", "patientlinkid", "quartername")

# Column prefixes of the metric families in the wide patient extract.
METRIC_FAMILIES = ("diag", "imm", "mbs", "meas", "med")

# Categorical, count and measurement attributes used in patient charts.
PATIENT_CATEGORIES = (
    "activestatus",
    "alcoholstatus",
    "allergystatus",
    "atsi",
    "gender",
    "pensioner",
    "smokingstatus",
)
PATIENT_COUNTS = (
    "smoking1dconsumption",
    "smoking1yrconsumption",
    "alcoholconsumption",
    "allergycount",
    "gpcount3mth",
    "gpcount6mth",
    "gpcount12mth",
    "othercount6mth",
)
PATIENT_MEASUREMENTS = (
    "meas_height",
    "meas_weight",
    "meas_bmi",
    "meas_systolic",
    "meas_diastolic",
    "meas_hba1c",
)

# The chronic disease indicator and the four diagnoses it is compared with.
CHRONIC_DISEASE = "diag_chronicdiseaseind"
COMPARED_DIAGNOSIS_COLUMNS = (
    "diag_mentalhealthind",
    "diag_depressionind",
    "diag_anxietyind",
    "diag_drugabuseind",
)

# Staffing and service counts per shift. ``turned_away`` is the number of people who could not be seen.
STAFFING = ("staff_count", "volunteer_count")
SERVICE_COUNTS = (
    "medical_consults",
    "nursing_consults",
    "nurse_practitioner_consults",
    "allied_health",
    "referrals",
    "patient_conversations",
    "service_conversations",
    "mental_health_conversations",
    "substance_conversations",
    "suicide_conversations",
    "health_education",
    "medical_education",
    "turned_away",
)
SHIFT_NUMERIC_COLUMNS = (*STAFFING, *SERVICE_COUNTS, "shift_rating")

# In every schema, ``received_at`` is the row's arrival timestamp. It is the only non-nullable column of a feed.
PATIENTS: Layout = {
    "patientid": "bigint",
    "patientlinkid": "bigint",
    "quartername": "string",
    "age": "int",
    "medicalcard": "string",
    **dict.fromkeys(PATIENT_CATEGORIES, "string"),
    **dict.fromkeys(PATIENT_COUNTS, "int"),
    **dict.fromkeys((CHRONIC_DISEASE, *COMPARED_DIAGNOSIS_COLUMNS), "int"),
    **dict.fromkeys(
        (
            "diag_asthmaind",
            "diag_diabetesind",
            "diag_hypertensionind",
            "diag_scurvyind",
        ),
        "int",
    ),
    **dict.fromkeys(
        ("imm_influenzaind", "imm_tetanusind", "imm_hepatitisbind", "imm_choleraind"),
        "int",
    ),
    **dict.fromkeys(
        (
            "med_antidepressantind",
            "med_antihypertensiveind",
            "med_inhalerind",
            "med_insulinind",
        ),
        "int",
    ),
    **dict.fromkeys(
        ("mbs_consultcount", "mbs_careplancount", "mbs_homevisitcount"), "int"
    ),
    **dict.fromkeys(PATIENT_MEASUREMENTS, "double"),
    "received_at": "timestamp_ntz",
}

# ``shift_report_date`` is when the form was filed; start and end are times without a date. Corrections reuse the id.
SHIFT_REPORTS: Layout = {
    "shift_report_id": "bigint",
    **dict.fromkeys(
        ("shift_report_date", "start_time", "end_time", "city", "site"), "string"
    ),
    **dict.fromkeys(SHIFT_NUMERIC_COLUMNS, "int"),
    "comments": "string",
    "received_at": "timestamp_ntz",
}

# ``observed`` is the role that the ``observer`` watches, and ``location`` is a site name. Edits and deletions reuse the
# id, and an edit stores the previous times in the two ``orig`` columns.
OBSERVATIONS: Layout = {
    "id": "bigint",
    **dict.fromkeys(("action", "start_time", "end_time"), "string"),
    "hour_of_day": "int",
    "duration_sec": "double",
    **dict.fromkeys(
        ("duration_hhmmss", "observer", "observed", "location", "task_type", "task"),
        "string",
    ),
    **dict.fromkeys(
        ("label", "tags", "notes", "origstarttime", "origendtime"), "string"
    ),
    "received_at": "timestamp_ntz",
}

# Conversation ratings from 1 to 5 by a ``rater`` (staff or patient). Observer and times match the observation records.
RATINGS: Layout = {
    "rating_id": "bigint",
    **dict.fromkeys(("observer", "start_time", "end_time", "rater"), "string"),
    "rating": "int",
    "received_at": "timestamp_ntz",
}

# Unparsed CSV files, each with its full content and the feed whose schema it should match.
UPLOADS: Layout = {
    "file_id": "bigint",
    **dict.fromkeys(("feed", "file_name", "content"), "string"),
    "received_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Indicator:
    """One of the three extracts that hold a row per patient record and reported indicator."""

    kind: str
    feed: str

    @property
    def name_column(self) -> str:
        return f"{self.kind}_indicator_name"

    @property
    def value_column(self) -> str:
        return f"{self.kind}_indicator_value"

    @property
    def rollup_keys(self) -> tuple[str, str, str]:
        return "patientlinkid", self.name_column, self.value_column

    @property
    def detail_table(self) -> str:
        return f"PATIENT_{self.kind.upper()}"

    @property
    def rollup_table(self) -> str:
        return f"{self.detail_table}_AGG"

    @property
    def layout(self) -> Layout:
        return {
            "patientid": "bigint",
            "patientlinkid": "bigint",
            self.name_column: "string",
            self.value_column: "int",
            "received_at": "timestamp_ntz",
        }


DIAGNOSIS = Indicator("diagnosis", "diagnoses")
MEDICINE = Indicator("medicine", "medicines")
IMMUNISATION = Indicator("immunisation", "immunisations")
INDICATORS = (DIAGNOSIS, MEDICINE, IMMUNISATION)

FEEDS: Mapping[str, Layout] = {
    "patients": PATIENTS,
    **{indicator.feed: indicator.layout for indicator in INDICATORS},
    "shift_reports": SHIFT_REPORTS,
    "observations": OBSERVATIONS,
}

# Ratings are staged for analysis like the feeds, but not loaded.
STAGED_FEEDS: Mapping[str, Layout] = {**FEEDS, "conversation_ratings": RATINGS}

RAW_TABLES: Mapping[str, Layout] = {**STAGED_FEEDS, "extract_files": UPLOADS}
