"""Schemas of the raw input tables.

`row_no` is a row's position in its source and the only defined row order. `snapshot_date`
identifies each full snapshot of a manually maintained sheet.
"""

# Fields of a publication found by manual search, in the sheets' column order.
FINDING_FIELDS = {
    "trialid": "string",
    "search_type": "string",
    "pub_type": "string",
    "search_engine": "string",
    "doi": "string",
    "pmid": "bigint",
    "cord_id": "string",
    "url": "string",
    "date_publication": "date",
    "date_completion": "date",
    "comments": "string",
}

CROSS_REGISTRATION_SLOTS = (1, 2, 3)

RAW_SCHEMAS = {
    "ictrp_trials": {
        "row_no": "bigint",
        "trialid": "string",
        "source_register": "string",
        "date_registration": "date",
        "study_type": "string",
        "public_title": "string",
        "recruitment_status": "string",
        "cross_registrations": "string",
        "target_enrollment": "string",
        "phase": "string",
        "countries": "string",
        "retrospective_registration": "boolean",
    },
    "registry_scrapes": {
        "scrape_no": "bigint",
        "trial_id": "string",
        "trial_status": "string",
        "pcd": "date",
        "scd": "date",
        "relevant_comp_date": "date",
        "tabular_results": "int",
        "potential_other_results": "int",
        "scraped_at": "timestamp_ntz",
    },
    "manual_trials": {
        "row_no": "bigint",
        "snapshot_date": "date",
        "trialid": "string",
        "source_register": "string",
        "clinical_trial": "boolean",
        "covid": "boolean",
        "withdrawn": "boolean",
        "scd": "date",
        "rcd": "date",
        **{
            f"cross_reg_{field}{slot}": "string"
            for slot in CROSS_REGISTRATION_SLOTS
            for field in ("", "registry_", "source_")
        },
        "comments": "string",
    },
    "manual_results": {"row_no": "bigint", "snapshot_date": "date", **FINDING_FIELDS},
    "verified_results": {
        "row_no": "bigint",
        "snapshot_date": "date",
        "doi": "string",
        "pmid": "bigint",
        "cord_id": "string",
        "url": "string",
        "title": "string",
        "pub_type": "string",
        "date_publication": "string",
        "date_completion": "date",
        "trn_1": "string",
        "trn_2": "string",
    },
    "result_csv_records": {
        "folder": "string",
        "file_name": "string",
        "record_no": "bigint",
        "csv_text": "string",
    },
    "survey_csv_records": {
        "file_name": "string",
        "record_no": "bigint",
        "csv_text": "string",
    },
    "registry_prefixes": {
        "trn_prefix": "string",
        "registry": "string",
        "preference": "int",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
