"""Study protocol configuration and constants for source data values."""

from dataclasses import dataclass
from datetime import date

# The three `pub_type` values that represent full results.
ARTICLE = "full_results_journal_article"
PREPRINT = "full_results_preprint"
REGISTRY_SUMMARY = "summary_results"

# Trial export values used in automated screening.
INTERVENTION_TYPES = ("Interventional", "Prevention")
WITHDRAWN_STATUS = "Withdrawn"
WITHDRAWN_TITLE_MARKERS = ("Cancelled", "Retracted due to")

# Placeholders for missing values in the trial export.
NO_COUNTRY = "No Country Given"
NO_CROSS_REGISTRATION = "None"


@dataclass(frozen=True)
class Protocol:
    """Cutoffs and thresholds for a study. All dates are inclusive.

    With `drop_unknown`, a finding with a completion date but no DOI is treated as a bad record.
    With `null_matches`, matching is null-safe: a verified result without a DOI or PMID counts as
    already found if a manually collected result lacks the same identifier.
    """

    registered_from: date = date(2020, 1, 1)
    completed_by: date = date(2020, 6, 30)
    published_by: date = date(2020, 8, 15)
    followed_up_to: date = date(2020, 10, 1)
    bad_dois: tuple[str, ...] = ("10.5555/void.0001",)
    min_registry_trials: int = 3
    min_country_trials: int = 5
    drop_unknown: bool = True
    null_matches: bool = True


DEFAULT_PROTOCOL = Protocol()
