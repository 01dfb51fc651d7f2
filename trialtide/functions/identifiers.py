"""Normalization of trial registration numbers (TRNs) and publication identifiers.

EU numbers have three formats: `EUCTR2020-012345-67-DE` for a country-specific record,
`EUCTR2020-012345-67` in cross-references and `2020-012345-67` on registry pages.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, regexp_substr, trim, when

from trialtide.functions.logic import ColumnOrName, as_column
from trialtide.functions.text import (
    ascii_lower,
    ascii_upper,
    null_if_empty,
    replace_first,
)

# Patterns for an EU trial number: the prefix, the full number and the country code.
EU_PREFIX = "EUCTR"
EU_NUMBER_PATTERN = r"EUCTR20\d{2}\W*0\d{5}\W*\d{2}"
EU_COUNTRY_CODE_PATTERN = r"-[A-Z]{2}"


def _is_eu_number(number: Column) -> Column:
    # The substring check short-circuits the regex for most values.
    return number.contains(EU_PREFIX) & number.rlike(EU_NUMBER_PATTERN)


def with_eu_prefix(number: ColumnOrName) -> Column:
    """Add the registry prefix to an unprefixed EU number, identified by its leading year."""
    number = as_column(number)
    return when(number.startswith("20"), concat(lit(EU_PREFIX), number)).otherwise(
        number
    )


def without_eu_prefix(number: ColumnOrName) -> Column:
    """Strip the EU prefix from a normalized number to match the format on registry pages."""
    return regexp_replace(number, rf"\A{EU_PREFIX}", "")


def normalize_trn(number: ColumnOrName) -> Column:
    """Return the canonical TRN, in which EU numbers have the prefix and no country code."""
    number = as_column(number)
    without_country = replace_first(number, EU_COUNTRY_CODE_PATTERN)
    return with_eu_prefix(
        when(_is_eu_number(number), without_country).otherwise(number)
    )


def lenient_trn(number: ColumnOrName) -> Column:
    """Trim and ASCII-uppercase a manually entered number, then apply `normalize_trn`."""
    return normalize_trn(ascii_upper(trim(number)))


def scrape_key(trialid: ColumnOrName) -> Column:
    """Return the join key that links an exported record to its scraped registry page.

    EU IDs have their prefix and last segment stripped. That segment is assumed to be the country
    code, so an EU ID without one loses its last two digits and matches no page.
    """
    trialid = as_column(trialid)
    base_number = regexp_substr(trialid, lit(rf"(?s)(?<={EU_PREFIX}).+(?=-\w\w)"))
    return when(_is_eu_number(trialid), base_number).otherwise(trialid)


def doi_key(doi: ColumnOrName) -> Column:
    """Trim and ASCII-lowercase a DOI. Return null if the result is empty."""
    return null_if_empty(ascii_lower(trim(doi)))
