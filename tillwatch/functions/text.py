"""Helpers for cleaning and comparing manually entered text."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", text)


def fold_name(text: Column | str) -> Column:
    """Trim a name and lowercase its ASCII letters, leaving other letters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_channel(text: Column | str) -> Column:
    """Trim and lowercase a sales channel, defaulting to 'unknown' if it is blank or null."""
    return F.coalesce(blank_to_null(F.lower(F.trim(text))), F.lit("unknown"))


def canonical_spelling(text: Column) -> Column:
    """Trim a name, normalise it to Unicode NFC and lowercase it."""

    # Spark has no built-in Unicode normalisation. ASCII is already NFC, so it skips the UDF.
    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    trimmed = F.trim(text)
    non_ascii_text = F.when(F.octet_length(trimmed) > F.length(trimmed), trimmed)
    return F.lower(F.coalesce(normalize_nfc(non_ascii_text), trimmed))


def parse_whole_number(text: Column, max_digits: int = 19) -> Column:
    """Parse a spreadsheet cell like ``12``, `` -3 `` or ``12.0`` as a bigint; null if invalid."""
    pattern = rf"\A *(-?[0-9]{{1,{max_digits}}})(\.0+)? *\z"
    return F.regexp_extract(text, pattern, 1).try_cast("bigint")
