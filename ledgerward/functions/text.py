"""String cleaning, searching and splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the contents of a quoted CSV field. Possessive quantifiers prevent a regex stack overflow
# on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def tidy(text: Column) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def contains_text(text: Column, substring: Column) -> Column:
    """Check whether `text` contains the trimmed `substring`, as a case-insensitive literal match."""
    return F.contains(F.lower(text), F.lower(F.trim(substring)))


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. An unclosed quote extends to the end of the line.

    Unlike `from_csv`, which pads or truncates to fit a schema, this preserves the field count.
    """
    field_pattern = F.lit(f',((?:"{_QUOTED_TEXT}"?)?[^,]*+)')
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern)
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    contents = F.regexp_extract(field, f'"({_QUOTED_TEXT})', 1)
    unescaped = F.replace(contents, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
