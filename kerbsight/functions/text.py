"""String expressions for strict JSON parsing, base64, line splitting and safe file names."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    "maxStringLen": str(2**31 - 1),
}
# Randomised so that input data cannot spoof the field name.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_SAFE_NAME_PATTERN = r"^(?=.{1,64}\z)[a-z0-9]+([_-][a-z0-9]+)*\z"


def _is_utf8(text: Column) -> Column:
    """Validate UTF-8 by round-tripping through a Java string. Much faster than ``is_valid_utf8`` on long strings."""
    return F.format_string("%s", text) == text


def parse_json_object(
    text: Column, fields: str, unwanted: Sequence[str] = ()
) -> Column:
    """Parse a string containing exactly one JSON object matching the ``fields`` schema. Anything else gives null.

    ``from_json`` alone ignores trailing content and returns partially parsed structs. Wrapping the input as the
    first of two array elements in an envelope detects both cases in a single pass. The second element is a sentinel
    that input cannot spoof by closing the envelope early. The ``unwanted`` fields are parsed but not returned.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL_FIELD} array<struct<{fields}, {_SENTINEL_FIELD} boolean>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(record: Column) -> Column:
        items = record[_SENTINEL_FIELD]
        is_valid = (
            record["misfit"].isNull()
            & (F.array_size(items) == 2)
            & F.get(items, 1)[_SENTINEL_FIELD]
        )
        return F.when(is_valid, F.get(items, 0).dropFields(_SENTINEL_FIELD, *unwanted))

    return F.when(
        _is_utf8(text), F.get(F.transform(F.array(parsed), extract_payload), 0)
    )


def encode_image(image: Column) -> Column:
    """Encode bytes as padded base64 without line breaks. Null or empty input gives null."""
    return F.when(F.length(image) > 0, F.replace(F.base64(image), F.lit("\r\n")))


def image_bytes(encoded: Column) -> Column:
    """Decode base64. Invalid input is returned as raw bytes, so the image counts as corrupt rather than missing."""
    decoded = F.try_to_binary(encoded, F.lit("base64"))
    return F.coalesce(F.when(encoded.rlike(r"\S"), decoded), encoded.cast("binary"))


def split_non_blank_lines(text: Column | str) -> Column:
    """Split a string on LF or CRLF, dropping lines that are empty or contain only spaces and tabs."""
    return F.filter(
        F.split(text, r"\r?\n|\r\z"), lambda line: F.btrim(line, F.lit(" \t")) != ""
    )


def safe_name(text: Column) -> Column:
    """Convert a string to a portable file name that avoids collisions, even on case-insensitive file systems.

    Simple ids such as ``cam_01`` are unchanged. Other values become a readable slug plus a hash of the full string.
    """
    slug = F.btrim(
        F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), 1, 32),
        F.lit("_"),
    )
    hashed_name = F.concat(
        F.lit("id--"), slug, F.lit("--"), F.substring(F.sha2(text, 256), 1, 32)
    )
    return (
        F.when(text.isNull(), "id--null")
        .when(text.rlike(_SAFE_NAME_PATTERN), text)
        .otherwise(hashed_name)
    )
