"""CSV text handling as column expressions over landed line bytes.

A landed CSV file arrives as one row per line (``file_name, line_no, raw``).
These helpers decode and tokenise such lines with built-in expressions, so a
file of any size is parsed in parallel across tasks and no per-row Python
runs.  Commas and double quotes are ASCII, so field boundaries are the same
whether the bytes are read as UTF-8 or ISO-8859-1; only the text inside the
fields depends on the encoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# One CSV field after a leading comma: a double-quoted field (with "" as an
# escaped quote and commas allowed inside) or a run of non-comma characters.
# The repeats are possessive, so a field of any length needs no stack.
_FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def is_utf8(raw) -> Column:
    """True when the bytes are valid UTF-8."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.is_valid_utf8(raw.cast("string"))


def decode_as(raw, utf8_flag) -> Column:
    """Bytes as text: valid UTF-8, which Spark's strings are made of, when the flag holds, else ISO-8859-1 (which
    accepts every byte)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    flag = F.col(utf8_flag) if isinstance(utf8_flag, str) else utf8_flag
    return F.when(flag, raw.cast("string")).otherwise(F.decode(raw, LATIN1))


def raw_tokens(text) -> Column:
    """Fields of one CSV line, quotes still on; a quoted comma never splits."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def field_count(raw) -> Column:
    """Number of fields of a line, counted on its bytes (encoding-neutral)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.size(raw_tokens(F.decode(raw, LATIN1)))


def unquote(token: Column) -> Column:
    """Remove surrounding quotes and read "" as "; empty fields become null."""
    filled = token.startswith('"') & token.endswith('"') & (F.length(token) > 2)
    inner = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(filled, inner).when(~token.isin("", '""'), token)


def csv_fields(text) -> Column:
    """Field values of one CSV line: split at commas outside double quotes,
    quotes removed, empty fields null."""
    return F.transform(raw_tokens(text), unquote)


def as_double(c: Column) -> Column:
    """Lenient number: unparseable text gives null."""
    return c.try_cast("double")


def as_int(c: Column) -> Column:
    return c.try_cast("int")
