"""Expressions that split CSV text stored in a column into lines and fields.

Spark's CSV source expects files that share a header. Uploads are stored as column values, each with
its own header, so they are parsed with ``split``, or with a regex when they contain quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekwatch.functions.literals import sql_list, sql_text

# Field values that export tools use to represent null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A quote is special only at the start of a field. An unclosed quote, as defined in ``sources.record_ends``, consumes
# the rest of its line. All quantifiers are possessive, so matching takes linear time and constant stack space.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_INSIDE_QUOTES}"(?=,|\r?\n|\z)|"(?:[^\r\n]++|\r(?!\n))*+|(?:[^,\r\n]++|\r(?!\n))*+)'
_LINE = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def first_line(text: str) -> Column:
    """Extract the header line, without a byte order mark or line ending."""
    return F.expr(f"regexp_extract({text}, r'{_LINE}')")


def split_csv_lines(text: str) -> Column:
    """Split CSV text into lines, including the header and empty lines. Quoted line breaks do not end a line."""
    simple_split = rf"split(replace({text}, '\r\n', '\n'), '\n')"
    return F.expr(
        f"""IF(contains({text}, '"'), regexp_extract_all({text}, r'{_LINE}'), {simple_split})"""
    )


def split_csv_fields(line: str) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    regex_split = f"regexp_extract_all(concat(',', {line}), r',({_FIELD})')"
    return F.expr(f"""IF(contains({line}, '"'), {regex_split}, split({line}, ','))""")


def has_unclosed_quote(fields: str) -> str:
    """Return a SQL predicate that checks whether a line's last field has an unclosed quote."""
    last_field = f"try_element_at({fields}, -1)"
    return rf"""(startswith({last_field}, '"') AND NOT {last_field} RLIKE r'^"{_INSIDE_QUOTES}"\z')"""


def _unquote(field: str) -> str:
    unquoted = f"""regexp_replace({field}, r'^"({_INSIDE_QUOTES})"', '$1')"""
    return f"""IF(startswith({field}, '"'), replace({unquoted}, '""', '"'), {field})"""


def header_names(fields: str) -> Column:
    """Return the header fields without their enclosing quotes."""
    return F.expr(f"transform({fields}, field -> {_unquote('field')})")


def numbered_headers(headers: str) -> Column:
    """Number headers by occurrence ('1:pc', '1:user', '2:pc') so duplicates are distinct and match across files."""
    return F.expr(
        f"transform({headers}, (h, n) -> size(filter(slice({headers}, 1, n + 1), o -> o = h)) || ':' || h)"
    )


def field_value(field: str) -> Column:
    """Return the field's unquoted text, or null if it is a null token (quoted or not)."""
    null_tokens = sql_list([*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)])
    return F.expr(f"IF({field} IN {null_tokens}, NULL, {_unquote(field)})")


def value_under(
    header: str, headers: str = "headers", fields: str = "fields"
) -> Column:
    """Return the value of the first column named ``header``, or null if it is missing from the file or record."""
    return field_value(
        f"get({fields}, int(array_position({headers}, {sql_text(header)})) - 1)"
    )
